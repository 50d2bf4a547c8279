"""Keyed merges of feed versions, and the incremental load built on them.

The store keeps the current version of every sale (``sale_versions``) and every customer
(``customer_versions``) as raw rows.  A merge unions new rows into that state and keeps the
latest version per key with a ``max(struct)`` aggregation, so a newer version replaces the stored
one, an older or equal one changes nothing, an unseen key is inserted, and applying the same
rows twice or in any split gives the same state.  The star schema is then rebuilt from the
state, which re-imputes units and re-clamps dates wherever the new rows change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.operators.cleaning import build_star_schema, conform_customers, latest_version
from salesmart.plans.load import keep_given_personas, materialised, star_tables, validate_star, write_star
from salesmart.session import saved
from salesmart.sources.feeds import read_feed
from salesmart.sources.store import StarStore

SALE_STATE = "sale_versions"
CUSTOMER_STATE = "customer_versions"
WATERMARK = "load_watermark"

_SALE_COLUMNS = [f.name for f in S.TRANSACTION_FEED.fields]
_CUSTOMER_COLUMNS = [f.name for f in S.CUSTOMER_FEED.fields]


def merge_latest(stored: DataFrame | None, new: DataFrame, key: str, order: str) -> DataFrame:
    """Latest version per ``key`` of the stored state together with ``new`` rows."""
    columns = [c for c in new.columns if c not in (key, order)]
    rows = new if stored is None else stored.select(*new.columns).unionByName(new)
    return latest_version(rows, key, order, columns).select(*new.columns)


def _state(store: StarStore, table: str) -> DataFrame | None:
    return store.read(table) if store.exists(table) else None


def merge_state(store: StarStore, table: str, new: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``new`` rows into a stored version table and commit it; returns the new state."""
    merged = merge_latest(_state(store, table), new, key, order)
    store.overwrite(table, merged)
    return store.read(table)


def upsert_customers(store: StarStore, batch: DataFrame) -> DataFrame:
    """Merge customer master versions into the store and rebuild the customer dimension.

    Every customer is re-conformed, so an address change re-checks e-mail uniqueness for all
    holders; flagged customers go to ``quarantine_customers`` with their problem.  Returns the
    stored dimension.
    """
    state = merge_state(store, CUSTOMER_STATE, batch.select(*_CUSTOMER_COLUMNS), "customer_id", "updated_at")
    conformed = saved(conform_customers(state))
    valid = conformed.where(F.col("problem").isNull()).drop("problem")
    store.overwrite("dim_customers", keep_given_personas(store, valid))
    store.overwrite("quarantine_customers", conformed.where(F.col("problem").isNotNull()))
    return store.read("dim_customers")


def load_increment(
    store: StarStore,
    transactions: DataFrame,
    customers: DataFrame,
    product_feed: DataFrame,
) -> DataFrame:
    """Merge new transaction and customer rows into the stored state, rebuild and validate the
    star schema from it, and commit every table.  Returns the stored facts."""
    sales = merge_state(store, SALE_STATE, transactions.select(*_SALE_COLUMNS), "sale_id", "ingested_at")
    people = merge_state(store, CUSTOMER_STATE, customers.select(*_CUSTOMER_COLUMNS), "customer_id", "updated_at")
    star = build_star_schema(sales, people, product_feed)
    with materialised(star) as ready:
        tables = star_tables(ready)
        validate_star(tables)
        write_star(store, tables)
    return store.read("fact_sales")


def _watermarks(store: StarStore) -> tuple[dt.datetime | None, dt.datetime | None]:
    if not store.exists(WATERMARK):
        return None, None
    row = store.read(WATERMARK).first()
    return row["transactions"], row["customers"]


def _clock_time(moment: dt.datetime) -> Column:
    """A time without zone; a datetime literal would be shifted by the machine's own zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def incremental_load(
    spark: SparkSession,
    source_dir: str,
    store: StarStore,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Load only the feed rows that arrived since the previous run (and, when given, at or before
    ``until``), then record how far the load got.

    Rows with exactly the last arrival time are read again, as more of them may have come since;
    merging a row twice changes nothing.

    The arrival-time filters reach the Parquet scan, and the feeds are written in arrival order,
    so row groups that hold only old rows are skipped.
    """
    tx_mark, cust_mark = _watermarks(store)
    transactions = read_feed(spark, source_dir, "transaction_feed")
    customers = read_feed(spark, source_dir, "customer_feed")
    if tx_mark is not None:
        transactions = transactions.where(F.col("ingested_at") >= _clock_time(tx_mark))
    if cust_mark is not None:
        customers = customers.where(F.col("updated_at") >= _clock_time(cust_mark))
    if until is not None:
        transactions = transactions.where(F.col("ingested_at") <= _clock_time(until))
        customers = customers.where(F.col("updated_at") <= _clock_time(until))
    facts = load_increment(store, transactions, customers, read_feed(spark, source_dir, "product_feed"))
    reached = [
        store.read(SALE_STATE).agg(F.max("ingested_at")).first()[0],
        store.read(CUSTOMER_STATE).agg(F.max("updated_at")).first()[0],
    ]
    marks = [r if r is not None else m for r, m in zip(reached, (tx_mark, cust_mark))]
    store.overwrite(WATERMARK, spark.createDataFrame([tuple(marks)], "transactions timestamp_ntz, customers timestamp_ntz"))
    return facts
