"""The load job: raw feeds to a validated Parquet star schema plus quarantine tables.

Order: de-duplicate and conform, check and price the sales, validate every table (no NULL in a
stored column, no repeated key or e-mail, no empty table), and only then write.  Each table
write commits a new snapshot, so a load stopped after any write and started again ends with the
same tables as one clean run, and a rerun on the same input stores the same rows.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.operators.cleaning import StarSchema, build_star_schema, check_sales, valid_customers
from salesmart.session import run_folder
from salesmart.sources.feeds import read_feeds
from salesmart.sources.store import COMPRESSION, StarStore, check_complete, check_unique

# Write order of a load: dimensions, facts, then the quarantined records.
LOAD_TABLES = ["dim_customers", "dim_products", "fact_sales", "quarantine_sales", "quarantine_customers"]


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a given write (used to rehearse restarts)."""


@dataclass
class LoadResult:
    store: StarStore
    star: StarSchema
    written: dict[str, str]


def star_tables(star: StarSchema) -> dict[str, DataFrame]:
    """The tables a load writes, keyed by name."""
    rejected_customers = star.conformed_customers.where(F.col("problem").isNotNull())
    return {
        "dim_customers": star.customers,
        "dim_products": star.dim_products,
        "fact_sales": star.facts,
        "quarantine_sales": star.quarantine,
        "quarantine_customers": rejected_customers,
    }


def validate_star(tables: dict[str, DataFrame]) -> None:
    """Every check that must pass before anything is written."""
    stored = {t: tables[t] for t in ("dim_customers", "dim_products", "fact_sales")}
    check_complete(stored, allow_empty=False)
    check_unique(stored)


def keep_given_personas(store: StarStore, customers: DataFrame) -> DataFrame:
    """``customers`` with the persona and map coordinates that the store's segmentation gave them.

    Whoever has coordinates in the stored table was segmented and keeps them, even under a newer
    master record; everyone else keeps the new segment and has none.  A store that was never
    segmented changes nothing.
    """
    if not store.exists("dim_customers") or not set(S.PCA_COLUMNS) <= set(store.read("dim_customers").columns):
        return customers
    given = store.read("dim_customers").where(F.col(S.PCA_COLUMNS[0]).isNotNull())
    given = given.select("customer_id", F.col("segment").alias("given_segment"), *S.PCA_COLUMNS)
    kept = customers.join(given, "customer_id", "left").withColumn("segment", F.coalesce("given_segment", "segment"))
    return kept.select(*customers.columns, *S.PCA_COLUMNS)


def write_star(store: StarStore, tables: dict[str, DataFrame], stop_after: str | None = None) -> dict[str, str]:
    written = {}
    for table in LOAD_TABLES:
        rows = keep_given_personas(store, tables[table]) if table == "dim_customers" else tables[table]
        written[table] = store.overwrite(table, rows)
        if stop_after == table:
            raise LoadInterrupted(f"load stopped after writing {table}")
    return written


def load_star_schema(
    spark: SparkSession,
    source_dir: str,
    location: str,
    stop_after: str | None = None,
) -> LoadResult:
    """Read the raw feeds of ``source_dir`` and write the star schema under ``location``.

    The shared intermediates are staged as Parquet in the checkpoint folder while the tables are
    validated and written, so the feeds are read and de-duplicated once and a lost executor
    re-reads staged files instead of recomputing the load.
    """
    feeds = read_feeds(spark, source_dir)
    return load_feeds(StarStore(spark, location), feeds.transactions, feeds.customers, feeds.products, stop_after)


def load_feeds(store: StarStore, transactions: DataFrame, customers: DataFrame, products: DataFrame, stop_after: str | None = None) -> LoadResult:
    """Build the star schema from the given feed rows, validate it and write it to ``store``."""
    star = build_star_schema(transactions, customers, products)
    with materialised(star) as ready:
        tables = star_tables(ready)
        validate_star(tables)
        written = write_star(store, tables, stop_after)
    return LoadResult(store, star, written)


@contextmanager
def materialised(star: StarSchema):
    """Write the pieces every output table shares (conformed customers, products and the
    checked sales) once as staged Parquet in the cluster's checkpoint folder and yield the load
    rebuilt on the staged files, with its median fill read from the staged checked sales.

    Reading back cuts the lineage, so a lost executor re-reads files instead of re-running the
    load, and nothing large has to stay in executor memory.  The staging folder is made by this
    call and removed when the block ends.
    """
    spark = star.checked.sparkSession
    folder = run_folder(spark, "load-staging")
    try:
        star.conformed_customers.write.parquet(f"{folder}/conformed_customers")
        star.products.write.parquet(f"{folder}/products")
        conformed = spark.read.parquet(f"{folder}/conformed_customers")
        products = spark.read.parquet(f"{folder}/products")
        customers = valid_customers(conformed)
        # No table keeps the arrival time or the feed's total, which hardly compress, and only the quarantine shows date texts.
        needed = check_sales(star.current, customers, products).drop("ingested_at", "total_price")
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("sale_date"))
        needed.withColumn("sale_date", rejected_text).write.option("compression", COMPRESSION).parquet(f"{folder}/checked")
        checked = spark.read.parquet(f"{folder}/checked")
        staged = replace(
            star, conformed_customers=conformed, customers=customers, products=products, checked=checked
        )
        yield staged.filled_from_checked()
    finally:
        _remove_own_folder(spark, folder)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)
