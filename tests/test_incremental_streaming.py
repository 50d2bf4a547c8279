import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators.cleaning import build_star_schema
from salesmart.operators.features import rfm_features
from salesmart.operators.reports import monthly_trend
from salesmart.plans.incremental import incremental_load, upsert_customers
from salesmart.sources.feeds import read_feed, read_feeds
from salesmart.sources.store import StarStore
from salesmart.streaming import jobs
from salesmart.streaming.feeds import feed_stream, run_stream
from salesmart.streaming.jobs import CustomerStream, TransactionStream


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def expected(spark, small):
    feeds = read_feeds(spark, small)
    star = build_star_schema(feeds.transactions, feeds.customers, feeds.products)
    facts = star.facts.checkpoint()
    return {
        "facts": _rows(facts),
        "customers": _rows(star.customers),
        "months": _rows(monthly_trend(facts)),
        "rfm": _rows(rfm_features(facts)),
        "quarantine": _rows(star.quarantine.groupBy("reason").count()),
    }


@pytest.mark.parametrize("cutoff", ["2024-06-01 00:00:00", "2025-01-01 00:00:00", "2025-11-30 00:00:00"])
def test_incremental_load_does_not_depend_on_cutoff(spark, small, expected, scratch, cutoff):
    store = StarStore(spark, scratch)
    incremental_load(spark, small, store, until=dt.datetime.fromisoformat(cutoff))
    facts = incremental_load(spark, small, store)
    assert _rows(facts) == expected["facts"]
    again = incremental_load(spark, small, store)
    assert _rows(again) == expected["facts"]


def test_upserts_converge_for_any_split(spark, small, expected, scratch):
    feed = read_feed(spark, small, "customer_feed")
    store = StarStore(spark, scratch)
    marks = ["2023-01-01", "2024-01-01", "2025-01-01"]
    bounds = [None] + marks + [None]
    batches = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo:
            cond &= F.col("updated_at") >= F.lit(lo).cast("timestamp_ntz")
        if hi:
            cond &= F.col("updated_at") < F.lit(hi).cast("timestamp_ntz")
        batches.append(feed.where(cond))
    for batch in batches + batches[::-1]:
        upsert_customers(store, batch)
    assert _rows(store.read("dim_customers")) == expected["customers"]


def _split_feed(spark, small, folder, name, column, marks):
    """Write one feed as several arrival-ordered files so the stream sees several batches."""
    feed = read_feed(spark, small, name)
    bounds = [None] + marks + [None]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        cond = F.lit(True)
        if lo:
            cond &= F.col(column) >= F.lit(lo).cast("timestamp_ntz")
        if hi:
            cond &= F.col(column) < F.lit(hi).cast("timestamp_ntz")
        part = os.path.join(folder, f"part{i}")
        feed.where(cond).coalesce(1).write.parquet(part)
        paths.append(part)
    return paths


def _publish(spark, part, folder, name, index):
    """Move one prepared part file into the stream folder as ``<name>-<index>.parquet``."""
    (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
    os.rename(os.path.join(part, file), os.path.join(folder, f"{name}-{index:03d}.parquet"))


def test_transaction_stream_matches_batch_and_resumes(spark, small, expected, tmp_path):
    source = str(tmp_path / "incoming")
    os.makedirs(source)
    for static in ("customer_feed", "product_feed"):
        read_feed(spark, small, static).coalesce(1).write.parquet(str(tmp_path / static))
        _publish(spark, str(tmp_path / static), source, static, 0)
    os.rename(os.path.join(source, "customer_feed-000.parquet"), os.path.join(source, "customer_feed.parquet"))
    os.rename(os.path.join(source, "product_feed-000.parquet"), os.path.join(source, "product_feed.parquet"))
    parts = _split_feed(spark, small, str(tmp_path / "parts"), "transaction_feed", "ingested_at",
                        ["2024-01-01", "2024-09-01", "2025-06-01"])
    store = StarStore(spark, str(tmp_path / "store"))
    stream = TransactionStream(spark, source, store)
    progress = str(tmp_path / "progress")
    for i, part in enumerate(parts[:2]):
        _publish(spark, part, source, "transaction_feed", i)
    stream.run(progress)
    for i, part in enumerate(parts[2:], start=2):
        _publish(spark, part, source, "transaction_feed", i)
    stream.run(progress)
    assert _rows(store.read("fact_sales")) == expected["facts"]
    assert _rows(store.read("monthly_revenue")) == expected["months"]
    assert _rows(store.read("rfm_state")) == expected["rfm"]
    assert _rows(store.read("quarantine_counts")) == expected["quarantine"]
    updates = spark.read.parquet(f"{store.location}/monthly_revenue_updates")
    assert updates.select("batch_id").distinct().count() == len(parts)
    stream.run(progress)
    assert _rows(store.read("fact_sales")) == expected["facts"]


def test_customer_stream_matches_batch(spark, small, expected, tmp_path):
    source = str(tmp_path / "incoming")
    os.makedirs(source)
    parts = _split_feed(spark, small, str(tmp_path / "parts"), "customer_feed", "updated_at", ["2023-06-01", "2024-06-01"])
    for i, part in enumerate(parts):
        _publish(spark, part, source, "customer_feed", i)
    store = StarStore(spark, str(tmp_path / "store"))
    CustomerStream(spark, source, store).run(str(tmp_path / "progress"))
    assert _rows(store.read("dim_customers")) == expected["customers"]


def test_transaction_stream_refreshing_every_few_batches(spark, small, expected, tmp_path):
    source = str(tmp_path / "incoming")
    os.makedirs(source)
    for static in ("customer_feed", "product_feed"):
        read_feed(spark, small, static).coalesce(1).write.parquet(str(tmp_path / static))
        _publish(spark, str(tmp_path / static), source, static, 0)
        os.rename(os.path.join(source, f"{static}-000.parquet"), os.path.join(source, f"{static}.parquet"))
    parts = _split_feed(spark, small, str(tmp_path / "parts"), "transaction_feed", "ingested_at",
                        ["2024-01-01", "2024-09-01", "2025-06-01"])
    for i, part in enumerate(parts):
        _publish(spark, part, source, "transaction_feed", i)
    store = StarStore(spark, str(tmp_path / "store"))
    outputs, progress = ("facts", "quarantine_counts"), str(tmp_path / "progress")
    # Stopped after the last batch was logged, before it was in the outputs.
    stopped = TransactionStream(spark, source, store, outputs=outputs, refresh_every=3)
    run_stream(feed_stream(spark, source, "transaction_feed"), stopped.handle, progress)
    assert store.read("fact_sales").count() < len(expected["facts"])
    TransactionStream(spark, source, store, outputs=outputs, refresh_every=3).run(progress)
    assert _rows(store.read("fact_sales")) == expected["facts"]
    assert _rows(store.read("quarantine_counts")) == expected["quarantine"]


def test_backlog_takes_few_batches(spark, small, tmp_path):
    source = str(tmp_path / "incoming")
    read_feed(spark, small, "customer_feed").repartition(10).write.parquet(f"{source}/customer_feed.parquet")
    sizes = []
    run_stream(feed_stream(spark, source, "customer_feed"), lambda batch, _: sizes.append(batch.count()), str(tmp_path / "progress"))
    assert 2 <= len(sizes) <= 4 and sum(sizes) == read_feed(spark, small, "customer_feed").count()


def test_backlog_conforms_customers_once(spark, small, tmp_path, monkeypatch):
    source, conformed = str(tmp_path / "incoming"), []
    for name in ("customer_feed", "product_feed"):
        read_feed(spark, small, name).write.parquet(f"{source}/{name}.parquet")
    read_feed(spark, small, "transaction_feed").repartition(3).write.parquet(f"{source}/transaction_feed.parquet")
    conform = jobs.conform_customers
    monkeypatch.setattr(jobs, "conform_customers", lambda feed: conformed.append(feed) or conform(feed))
    store = StarStore(spark, str(tmp_path / "store"))
    TransactionStream(spark, source, store, outputs=("quarantine_counts",)).run(str(tmp_path / "progress"))
    assert store.last_batch(jobs.LOG) == 2 and len(conformed) == 1


def test_upsert_conforms_customers_once(spark, small, scratch, monkeypatch):
    store, plans = StarStore(spark, scratch), {}
    overwrite = store.overwrite
    monkeypatch.setattr(store, "overwrite", lambda table, df: plans.update({table: df._jdf.queryExecution().toString()}) or overwrite(table, df))
    upsert_customers(store, read_feed(spark, small, "customer_feed"))
    assert "Aggregate" in plans["customer_versions"]
    assert "Aggregate" not in plans["dim_customers"] + plans["quarantine_customers"]


def test_streamed_scores_add_up_the_sales_once(spark, small, tmp_path, monkeypatch):
    store, plans = StarStore(spark, str(tmp_path / "store")), {}
    overwrite = store.overwrite
    monkeypatch.setattr(store, "overwrite", lambda table, df: plans.update({table: df._jdf.queryExecution().toString()}) or overwrite(table, df))
    TransactionStream(spark, small, store, outputs=("rfm",)).run(str(tmp_path / "progress"))
    assert "total_price" in plans["buyer_sales"] and "total_price" not in plans["rfm_state"]
    log = store.read(jobs.LOG)
    assert log.where("parsed_date is not null and sale_date = cast(parsed_date as string)").isEmpty()
