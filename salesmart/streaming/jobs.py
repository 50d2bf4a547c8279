"""Stream jobs over the transaction and customer feeds.

Transactions: every micro-batch is stored as a partition of the change log, named after its id, so a
batch replayed after a failure replaces itself: nothing is lost or applied twice.  Every ``refresh_every``
batches (and when the stream catches up) the requested outputs are refreshed from the current
versions in the log with the same operators as the batch load, so a
late record or a correction revises facts, monthly totals, buyer scores and quarantine counts
(the median units fill included).  Monthly totals are also emitted as updates: each refresh
appends the months whose values changed to ``monthly_revenue_updates/batch_id=<n>``.

Customers: every micro-batch is merged by key into the stored versions and the dimension is
re-conformed, exactly as the batch upsert does, so repeats and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.operators.cleaning import conform_customers, conform_products, split_sale_dates, star_schema_of
from salesmart.operators.features import buyer_sales, rfm_of_buyers
from salesmart.operators.reports import monthly_trend
from salesmart.plans.incremental import upsert_customers
from salesmart.plans.load import materialised
from salesmart.session import saved
from salesmart.sources.feeds import read_feed
from salesmart.sources.store import StarStore
from salesmart.streaming.feeds import feed_stream, run_stream

OUTPUTS = ("facts", "monthly_revenue", "rfm", "quarantine_counts")
LOG = "transactions_log"
BUYERS = "buyer_sales"
# The newest batch that the outputs include.
REFRESHED = "stream_refreshed"


class TransactionStream:
    """Keeps star-schema outputs current while the transaction feed streams in.

    ``customer_feed`` and ``product_feed`` are static tables read from ``source_dir``: once while a
    backlog is worked off, at every refresh of a stream without end.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: StarStore, outputs=OUTPUTS,
                 refresh_every: int = 1):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown stream outputs {sorted(unknown)}")
        self.spark = spark
        self.source_dir = source_dir
        self.store = store
        self.outputs = tuple(outputs)
        self.refresh_every = max(1, int(refresh_every))
        self.backlog = False
        self.kept_dimensions = None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: log the batch, and refresh the outputs every ``refresh_every``
        batches (the log write is all a batch costs in between)."""
        rows = batch.select(*S.TRANSACTION_FEED.fieldNames())
        dated = split_sale_dates(rows)  # once here, not at every refresh
        if not self.store.exists(LOG):
            self.store.overwrite(LOG, self.spark.createDataFrame([], dated.schema))
        # A log begun without parsed dates goes on without them.
        self.store.write_batch(LOG, dated if "parsed_date" in self.store.read(LOG).columns else rows, str(batch_id))
        if (batch_id + 1) % self.refresh_every == 0:
            self.refresh(batch_id)

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Conformed customers and products."""
        if self.kept_dimensions:
            return self.kept_dimensions
        customers = conform_customers(read_feed(self.spark, self.source_dir, "customer_feed"))
        products = conform_products(read_feed(self.spark, self.source_dir, "product_feed"))
        if self.backlog:
            self.kept_dimensions = saved(customers), saved(products)
        return self.kept_dimensions or (customers, products)

    def star(self):
        return star_schema_of(self.store.read(LOG), *self.dimensions())

    def refresh(self, batch_id: int) -> None:
        """Recompute the outputs from the current versions in the log, sharing one pass."""
        with materialised(self.star()) as star:
            facts = star.facts
            if "facts" in self.outputs:
                self.store.overwrite("fact_sales", facts)
                self.store.overwrite("quarantine_sales", star.quarantine)
            if "monthly_revenue" in self.outputs:
                self._emit_months(monthly_trend(facts), batch_id)
            if "rfm" in self.outputs:
                # The latest sale day of all is read off the buyers, so the sales are added up once.
                self.store.overwrite(BUYERS, buyer_sales(facts))
                self.store.overwrite("rfm_state", rfm_of_buyers(self.store.read(BUYERS)))
            if "quarantine_counts" in self.outputs:
                counts = star.quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("sales"))
                self.store.overwrite("quarantine_counts", counts)
        self.store.overwrite(REFRESHED, self.spark.createDataFrame([(batch_id,)], "batch_id long"))

    def refreshed(self) -> int | None:
        """Id of the batch after which the outputs were last refreshed, in this run or an earlier one."""
        return self.store.read(REFRESHED).first()["batch_id"] if self.store.exists(REFRESHED) else None

    def _emit_months(self, months: DataFrame, batch_id: int) -> None:
        current = months.checkpoint()
        if self.store.exists("monthly_revenue"):
            before = self.store.read("monthly_revenue").select(
                "month", F.col("revenue").alias("_revenue"), F.col("units").alias("_units")
            )
            changed = current.join(before, "month", "left").where(
                F.col("_revenue").isNull()
                | (F.col("_revenue") != F.col("revenue"))
                | (F.col("_units") != F.col("units"))
            ).select(*current.columns)
        else:
            changed = current
        changed.write.mode("overwrite").parquet(
            f"{self.store.location}/monthly_revenue_updates/batch_id={batch_id}"
        )
        self.store.overwrite("monthly_revenue", current)

    def run(self, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
        """Stream the transaction feed files of ``source_dir``.  With ``available_now`` the
        outputs are refreshed once more when the stream has caught up, if they lack a logged
        batch; it may be one that an earlier run logged before it was stopped."""
        source = feed_stream(self.spark, self.source_dir, "transaction_feed", files_per_batch)
        self.backlog, self.kept_dimensions = available_now, None
        query = run_stream(source, self.handle, checkpoint, available_now)
        logged, refreshed = self.store.last_batch(LOG), self.refreshed()
        if available_now and logged is not None and (refreshed is None or logged > refreshed):
            self.refresh(logged)
        return query


class CustomerStream:
    """Applies customer master versions to the stored dimension as they arrive."""

    def __init__(self, spark: SparkSession, source_dir: str, store: StarStore):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        upsert_customers(self.store, batch)

    def run(self, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
        source = feed_stream(self.spark, self.source_dir, "customer_feed", files_per_batch)
        return run_stream(source, self.handle, checkpoint, available_now)
