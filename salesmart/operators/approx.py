"""Approximate aggregates for very large histories: sketches instead of exact distinct counts,
sorts or global ranks.  Each one is a single aggregation that combines partial sketches on the
map side.

``approx_count_distinct`` is HyperLogLog++ with the given relative standard deviation;
``percentile_approx`` is a Greenwald-Khanna summary whose rank error is at most n / accuracy and
which always returns a value of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_text

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_monthly_active_customers(facts: DataFrame) -> DataFrame:
    """Estimated distinct buyers per sales month."""
    return (
        facts.groupBy(month_text(F.col("sale_date")).alias("sales_month"))
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("active_customers_approx"))
        .orderBy("sales_month")
    )


def approx_product_buyers(facts: DataFrame) -> DataFrame:
    """Estimated distinct buyers per product."""
    return facts.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("buyers_approx")
    )


def approx_median_units(current: DataFrame) -> DataFrame:
    """An observed units value whose rank is within n / accuracy of the median."""
    return current.where(F.col("units_sold").isNotNull()).agg(
        F.percentile_approx("units_sold", 0.5, QUANTILE_ACCURACY).alias("median_units_approx")
    )


def approx_spend_deciles(rfm: DataFrame) -> DataFrame:
    """Approximate decile boundaries of spend per buyer (observed values, non-decreasing)."""
    probs = [d / 10 for d in range(1, 10)]
    bounds = rfm.agg(F.percentile_approx("monetary", probs, QUANTILE_ACCURACY).alias("b"))
    return bounds.select(F.posexplode("b").alias("pos", "boundary")).select(
        (F.col("pos") + 1).cast("int").alias("decile"), "boundary"
    )


def approx_top_share(spend: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Estimated share (percent) of all spend held by the top ``fraction`` of customers.

    An approximate quantile gives the spend at the cut-off; customers above it count fully and
    the remaining places of the tier are filled at the cut-off value.  Two aggregations, no sort.
    """
    stats = spend.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("spend", 1.0 - fraction, QUANTILE_ACCURACY).alias("cut"),
        F.sum("spend").alias("total"),
    )
    marked = spend.withColumn("_stats", stats.select(F.struct("n", "cut", "total")).scalar())
    cut = F.col("_stats.cut")
    above = marked.agg(
        F.count_if(F.col("spend") > cut).alias("above_n"),
        F.sum(F.when(F.col("spend") > cut, F.col("spend"))).alias("above_sum"),
        F.first("_stats").alias("_stats"),
    )
    keep = F.floor(F.col("_stats.n") * F.lit(fraction))
    top = F.coalesce(F.col("above_sum"), F.lit(0)) + F.greatest(keep - F.col("above_n"), F.lit(0)) * F.col("_stats.cut")
    total = F.col("_stats.total")
    return above.select(
        F.when(total != 0, F.lit(100.0) * top.cast("double") / total.cast("double")).alias("top_share_percentage")
    )
