"""What buyers do next and what they buy together, and days whose revenue stands out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import saved


def product_affinity(facts: DataFrame) -> DataFrame:
    """Pairs of products bought by the same customers: buyers of each, of both, and the lift.

    Every buyer counts once per pair, however often they bought; a lift of 1 means that the two products have
    nothing to do with each other.  Pairs are added up before the shuffle, so that carries at most one row
    per pair and task, whatever the number of buyers.
    """
    baskets = facts.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")).transform(saved)
    # Each product also pairs with itself, which counts its buyers.
    first = baskets.select("products", F.posexplode("products").alias("place", "product_id"))
    pairs = first.select("product_id", F.explode(F.slice("products", F.col("place") + 1, F.size("products"))).alias("other_product_id"))
    common = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("common_buyers")).transform(saved)
    own = common.where("product_id = other_product_id")
    lift = F.col("common_buyers") * F.lit(baskets.count()) / (F.col("buyers") * F.col("other_buyers"))
    return (
        common.where("product_id < other_product_id")
        .join(own.select("product_id", F.col("common_buyers").alias("buyers")), "product_id")
        .join(own.select("other_product_id", F.col("common_buyers").alias("other_buyers")), "other_product_id")
        .select("product_id", "other_product_id", "buyers", "other_buyers", "common_buyers", lift.alias("lift"))
    )


def time_to_second_purchase(facts: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how many days new buyers take to come back on a later day.

    Buyers who haven't come back count among those who could have, for as long as they have been watched, so
    recent buyers don't pull the estimate down.  One row per number of days after which somebody returned.
    """
    days = facts.groupBy("customer_id").agg(F.slice(F.sort_array(F.collect_set("sale_date")), 1, 2).alias("days"))  # at most one entry per day
    until = F.coalesce(F.get("days", F.lit(1)), F.col("last_day"))
    waits = days.withColumn("last_day", facts.agg(F.max("sale_date")).scalar()).select(
        F.datediff(until, F.get("days", F.lit(0))).alias("days"), (F.size("days") == 2).alias("came_back")
    )
    per_day = waits.groupBy("days").agg(F.count("*").alias("ended"), F.count_if("came_back").alias("returned"))
    # From here on there is at most one row per calendar day of the data.
    later = Window.orderBy(F.desc("days"))
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(later)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", (1 - still_away).alias("returned_share")).orderBy("days")


def _median(values: Column) -> Column:
    """Median of a non-empty array; the mean of the middle two for an even number."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def revenue_anomalies(facts: DataFrame, weeks: int = 3, min_neighbours: int = 3, tolerance: float = 5.0) -> DataFrame:
    """Daily revenue without gaps, what the same weekday in the weeks around it suggests, and days far from that.

    A day is a spike or drop if it misses the median of its neighbours by more than ``tolerance`` times the usual
    distance: the greater of that over all days and that among its neighbours.  A busy season lifts the
    neighbours too, so it isn't flagged.
    """
    by_day = facts.groupBy(F.col("sale_date").alias("day")).agg(F.sum("total_price").alias("revenue")).transform(saved)
    calendar = by_day.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).where("days is not null").select(F.explode("days").alias("day"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue")
    every_day = calendar.join(by_day, "day", "left").select("day", revenue)
    # Without gaps, the same weekdays of the weeks around a day are the rows next to it.
    same_weekday = Window.partitionBy(F.weekday("day")).orderBy("day")
    around = F.array(*[F.lag("value", k).over(same_weekday) for k in range(-weeks, weeks + 1) if k])
    days = every_day.withColumn("value", F.col("revenue").cast("double")).withColumn("neighbours", F.array_compact(around))
    expected = F.when(F.size("neighbours") >= min_neighbours, _median(F.col("neighbours")))
    days = days.withColumn("expected", expected).transform(saved)
    usual = days.agg(F.median(F.abs(F.col("value") - F.col("expected")))).scalar()
    among_neighbours = _median(F.transform("neighbours", lambda n: F.abs(n - F.col("expected"))))
    spread = F.when(F.col("expected").isNotNull(), F.greatest("usual", among_neighbours))
    off = F.col("value") - F.col("expected")
    anomaly = F.when(off > tolerance * F.col("spread"), "spike").when(-off > tolerance * F.col("spread"), "drop")
    return days.withColumn("usual", usual).withColumn("spread", spread).select("day", "revenue", "expected", "spread", anomaly.alias("anomaly")).orderBy("day")


def daily_buyer_sketches(facts: DataFrame, precision: int = 14) -> DataFrame:
    """(day, buyers): a mergeable sketch of each day's distinct customers, of at most 2**precision bytes."""
    return facts.groupBy(F.col("sale_date").alias("day")).agg(F.hll_sketch_agg("customer_id", precision).alias("buyers"))


def buyers_in_periods(sketches: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct customers of each different period (first and last day), from daily sketches alone."""
    asked = sketches.sparkSession.createDataFrame(sorted(set(periods)), "period_start date, period_end date")
    bounds = F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in sorted(set(periods))])
    within = F.filter(bounds, lambda p: F.col("day").between(p["period_start"], p["period_end"]))
    merged = sketches.select("buyers", F.explode(within).alias("p")).groupBy("p.period_start", "p.period_end").agg(F.hll_union_agg("buyers").alias("all"))
    estimate = F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).alias("buyers_approx")
    return asked.join(merged, ["period_start", "period_end"], "left").select("period_start", "period_end", estimate).orderBy("period_start", "period_end")
