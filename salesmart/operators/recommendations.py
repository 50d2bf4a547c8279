"""Products to offer each buyer, from what buyers of the same products also bought."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.behaviour import product_affinity
from salesmart.session import run_folder

# Shares are whole numbers of this unit, so that their sums don't depend on the order of adding.
SHARE_UNITS = 1_000_000_000
# Scores of buyers and products that one task ranks in memory.
SCORES_PER_TASK = 1_000_000


def also_bought(facts: DataFrame) -> DataFrame:
    """(product_id, candidate, share): which share of a product's buyers also bought each other product."""
    pairs = product_affinity(facts)
    share = lambda buyers: F.floor(F.col("common_buyers") * SHARE_UNITS / F.col(buyers)).alias("share")
    there = pairs.select("product_id", F.col("other_product_id").alias("candidate"), share("buyers"))
    return there.union(pairs.select(F.col("other_product_id"), F.col("product_id"), share("other_buyers")))


def recommend_products(facts: DataFrame, as_of: dt.date, per_buyer: int = 10) -> DataFrame:
    """The ``per_buyer`` best products for every buyer known on ``as_of``, none of which they have bought: customer_id, rank, product_id.

    A product scores the share of buyers it has in common with each product the buyer owns, added up.  So common
    tastes count, and without any the best-sellers lead.  Best-sellers also fill up what has no buyer in common.
    Later facts play no part.
    """
    known = facts.where(F.col("sale_date") <= F.lit(as_of)).select("customer_id", "product_id")
    # Read back from files, so that Spark knows its size and shares it with all tasks only if it is small.
    path = run_folder(facts.sparkSession, "also-bought")
    also_bought(known).write.parquet(path)
    shares = facts.sparkSession.read.parquet(path)
    # Sales move once, to their buyers; all that follows happens there.  No list is longer than the catalogue.
    # Every buyer has a score for nearly every product: with so many tasks, these fit in memory and needn't be spilled.
    size = known.agg(F.approx_count_distinct("customer_id").alias("buyers"), F.approx_count_distinct("product_id").alias("products")).first()
    tasks = max(1, math.ceil(size["buyers"] * size["products"] / SCORES_PER_TASK))
    owned = known.repartition(tasks, "customer_id").groupBy("customer_id").agg(F.collect_set("product_id").alias("owned"))
    scores = owned.select("customer_id", F.explode("owned").alias("product_id")).join(shares, "product_id").groupBy("customer_id", "candidate").agg(F.sum("share").alias("score"))
    best_first = lambda score, product: F.sort_array(F.collect_list(F.struct((-F.col(score)).alias("order"), F.col(product).alias("product_id"))))["product_id"]
    liked = scores.groupBy("customer_id").agg(best_first("score", "candidate").alias("liked"))
    sold = known.groupBy("product_id").agg(F.count_distinct("customer_id").alias("buyers"))
    offers = owned.join(liked, "customer_id", "left").withColumn("best_sellers", sold.agg(best_first("buyers", "product_id")).scalar())
    new = F.array_except(F.concat(F.coalesce("liked", F.array().cast("array<bigint>")), "best_sellers"), "owned")
    ranked = offers.select("customer_id", F.posexplode(F.slice(new, 1, per_buyer)).alias("place", "product_id"))
    return ranked.select("customer_id", (F.col("place") + 1).alias("rank"), "product_id")
