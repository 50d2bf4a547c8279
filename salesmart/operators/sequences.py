"""In which order customers move through product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved


def next_category_sequences(purchases: DataFrame, min_percentage: float = 25, longest: int = 3) -> DataFrame:
    """Sequences of categories that at least ``min_percentage`` percent of buyers follow, and how often the last step is taken.

    ``purchases`` has customer_id, category and sale_date.  A buyer follows a sequence by buying from each category
    on a later day than from the one before, whatever else they buy.  ``confidence`` is the share of those who
    follow ``history`` that go on to ``next_category``.

    Only sequences that enough buyers follow are continued, as a longer one can't have more followers.  Every
    buyer is one row with at most one entry per category and day, so growing a sequence needs no join of sales.
    """
    days = purchases.groupBy("customer_id", "category").agg(F.sort_array(F.collect_set("sale_date")).alias("days"))
    buyers = days.groupBy("customer_id").agg(F.collect_list(F.struct("category", "days")).alias("bought")).transform(saved)
    needed = buyers.count() * min_percentage / 100
    # reached: the first day by which the buyer has followed the whole sequence.
    followed = buyers.select("bought", F.explode("bought").alias("b")).select("bought", F.array("b.category").alias("sequence"), F.get("b.days", F.lit(0)).alias("reached"))
    known = followed.groupBy("sequence").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= needed).transform(saved)
    found = None
    for _ in range(longest - 1):
        # At most one row per sequence of a catalogue's few categories.
        followed = followed.join(F.broadcast(known.select("sequence")), "sequence", "left_semi")
        step = followed.select("bought", "sequence", "reached", F.explode("bought").alias("b"))
        later = F.get(F.filter("b.days", lambda day: day > F.col("reached")), F.lit(0))
        followed = step.select("bought", F.array_append("sequence", F.col("b.category")).alias("sequence"), later.alias("reached")).where("reached is not null")
        longer = followed.groupBy("sequence").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= needed).transform(saved)
        history = F.slice("sequence", 1, F.size("sequence") - 1).alias("history")
        before = known.select(F.col("sequence").alias("history"), F.col("buyers").alias("before"))
        steps = longer.select(history, F.element_at("sequence", -1).alias("next_category"), "buyers").join(before, "history")
        steps = steps.select("history", "next_category", "buyers", (F.col("buyers") / F.col("before")).alias("confidence"))
        found, known = steps if found is None else found.union(steps), longer
    return found
