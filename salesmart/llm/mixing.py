"""Mixes sources to target weights by Poisson replication.

Every document is repeated a random number of times.  The mean is what brings its source to its
share of the mix; the number is read off the Poisson distribution at a point hashed from the
document and a seed, so every run gives the same mix and no source is counted out in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 17
# A Poisson count with a larger mean is the sum of several with means up to this one.
MAX_MEAN = 16
# Beyond this count a mean of 16 leaves less than one chance in 10^20.
MAX_COUNT = 70
BROADCAST_SOURCES = 100_000


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, total: int | None = None) -> DataFrame:
    """(source, rate): how often a document of each source has to appear on average.

    ``weights`` (source, weight) gives each source's share of the mix, in any unit; sources it
    leaves out get none, and without it all sources weigh the same.  ``total`` is the size of the
    mix in documents, by default that of ``docs``.  NULL is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = weighted.agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).first()
    if not totals["weight"]:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    return weighted.select("source", (F.col("weight") / totals["weight"] * (totals["n"] if total is None else total) / F.col("n")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))
    step = lambda acc, k: F.struct(
        (acc["p"] * mean / k).alias("p"), (acc["sum"] + acc["p"] * mean / k).alias("sum"), F.array_append(acc["all"], acc["sum"] + acc["p"] * mean / k).alias("all")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_COUNT)), start, step)["all"]


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: int | None = None, seed: int = SEED) -> DataFrame:
    """The mix in random order: the columns of ``docs``, and ``copy`` counting a document's repeats from 1.

    A column named ``copy`` in ``docs`` is replaced.  Rows alike in doc_id and text are repeated
    equally often.  An empty table gives an empty mix.
    """
    rates = repetition_rates(docs, weights, total).select(F.col("source").alias("rated"), F.ceil(F.greatest(F.col("rate") / MAX_MEAN, F.lit(1.0))).cast("int").alias("parts"), "rate")
    rates = rates.withColumn("chances", _cumulative(F.col("rate") / F.col("parts")))
    if docs.select("source").distinct().count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    point = lambda part: F.shiftrightunsigned(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed), part), 11) / F.lit(float(1 << 53))
    below = lambda u: F.size(F.filter("chances", lambda c: c <= u))
    count = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("parts")), point), F.lit(0), lambda n, u: n + below(u))
    return (
        docs.select(F.struct("*").alias("doc")).join(rates, F.col("doc.source").eqNullSafe(F.col("rated")))
        .withColumn("count", count)
        .select("doc", F.explode(F.when(F.col("count") > 0, F.sequence(F.lit(1), F.col("count")))).alias("copy"))
        .withColumn("place", F.xxhash64("doc.doc_id", "doc.text", "copy", F.lit(seed + 1)))
        .repartition("place").sortWithinPartitions("place")
        .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"], "copy")
    )
