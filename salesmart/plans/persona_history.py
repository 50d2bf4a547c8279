"""Dated snapshots of buyers' personas, and how buyers moved between two of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.operators import clustering as C
from salesmart.plans.segment import prepare_buyers


def store_personas(facts: DataFrame, as_of: dt.date, centres: dict[int, C.Centre], path: str) -> None:
    """Score buyers as they stood on ``as_of`` and store their personas as that date's partition of ``path``.

    A rerun replaces the partition of its own date and leaves all others alone.
    """
    buyers = prepare_buyers(facts, as_of=as_of)
    assigned = C.assign_clusters(buyers.scaled, centres)
    personas = C.label_customers(assigned, C.persona_map_from_profile(C.cluster_profile(assigned)))
    dated = personas.select("customer_id", "segment", F.lit(as_of).cast("date").alias("as_of"))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
    buyers.release()


def persona_transitions(spark: SparkSession, path: str, earlier: dt.date, later: dt.date) -> DataFrame:
    """Buyers per pair of personas in two stored snapshots, and their share of all with the same earlier one.

    Buyers found only in the later snapshot come from ``Unsegmented``.
    """
    snapshots = spark.read.schema("customer_id long, segment string, as_of date").parquet(path)
    at = lambda day, name: snapshots.where(F.col("as_of") == F.lit(day)).select("customer_id", F.col("segment").alias(name))
    moved = at(earlier, "from_segment").join(at(later, "to_segment"), "customer_id", "right").fillna(S.UNSEGMENTED, "from_segment")
    # One row per earlier persona, each with its few later ones.
    pairs = moved.groupBy("from_segment", "to_segment").agg(F.count("*").alias("buyers"))
    grouped = pairs.groupBy("from_segment").agg(F.sum("buyers").alias("all"), F.collect_list(F.struct("to_segment", "buyers")).alias("to"))
    share = (100 * F.col("buyers") / F.col("all")).alias("share_percentage")
    return grouped.select("from_segment", "all", F.inline("to")).select("from_segment", "to_segment", "buyers", share).orderBy("from_segment", "to_segment")
