"""Exact top-N membership without a global window.

A window over all customers would put every row in one task.  Instead an approximate
quantile proposes a narrow band of values around the cut-off, exact counts verify it, and only
the rows inside the band are ranked: range-partitioned and sorted by (value desc, id asc),
written to the checkpoint folder so their layout is fixed, numbered within each partition, and
offset by the counts of the partitions before.  Rows above the band are in, rows below are out.
If the band cannot be verified it widens to every row, which stays exact.  The input should be
materialised (checkpointed or persisted), since the selection runs several passes over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10000

# Rows of the band ranked per partition; the band is split into at most the shuffle partitions.
ROWS_PER_BAND_PARTITION = 1_000_000
_POSITION_BITS = 33


def _band(scored: DataFrame, value: str, keep: int, total: int) -> tuple:
    """(low, high, rows above high, rows in the band): a value band that must contain the
    ``keep``-th largest row."""
    q = 1.0 - keep / total
    slack = 4.0 / ACCURACY + 1.0 / total
    lo_q, hi_q = max(0.0, q - slack), min(1.0, q + slack)
    lo, hi = scored.agg(
        F.percentile_approx(value, [lo_q, hi_q], ACCURACY).alias("p")
    ).first()["p"]
    counts = scored.agg(
        F.count_if(F.col(value) > F.lit(hi)).alias("above"),
        F.count_if(F.col(value) >= F.lit(lo)).alias("at_least"),
    ).first()
    if counts["above"] < keep <= counts["at_least"]:
        return lo, hi, counts["above"], counts["at_least"] - counts["above"]
    bounds = scored.agg(F.min(value), F.max(value)).first()
    return bounds[0], bounds[1], 0, total


def flag_top(
    scored: DataFrame,
    value: str,
    key: str,
    keep: int,
    flag: str = "is_top",
    rows_per_partition: int = ROWS_PER_BAND_PARTITION,
) -> DataFrame:
    """``scored`` with boolean ``flag``: true for the first ``keep`` rows in order of ``value``
    descending, then ``key`` ascending.  Needs a unique ``key`` and a non-null ``value``."""
    if keep <= 0:
        return scored.withColumn(flag, F.lit(False))
    total = scored.count()
    if keep >= total:
        return scored.withColumn(flag, F.lit(True))
    lo, hi, above, band_rows = _band(scored, value, keep, total)
    in_band = (F.col(value) >= F.lit(lo)) & (F.col(value) <= F.lit(hi))
    outside = scored.where(~in_band).withColumn(flag, F.col(value) > F.lit(hi))

    limit = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(limit, band_rows // max(1, rows_per_partition) + 1))
    ordered = (
        scored.where(in_band)
        .repartitionByRange(parts, F.desc(value), F.asc(key))
        .sortWithinPartitions(F.desc(value), F.asc(key))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = sorted((r["_part"], r["count"]) for r in ordered.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets += [F.lit(part), F.lit(running)]
        running += size
    offset = F.element_at(F.create_map(*offsets), F.col("_part"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    rank = F.lit(above) + offset + local + 1
    band = ordered.withColumn(flag, rank <= F.lit(keep)).drop("_part", "_pos")
    return outside.unionByName(band)
