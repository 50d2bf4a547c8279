"""Cuts a corpus into shards of limited size by extendible hashing.

Every row has a 64-bit hash.  A shard is a prefix of its bits, and only a prefix whose rows exceed
the limit is split on the next bit, so dense regions get long prefixes and others stay short.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved

MAX_BYTES = 64 << 20
BROADCAST_BUCKETS = 1_000_000
SPARE_BITS = 4


def _prefix(hash_: Column | str, bits: Column | int) -> Column:
    """The first bits of a hash, as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(hash_), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def build_directory(rows: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """(bucket, shard, shard_bytes) for ``rows`` (hash, bytes): which prefix serves as shard of each finer one.

    Sizes are added up once for a few bits more than an even spread needs, and only what is still
    too large goes on to more bits.  Rows with one hash can't be told apart and stay together.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth, step, found = 0, ceil(log2(max(1, total / max_bytes))) + SPARE_BITS, []
    while True:
        finest = min(64, depth + step)
        buckets = rows.groupBy(_prefix("hash", finest).alias("bucket")).agg(F.sum("bytes").alias("bytes"))
        levels = buckets.select("bucket", "bytes", F.explode(F.sequence(F.lit(depth), F.lit(finest))).alias("bits")).withColumn("shard", F.expr("substring(bucket, 1, bits)"))
        sizes = levels.groupBy("shard", "bits").agg(F.sum("bytes").alias("shard_bytes"))
        fits = levels.select("bucket", "shard", "bits").join(sizes, ["shard", "bits"]).where((F.col("shard_bytes") <= max_bytes) | (F.col("bits") == 64))
        first = fits.groupBy("bucket").agg(F.min(F.struct("bits", "shard", "shard_bytes")).alias("s")).select("bucket", "s.shard", "s.shard_bytes").transform(saved)
        found.append(first)
        too_large = buckets.join(first, "bucket", "left_anti").select("bucket")
        if finest == 64 or too_large.isEmpty():
            return reduce(DataFrame.union, found)
        rows = rows.withColumn("bucket", _prefix("hash", finest)).join(too_large, "bucket").select("hash", "bytes").transform(saved)
        depth, step = finest, 8


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (its hash prefix) and ``shard_bytes`` (UTF-8 bytes of its texts).

    No shard exceeds ``max_bytes``, but for a text that does so alone: it gets the shard ``large-``
    and its hash.  A NULL text has no bytes.  Equal rows share a hash; if their copies together are
    too large for a shard, they are numbered and dealt out by number.  Columns named like the new
    ones are replaced.
    """
    own = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    rows = docs.select(F.struct(*own).alias("doc")).withColumn("hash", F.xxhash64("doc")).withColumn("bytes", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long"))
    small = rows.where(F.col("bytes") <= max_bytes)
    narrow = small.select("hash", "bytes").transform(saved)
    directory = build_directory(narrow, max_bytes)
    copies = directory.where((F.col("shard_bytes") > max_bytes) & (F.length("shard") == 64)).select("shard")
    if not copies.isEmpty():
        # Equal rows are counted before they are dealt out, so they never meet in one task.
        crowded = copies.select(F.conv("shard", 2, -10).cast("long").alias("hash"))
        numbered = small.join(crowded, "hash").groupBy("doc", "hash", "bytes").count()
        numbered = numbered.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))).alias("copy"), "hash", "bytes")
        small = small.join(crowded, "hash", "left_anti").select("doc", "hash", "bytes").union(numbered.select("doc", F.xxhash64("hash", "copy"), "bytes"))
        directory = build_directory(small.select("hash", "bytes").transform(saved), max_bytes)
    return _look_up(small, directory).union(
        rows.where(F.col("bytes") > max_bytes).select("doc", F.concat(F.lit("large-"), F.hex("hash")), "bytes")
    ).select("doc.*", "shard", F.col("bytes").alias("shard_bytes"))


def _look_up(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds its shard to every row; buckets come in a few lengths, each of them a plain lookup."""
    lengths = sorted(r[0] for r in directory.select(F.length("bucket")).distinct().collect())
    if directory.count() <= BROADCAST_BUCKETS:
        directory = F.broadcast(directory)
    keyed = rows.withColumn("prefixes", F.array(*[_prefix("hash", n) for n in lengths]).cast("array<string>"))
    found = keyed
    for i, n in enumerate(lengths):
        level = directory.where(F.length("bucket") == n).select(F.col("bucket").alias(f"bucket{i}"), F.col("shard").alias(f"shard{i}"), F.col("shard_bytes").alias(f"bytes{i}"))
        found = found.join(level, F.col("prefixes")[i] == F.col(f"bucket{i}"), "left")
    pick = lambda name: F.coalesce(*[F.col(f"{name}{i}") for i in range(len(lengths))]) if lengths else F.lit(None)
    return found.select("doc", pick("shard").cast("string").alias("shard"), pick("bytes").cast("long").alias("bytes"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> None:
    """Writes one folder per shard, each from a single task."""
    assign_shards(docs, max_bytes).repartition("shard").write.partitionBy("shard").parquet(path)
