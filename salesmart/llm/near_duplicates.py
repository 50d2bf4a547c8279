"""SimHash near-duplicates, linked by meeting in the middle.

Two 64-bit fingerprints that differ in at most 2h bits have a common neighbour within h bits of
each.  So every fingerprint emits all its variants within h bits, and equal variants meet in the
shuffle.  Whoever meets at a variant is within 2h bits of all others there, so linking each to the
smallest loses nothing and never lists the pairs of a large group.

A ball of radius two has 2,081 variants.  To spare documents without any near neighbour that cost,
a first pass over parts of the fingerprints finds those that can have one; it drops no possible link.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.session import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; zero for a text without words."""
    found = (text or "").encode().lower().split()  # bytes: only A-Z and the six ASCII spaces count
    if not found:
        return 0
    joined, width = b" ".join(found), min(shingle_words, len(found))
    ends = list(accumulate(len(w) + 1 for w in found))
    spans = zip([0, *ends], ends[width - 1 :], strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans), dtype=">u8")
    set_bits = sum(
        np.unpackbits(hashes[i : i + HASHES_AT_ONCE].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64) for i in range(0, len(hashes), HASHES_AT_ONCE)
    )
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def with_flips(rows: DataFrame, radius: int) -> DataFrame:
    """Each row once for every set of up to ``radius`` of 64 bits, given as the number ``flips``."""
    rows = rows.withColumn("flips", F.lit(0).cast("long")).withColumn("below", F.lit(64))
    for _ in range(radius):
        # Bits are taken from the highest down, so that no set comes twice; -1 takes no more.
        rows = rows.withColumn("bit", F.explode(F.when(F.col("below") > 0, F.sequence(F.lit(-1), F.col("below") - 1)).otherwise(F.array(F.lit(-1)))))
        rows = rows.withColumn("flips", F.expr("if(bit < 0, flips, flips | shiftleft(1L, bit))")).withColumn("below", F.col("bit"))
    return rows.drop("below", "bit")


def _may_have_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that can lie within ``max_bits`` of another one.

    Of three parts of 64 bits, leave out the one where a pair differs most; at most two thirds of
    the differing bits remain, and the pair meets half-way on the other two parts.
    """
    parts = [(1 << 22) - 1, ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43]
    rest = max_bits - -(-max_bits // 3)
    kept = F.array(*[F.lit(~part if ~part >= -(1 << 63) else ~part + (1 << 64)).cast("long") for part in parts])
    keys = (
        with_flips(prints.select("print", F.explode(kept).alias("kept")), -(-rest // 2))
        .where(F.col("flips").bitwiseAND(F.col("kept")) == F.col("flips"))
        .select("print", F.col("print").bitwiseAND(F.col("kept")).bitwiseXOR(F.col("flips")).alias("key"))
    )
    same = Window.partitionBy("key")
    met = keys.select("print", (F.min("print").over(same) != F.max("print").over(same)).alias("met"))
    return met.where("met").select("print").distinct()


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``print``) within ``max_bits`` of each other.

    ``max_bits`` must be even.  Every link is within the distance; pairs inside a group are joined
    through their smallest common neighbours rather than listed.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides go half the way")
    near = _may_have_neighbours(prints, max_bits)
    variants = with_flips(near, max_bits // 2).select("print", F.col("print").bitwiseXOR(F.col("flips")).alias("variant"))
    met = variants.select("print", F.min("print").over(Window.partitionBy("variant")).alias("first"))
    links = met.where("print <> first").select(F.col("first").alias("a"), F.col("print").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are in one component if links of at most ``max_bits`` differing bits lead from one to
    the other; its id is the smallest doc_id in it.  NULL, empty and blank texts share fingerprint
    zero.  Repeated rows come back as often as they came.  A NULL doc_id gets its component's id,
    which is NULL only if no member has one.
    """
    prints = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")).transform(saved)
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    linked = roots.join(distinct, "print")
    component = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = distinct.join(linked.select("print", "root").join(component, "root"), "print", "left")
    # Stored first: the join then starts from two plain shuffles, of which adaptive execution can split a common fingerprint.
    by_print = by_print.select("print", F.coalesce("component_id", "first_id").alias("component_id")).transform(saved)
    return prints.join(by_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per component, in their own columns: that with the smallest doc_id.

    Rows are told apart by doc_id and text, so texts that share a doc_id are judged one by one, and a row that
    repeats another in both stays once.  Rows without a doc_id can't stand for a group and stay as they are.
    """
    same_text = F.xxhash64("text").alias("text_hash")
    named = docs.where("doc_id is not null")
    groups = near_duplicate_groups(named.select(F.struct("doc_id", same_text).alias("doc_id"), "text"), shingle_words, max_bits).transform(saved)
    surplus = groups.where("doc_id <> component_id").select("doc_id.doc_id", "doc_id.text_hash").distinct().alias("surplus")
    kept = named.join(surplus, (named["doc_id"] == F.col("surplus.doc_id")) & (F.xxhash64(named["text"]) == F.col("surplus.text_hash")), "left_anti")
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))
