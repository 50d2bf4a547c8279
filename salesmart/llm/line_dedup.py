"""Removes lines that repeat an earlier line, word for word or nearly so.

An exact similarity join over the lines' word sets.  Words are ordered from rare to common, so two
sets of Jaccard similarity t share one of the first few words of both; only lines that share such a
word, have fitting lengths and could still share enough words after it are compared in full.  A
128-bit sketch of each set, one parity bit per group of words, gives a lower bound of the words that
two sets don't share and spares most comparisons; it never rules out a match.

Words found in one line only are left out: no other line can share them.  Lines with equal sets are collapsed first.  Every line is then compared with the earliest line that
shares a run of rare words, and only lines without a match there with all others, so a large group of
variants costs one comparison each instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import words
from salesmart.session import run_folder

MIN_SIMILARITY = 0.8
# Words are counted per hash bucket.  The counts order words and show which occur only once, so sharing a bucket
# never loses a match.  The executors get a byte per bucket, whatever the number of words.
RARITY_BUCKETS = 1 << 24
# Bits of a word's hash kept to look lines up by; two words with equal bits cost a comparison, not a result.
WORD_BITS = 40
# Runs of words by which a line first looks for the earliest similar one, before all others are compared.
FIRST_RUNS = 5
RUN_WORDS = 2


def _stored(df: DataFrame) -> DataFrame:
    """``df`` read back from a new table in the shared folder; its known size lets small ones be broadcast."""
    path = run_folder(df.sparkSession, "lines")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _row() -> Column:
    """What a line belongs to: texts that share a doc_id are kept apart, rows equal in both are one."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, text) of every line with a word; ``doc_id`` also holds a hash of the whole text."""
    lines = docs.where("doc_id is not null").select(_row().alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.where(F.length(F.btrim("text", F.lit(" \t\x0b\x0c\r"))) > 0)


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and 64-bit hash of every word."""
    split = pc.ascii_split_whitespace(texts)
    rows = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    found = split.flatten().dictionary_encode()
    hashes = hash_array(found.dictionary.to_numpy(zero_copy_only=False), categorize=False)[found.indices.to_numpy()]
    real = hashes != hash_array(np.array([""], dtype=object), categorize=False)[0]  # spaces at either end leave an empty word
    return rows[real], hashes[real]


def _rarity(lines: DataFrame) -> np.ndarray:
    """The magnitude of each bucket's word count: 0 for a single occurrence, up to 64."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, n = np.unique((_hashed_words(batch["text"])[1] % RARITY_BUCKETS).astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(n.astype(np.int32))], ["bucket", "n"])

    counts = lines.select("text").mapInArrow(count, "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1")
    found = counts.select("bucket", F.ceil(F.log2("n")).cast("byte").alias("magnitude")).toArrow()  # a row per bucket at most
    magnitudes = np.zeros(RARITY_BUCKETS, dtype=np.uint8)
    magnitudes[found["bucket"].to_numpy()] = found["magnitude"].to_numpy()
    return magnitudes


def _word_sets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """(doc_id, line, set, n, low, high, rare) of every line.

    ``set`` is a hash of its n distinct words, ``low`` and ``high`` are their sketch, and ``rare`` are
    its first words from rare to common, of which similar lines share at least one; NULL stands for a
    word that no other line has.
    """
    rarity = lines.sparkSession.sparkContext.broadcast(_rarity(lines))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = _hashed_words(batch["text"])
            if not len(rows):
                continue
            order = np.lexsort((hashes, rarity.value[hashes % RARITY_BUCKETS], rows))
            rows, hashes = rows[order], hashes[order]
            first_use = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))
            rows, hashes = rows[first_use], hashes[first_use]
            described, starts, n = np.unique(rows, return_index=True, return_counts=True)
            bit = hashes >> np.uint64(57)
            flag = np.uint64(1) << (bit % 64)
            sketch = [np.bitwise_xor.reduceat(np.where(part, flag, np.uint64(0)), starts).view(np.int64) for part in (bit < 64, bit >= 64)]
            n_rare = n - np.ceil(n * min_similarity - 1e-9).astype(np.int64) + 1
            rare = np.arange(len(rows)) - np.repeat(starts, n) < np.repeat(n_rare, n)
            ends = np.append(0, np.cumsum(n_rare)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(described)), batch["line"].take(pa.array(described)),
                pa.array(np.add.reduceat(hashes, starts).view(np.int64)), pa.array(n.astype(np.int32)), *map(pa.array, sketch),
                pa.ListArray.from_arrays(pa.array(ends), pa.array((hashes[rare] % (1 << WORD_BITS)).astype(np.int64), mask=rarity.value[hashes[rare] % RARITY_BUCKETS] == 0)),
            ], ["doc_id", "line", "set", "n", "low", "high", "rare"])

    doc_id = lines.schema["doc_id"].dataType.simpleString()
    return lines.mapInArrow(describe, f"doc_id {doc_id}, line int, set long, n int, low long, high long, rare array<long>")


def _may_match(a: str, b: str, t: float) -> Column:
    """Whether line b is earlier than a, of fitting length, and could still share enough words."""
    of = lambda side, name: F.col(f"{side}.{name}")
    n_a, n_b = of(a, "n"), of(b, "n")
    earlier = F.struct(of(b, "doc_id"), of(b, "line")) < F.struct(of(a, "doc_id"), of(a, "line"))
    needed = F.ceil((n_a + n_b) * F.lit(t / (1 + t)) - 1e-9)
    length = F.least(n_a, n_b) >= F.greatest(n_a, n_b) * F.lit(t) - 1e-9
    position = F.least(n_a - of(a, "i"), n_b - of(b, "i")) >= needed
    unshared = F.bit_count(of(a, "low").bitwiseXOR(of(b, "low"))) + F.bit_count(of(a, "high").bitwiseXOR(of(b, "high")))
    return earlier & length & position & (unshared <= n_a + n_b - 2 * needed)


def _matched(pairs: DataFrame, lines: DataFrame, t: float) -> DataFrame:
    """(doc_id, line) of each a of the pairs (a, b) whose full word sets are similar enough."""
    pairs = _stored(pairs.distinct())
    wanted = _stored(pairs.select("a.*").union(pairs.select("b.*")).distinct())
    tokens = F.array_distinct(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    full = lines.join(wanted, ["doc_id", "line"]).select(F.struct("doc_id", "line").alias("place"), tokens.alias("tokens"))
    full = _stored(full.dropDuplicates(["place"]))
    both = pairs.join(full.toDF("a", "tokens_a"), "a").join(full.toDF("b", "tokens_b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similar = common >= (F.size("tokens_a") + F.size("tokens_b") - common) * F.lit(t) - 1e-9
    return _stored(both.where(similar).select("a.*").distinct())


def matching_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, line) of every line that an earlier line matches, by doc_id and place in the text.

    Lines match if their sets of words have at least ``min_similarity`` in common.  Lines without
    words, NULL texts and rows without doc_id take no part; repeated rows count as one document.
    """
    lines = _lines(docs)
    described = _stored(_word_sets(lines, min_similarity))
    sets = _stored(described.groupBy("set").agg(F.min(F.struct("doc_id", "line", "n", "low", "high", "rare")).alias("first")).select("set", "first.*"))
    place = lambda side: F.struct(F.col(f"{side}.doc_id").alias("doc_id"), F.col(f"{side}.line").alias("line")).alias(side)

    # Variants of one line differ in their rarest words, so they meet at runs of the commonest ones in ``rare``.
    line = F.struct("doc_id", "line", "n", F.lit(0).alias("i"), "low", "high")
    starts = F.sequence(F.greatest(F.size("shared") - RUN_WORDS - FIRST_RUNS + 2, F.lit(1)), F.greatest(F.size("shared") - RUN_WORDS + 1, F.lit(1)))
    shared = sets.withColumn("shared", F.array_compact("rare")).where(F.size("shared") > 0)
    runs = shared.select(line.alias("a"), F.explode(F.transform(starts, lambda i: F.xxhash64(F.slice("shared", i, RUN_WORDS)))).alias("run"))
    first = runs.select("a", F.min("a").over(Window.partitionBy("run")).alias("b"))
    matched = _matched(first.where(_may_match("a", "b", min_similarity)).select(place("a"), place("b")), lines, min_similarity)

    still_open = sets.join(matched.withColumn("open", F.lit(0)), ["doc_id", "line"], "left").fillna(1, "open")
    by_word = still_open.select("doc_id", "line", "n", "low", "high", "open", F.posexplode("rare").alias("i", "word")).where("word is not null")
    # Only an open a counts.  The condition names both sides, so that both read the same shuffle.
    a_is_open = F.col("a.open") * 2 + F.col("b.open") >= 2
    pairs = by_word.alias("a").join(by_word.alias("b"), (F.col("a.word") == F.col("b.word")) & a_is_open & _may_match("a", "b", min_similarity))
    matched = matched.union(_matched(pairs.select(place("a"), place("b")), lines, min_similarity)).withColumn("matched", F.lit(True))

    firsts = sets.select("set", "doc_id", "line").join(matched, ["doc_id", "line"], "left").select("set", F.struct("doc_id", "line").alias("first"), "matched")
    later = F.struct("doc_id", "line") != F.col("first")
    return described.select("doc_id", "line", "set").join(firsts, "set").where(later | F.col("matched")).select("doc_id", "line").distinct()


def remove_matching_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) for every row of ``docs``, its text without the lines that an earlier line matches.

    A text may end up empty; a NULL text stays NULL with no lines.
    """
    removed = _stored(matching_lines(docs, min_similarity).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("removed"))).withColumnRenamed("doc_id", "row")
    lines = docs.select("doc_id", "text", _row().alias("row")).join(removed, "row", "left").withColumn("lines", F.split("text", "\n"))
    kept = F.filter("lines", lambda _, i: ~F.coalesce(F.array_contains("removed", i), F.lit(False)))
    return lines.select(
        "doc_id", F.array_join(kept, "\n").alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed")
    )
