"""Finds passages of benchmark items inside documents.

A window as long as an item is taken wherever a document shares a word shingle with it, lined up on
that shingle; items without a common shingle have similarity zero and need no look.  Windows and
items are fingerprinted by SimHash.  The 64 bits are cut into one block more than the bits that may
differ, so any pair within the radius agrees on a block and meets there.  Pairs that meet are
compared exactly: shared shingles over all shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import window_hashes, words
from salesmart.session import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Texts of similarity 0.8 differ in about 10 of 64 bits, and in over 20 about once in 5,000 pairs.
MAX_BITS = 20


def _simhash(hashes: Column) -> Column:
    """64-bit majority of the hashes' bits."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    power = lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, b: acc.bitwiseOR(F.when(2 * ones(b) > F.size(hashes), power(b)).otherwise(F.lit(0).cast("long"))))


def _counted_shingles(tokens: Column, size: int) -> Column:
    """Every shingle as text with its how-manieth occurrence, so that sets compare as multisets."""
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (size - 1), F.lit(0)))
    return F.array_sort(F.transform(starts, lambda _, i: F.array_join(F.slice(tokens, i + 1, size), " ")))


def _numbered(ordered: Column) -> Column:
    return F.transform(ordered, lambda s, i: F.concat_ws(" ", s, (i + 1 - F.array_position(ordered, s)).cast("string")))


def _blocks(max_bits: int) -> Column:
    """The fingerprint cut into one piece more than the bits that may differ."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    bits = lambda i: F.shiftrightunsigned("print", edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
    return F.array(*[F.struct(F.lit(i).alias("i"), bits(i).alias("bits")) for i in range(max_bits + 1)])


def _prepared(texts: DataFrame, size: int) -> DataFrame:
    """Adds shingles and fingerprint to rows with ``tokens``; written out, as several later steps read them."""
    return (
        texts.withColumn("n", F.size("tokens")).withColumn("hashes", window_hashes(F.col("tokens"), size))
        .withColumn("print", _simhash(F.col("hashes"))).drop("hashes")
        .withColumn("ordered", _counted_shingles(F.col("tokens"), size)).withColumn("shingles", _numbered(F.col("ordered"))).drop("ordered", "tokens")
    ).transform(saved)


def find_leaks(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """The best window of every item in every document that holds it.

    ``docs`` has doc_id and text, ``items`` item_id and text; case and kinds of spacing don't count.
    Returns doc_id, item_id, start_word (from 0), n_words, differing_bits and similarity.  NULL ids,
    NULL and empty texts and items shorter than a shingle match nothing; repeated rows count once.
    """
    item_tokens = items.where("item_id is not null").select("item_id", words(F.lower("text")).alias("tokens")).where(F.size("tokens") >= shingle_words)
    places = (
        item_tokens.select("item_id", F.size("tokens").alias("n"), F.posexplode(window_hashes(F.col("tokens"), shingle_words)).alias("item_at", "hash")).distinct()
    )
    tokens = docs.where("doc_id is not null").select("doc_id", words(F.lower("text")).alias("tokens"))
    shared = tokens.select("doc_id", F.posexplode(window_hashes(F.col("tokens"), shingle_words)).alias("doc_at", "hash")).join(places, "hash")
    # A document's windows, each for one item that it shares a shingle with.
    spans = shared.groupBy("doc_id").agg(F.collect_set(F.struct(F.greatest(F.col("doc_at") - F.col("item_at"), F.lit(0)).alias("start"), "n", "item_id")).alias("spans"))
    windows = (
        tokens.join(spans, "doc_id")
        .select("doc_id", "tokens", F.explode("spans").alias("span"))
        .select("doc_id", F.col("span.start").alias("start_word"), F.expr("slice(tokens, span.start + 1, span.n)").alias("tokens"), "span.item_id")
        .withColumn("content", F.xxhash64("tokens")).transform(saved)
    )
    # Passages that many documents share are compared once.
    contents = _prepared(windows.select("content", "tokens").dropDuplicates(["content"]), shingle_words)
    compared = windows.select("content", "item_id").distinct().join(contents, "content")
    known = _prepared(item_tokens, shingle_words)
    left = compared.select("content", "item_id", F.col("n").alias("n_words"), F.col("print"), "shingles", F.explode(_blocks(max_bits)).alias("block"))
    right = known.select("item_id", F.col("print").alias("item_print"), F.col("shingles").alias("item_shingles"), F.explode(_blocks(max_bits)).alias("block"))
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    verified = (
        left.join(right, ["item_id", "block"])
        .withColumn("differing_bits", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))))
        .where(F.col("differing_bits") <= max_bits)
        .withColumn("common", common)
        .withColumn("similarity", F.col("common") / (F.size("shingles") + F.size("item_shingles") - F.col("common")))
        .where(F.col("similarity") >= min_similarity)
        .select("content", "item_id", "n_words", "differing_bits", "similarity").distinct()
    )
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("place"), "n_words", "differing_bits")).alias("best")
    return (
        windows.select("doc_id", "start_word", "content", "item_id").join(verified, ["content", "item_id"]).groupBy("doc_id", "item_id").agg(best)
        .select("doc_id", "item_id", (-F.col("best.place")).alias("start_word"), "best.n_words", "best.differing_bits", "best.similarity")
    )


def drop_leaked_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with the columns they came with.

    Texts that share a doc_id are judged one by one.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    leaks = find_leaks(docs.where("doc_id is not null").select(row.alias("doc_id"), "text"), items).select("doc_id.*").distinct().alias("leak")
    return docs.join(leaks, (docs["doc_id"] == F.col("leak.doc_id")) & (F.xxhash64(docs["text"]) == F.col("leak.text_hash")), "left_anti")
