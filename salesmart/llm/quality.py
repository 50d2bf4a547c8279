"""Quality rules: simple text statistics, then likeness to a trusted target corpus.

Single words and pairs of neighbours are counted by their 64-bit hashes, over the trusted texts and over the whole
corpus.  Each is dealt to the others of its hash in one shuffle, which counts them and tells their documents at
once; only the commonest are counted first and looked up in place.  A document's verdict is the mean log ratio of the two shares over its n-grams:
above zero it reads like the target, far below zero it holds what the target never holds.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import window_hashes, words
from salesmart.session import run_folder

# The commonest n-grams, at most this many, are looked up in place; all others are shuffled.  Which ones they are is
# read off one text in so many.  Neither number changes the result.
COMMON_SLOTS = 1 << 15
# Tables of a number per document are sent to all executors up to so many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000
ONE_TEXT_IN = 16
# Log ratios are summed as whole billionths, so the sums don't depend on the order of rows.
UNIT = 1_000_000_000
SYMBOLS = "#*$%&|<>"
SMOOTHING = 20.0
MIN_LOG_RATIO = -0.12
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts that need no corpus, in the order they are computed; later ones use earlier columns.

    NULL counts as an empty text, for which every count is zero.
    """
    text = F.coalesce(text, F.lit(""))
    without_symbols = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SYMBOLS, text)
    return {
        "words": words(text),
        "lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != ""),
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(without_symbols)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "windows": window_hashes(F.col("hashes"), WINDOW),
        # Only texts that repeat a window at all need to know where; equal hashes then stand side by side.
        "ranked": F.when(F.size("windows") > F.size(F.array_distinct("windows")), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        "n_repeat_words": F.coalesce(_covered_by_repeats(F.col("ranked")), F.lit(0)).cast("long"),
    }


def _covered_by_repeats(ranked: Column) -> Column:
    """How many words lie in windows whose hash another window shares; ``ranked`` is in hash order."""
    repeated = F.filter(ranked, lambda x, k: x["h"].eqNullSafe(F.get(ranked, k - 1)["h"]) | x["h"].eqNullSafe(F.get(ranked, k + 1)["h"]))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
    )
    return covered["n"]


def _pairs(items: Column) -> Column:
    """Every item with the one after it; the last with NULL."""
    return F.arrays_zip(items.alias("word"), F.slice(items, 2, F.size(items)).alias("next"))


def _ngrams(pair: Column) -> tuple[Column, Column]:
    """Hashes of a single word and of the pair it starts, of 48 bits each: two bytes less to shuffle for every n-gram."""
    return F.shiftrightunsigned(pair["word"], 16), F.shiftrightunsigned(F.xxhash64(pair), 16)


def _shared_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _exploded(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """A row with ``columns`` and ``ngram`` for every n-gram of ``docs``."""
    names = docs.select(*columns).columns
    return (
        docs.select(*columns, F.explode(_pairs(words(F.col("text")))).alias("pair"))
        .select(*names, F.struct(F.xxhash64("pair.word").alias("word"), F.when(F.col("pair.next").isNotNull(), F.xxhash64("pair.next")).alias("next")).alias("pair"))
        .select(*names, F.explode(F.array(*_ngrams(F.col("pair")))).alias("ngram"))
    )


def _log_ratio(log, n_all, n_trusted, part: float, smoothing: float):
    """Log of an n-gram's share in trusted texts over its share in all, from columns or numpy arrays with their ``log``.

    Both shares are smoothed by the same ``part`` of their corpus, so a rare word that the trusted texts happen to
    lack says little, and a common one says much.  Without trusted texts every n-gram weighs zero.
    """
    return log((n_trusted + smoothing * part) / (part * (n_all + smoothing))) if part else 0 * n_all


def judge_quality(
    docs: DataFrame, trusted: DataFrame, common_slots: int = COMMON_SLOTS, smoothing: float = SMOOTHING, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc`` beside its statistics, ``log_ratio`` and ``kept``.

    A document fails the base rules with fewer than 10 words, or with over a fifth of its words in
    repeated five-word windows; it is kept if it passes them and its log ratio reaches the
    threshold.  NULL and empty texts fail.  Repeated rows are judged one by one and alike.
    ``trusted`` names the trusted documents by doc_id; ids it repeats or that no document has change nothing.
    ``common_slots`` changes the cost, not the result.
    """
    spark, key = docs.sparkSession, lambda row: F.xxhash64(row["doc_id"], row["text"]).bitwiseAND(F.lit(-2))
    judged = docs.select(F.struct("*").alias("doc"))
    for name, column in text_statistics(F.col("doc.text")).items():
        judged = judged.withColumn(name, column)
    judged = judged.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", _pairs(F.col("hashes")).alias("pairs"))
    trusted_ids = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    marked = docs.select("doc_id", "text", key(docs).alias("key")).join(_shared_if_small(trusted_ids), "doc_id", "left")

    # One n-gram per slot, the commonest: a table of fixed size that answers for most words of a text.
    # An empty slot holds a hash that belongs to another one.  Written as text, each column folds into one array constant.
    slot = lambda ngram: F.pmod(ngram, F.lit(common_slots)).cast("int")
    constant = lambda slots, default: F.split(F.lit(",".join(str(slots.get(i, default(i))) for i in range(common_slots))), ",").cast("array<long>")
    seen = _exploded(marked.where(F.pmod("key", F.lit(2 * ONE_TEXT_IN)) == 0)).groupBy("ngram").count()
    top = seen.groupBy(slot(F.col("ngram")).alias("slot")).agg(F.max(F.struct("count", "ngram")).alias("top")).select("slot", "top.ngram").toArrow()
    ngrams_at = constant(dict(zip(top["slot"].to_pylist(), top["ngram"].to_pylist(), strict=True)), lambda i: i + 1)
    is_common = lambda ngram: F.get(ngrams_at, slot(ngram)).eqNullSafe(ngram)
    # All others add up in the row of NULL, so the same pass gives the totals.
    common = _exploded(marked, "trusted").groupBy(F.when(is_common(F.col("ngram")), F.col("ngram")).alias("ngram")).agg(F.count("*").alias("n_all"), F.count("trusted").alias("n_trusted"))
    common = common.select(F.coalesce(slot(F.col("ngram")), F.lit(-1)).alias("slot"), "n_all", "n_trusted").toArrow()  # a row per slot at most
    n_all, n_trusted = (common[name].to_numpy() for name in ("n_all", "n_trusted"))
    part = n_trusted.sum() / max(n_all.sum(), 1)
    found = np.rint(_log_ratio(np.log, n_all, n_trusted, part, smoothing) * UNIT).astype(np.int64)
    weights_at = constant(dict(zip(common["slot"].to_pylist(), found.tolist(), strict=True)), lambda i: 0)

    same = Window.partitionBy("ngram")
    # The lowest bit of the key, otherwise 0, says whether the document is trusted.
    flagged = marked.withColumn("key", F.col("key") + F.when(F.col("trusted"), 1).otherwise(0))
    rare = _exploded(flagged, "key").where(~is_common(F.col("ngram")))
    rare = rare.select(F.col("key").bitwiseAND(F.lit(-2)).alias("key"), F.count("*").over(same).alias("n_all"), F.sum(F.col("key").bitwiseAND(F.lit(1))).over(same).alias("n_trusted"))
    weight = F.round(_log_ratio(F.log, F.col("n_all"), F.col("n_trusted"), float(part), smoothing) * UNIT).cast("long")
    rare = rare.select("key", weight.alias("weight"))
    # Repeated rows share a key; their mean is that of each.
    folder = run_folder(spark, "ngrams")
    rare.groupBy("key").agg((F.sum("weight") / F.count("*")).alias("rare_mean")).write.parquet(folder)
    rare = _shared_if_small(spark.read.parquet(folder))

    none = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n"))
    add = lambda acc, ngram: F.when(is_common(ngram), F.struct((acc["sum"] + F.get(weights_at, slot(ngram))).alias("sum"), (acc["n"] + 1).alias("n"))).otherwise(acc)
    found = F.aggregate("pairs", none, lambda acc, pair: reduce(add, _ngrams(pair), acc))
    judged = judged.withColumn("common", found).withColumn("n_ngrams", 2 * F.size("pairs")).drop("pairs").withColumn("key", key(F.col("doc"))).join(rare, "key", "left")
    total = F.col("common.sum") + F.coalesce("rare_mean", F.lit(0.0)) * (F.col("n_ngrams") - F.col("common.n"))
    judged = (
        judged.withColumn("log_ratio", F.when(F.col("n_ngrams") > 0, total / UNIT / F.col("n_ngrams")).otherwise(F.lit(0.0)))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio))
        .drop("key", "common", "n_ngrams", "rare_mean")
    )
    # A one-element explode keeps later filters above it; pushed below, they would repeat all the work.
    return judged.select(F.explode(F.array(F.struct("*"))).alias("row")).select("row.*")


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with the columns they came with."""
    return judge_quality(docs, trusted).where("kept").select("doc.*")
