"""Audits how far the wording of a language's sources differs, and by which terms.

Two sources are compared by the squared difference of every term's smoothed share over the shares' sum.
That value depends only on how often the term occurs in either source.  So a term becomes a row of zeros and ones,
with a column for every (source, count); the product of that matrix with its own transpose says how many
terms share any two counts, and each such entry is priced once.  The matrix is multiplied in blocks of terms
that are about equally common, as these have few different counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import saved

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole billionths, written as a product so that counts up to 10**14 stay within 64 bits.
SHARE_FACTORS = (32_000, 31_250)
# Columns of a block of the matrix, and how many of them are multiplied with all others at once.
MAX_COLUMNS, COLUMNS_AT_ONCE = 1024, 512

# Upper-case ASCII letters become lower-case, other ASCII characters separate terms.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, term, n_documents, counts) with the term's occurrences by source as a map, from ``docs`` (lang, source, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, documents = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = text.encode().translate(_LETTERS).split()
                occurrences[lang, source].update(terms)
                documents[lang, source].update(set(terms))
            for (lang, source), found in occurrences.items():
                size, in_documents = len(found), documents[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                    pa.array(found.values(), pa.int64()), pa.array([in_documents[t] for t in found], pa.int64()),
                ], ["lang", "source", "term", "n", "n_documents"])

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, n_documents long")
    # Dealt by term once; both sums then need no further shuffle.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
    return by_source.groupBy("lang", "term").agg(F.sum("n_documents").alias("n_documents"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))


def _blocks(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of ``counts`` (terms by sources) in blocks, each with the (source, count) of its columns and each entry's column."""
    levels, level = np.unique(counts, return_inverse=True)
    place = np.arange(counts.shape[1]) * len(levels)
    used, column = np.unique(level.reshape(counts.shape) + place, return_inverse=True)
    if len(used) > MAX_COLUMNS and len(counts) > 1:
        half = len(counts) // 2
        yield from _blocks(counts[:half])
        yield from _blocks(counts[half:])
    else:
        yield used // len(levels), levels[used % len(levels)], column.reshape(counts.shape)


def joint_tables(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (source a, source b, count in a, count in b, terms) with a before b, from ``counts`` by term and source."""
    for source, count, column in _blocks(counts):
        indicators = np.zeros((len(column), len(source)), dtype=np.float32)
        indicators[np.arange(len(column))[:, None], column] = 1
        for start in range(0, len(source), COLUMNS_AT_ONCE):
            # Exact: no entry exceeds the number of rows, far below 2**24.
            product = indicators[:, start : start + COLUMNS_AT_ONCE].T @ indicators
            a, b = np.nonzero(product)
            terms, a = product[a, b].astype(np.int64), a + start
            ahead = source[a] < source[b]
            yield np.stack([source[a], source[b], count[a], count[b], terms])[:, ahead]


def _joint_tables(terms: DataFrame) -> DataFrame:
    """``joint_tables`` of all ``terms`` (lang, counts as an array over the language's sources), block by block."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                vectors = batch.filter(pc.equal(batch["lang"], lang))["counts"]
                for rows in joint_tables(vectors.flatten().to_numpy().reshape(len(vectors), -1)):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * rows.shape[1], pa.string()), *map(pa.array, rows)], ["lang", "a", "b", "n_a", "n_b", "terms"])

    return terms.mapInArrow(multiply, "lang string, a long, b long, n_a long, n_b long, terms long")


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + the smoothed share in whole billionths, rounded down."""
    coarse, fine = map(F.lit, SHARE_FACTORS)
    over, scaled = total + 2 * n_terms, (count + 2) * coarse
    return 1 + F.call_function("div", scaled, over) * fine + F.call_function("div", (scaled % over) * fine, over)


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How much every source differs from the others of its language, and the terms that it overuses most.

    Terms are runs of ASCII letters and non-ASCII characters; a language keeps those in ``min_documents`` of its
    documents.  Returns (lang, source, part, item, value, rank): in part ``pair`` every other source of the
    language, in part ``term`` the ``top_terms`` terms whose share exceeds that in the whole language by most.
    NULL in lang, source and text counts as empty, and every row as a document.  A language without kept
    terms has only pairs of value 0, one with a single source no pairs, and no documents give no rows.
    """
    empty = F.lit("")
    docs = docs.select(*[F.coalesce(F.col(c), empty).alias(c) for c in ("lang", "source", "text")])
    terms = count_terms(docs).where(F.col("n_documents") >= min_documents).select("lang", "term", "counts").transform(saved)

    per_source = terms.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    # A row per source of a language, as many as the result has at least.
    sources = docs.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0, ["total", "n_terms"])
    listed = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.max("n_terms").alias("n_terms")).transform(saved)
    sources = listed.select("lang", "n_terms", F.posexplode("sources").alias("place", "of")).select("lang", "n_terms", "place", "of.*")

    counts = F.transform("sources.source", lambda s: F.coalesce(F.element_at("counts", s), F.lit(0)))
    vectors = terms.join(listed, "lang").select("lang", counts.alias("counts"))
    common_last = vectors.withColumn("all", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).sortWithinPartitions("lang", "all").drop("all")
    side = lambda name, *more: sources.select("lang", *more, F.col("place").alias(name), F.col("source").alias(f"source_{name}"), F.col("total").alias(f"total_{name}"))
    priced = (
        _joint_tables(common_last).join(side("a", "n_terms"), ["lang", "a"]).join(side("b"), ["lang", "b"])
        .withColumn("value", F.col("terms") * _difference(*[_share(F.col(f"n_{x}"), F.col(f"total_{x}"), F.col("n_terms")) for x in "ab"]))
        .groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value")).transform(saved)
    )
    both_ways = priced.union(priced.select("lang", "source_b", "source_a", "value")).toDF("lang", "source", "item", "value")
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(both_ways, ["lang", "source", "item"], "left").fillna(0, "value")

    language_total = F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s["total"])
    in_language = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda a, n: a + n)
    q = _share(in_language, language_total, F.col("n_terms"))
    overused = (
        terms.join(listed, "lang").select("lang", "term", "n_terms", q.alias("q"), F.explode("counts").alias("source", "n"))
        .join(sources.select("lang", "source", "total"), ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("n_terms")))
        .where("p > q").select("lang", "source", F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    )
    return _ranked(pairs, "pair").union(_ranked(overused, "term").where(F.col("rank") <= top_terms))
