"""The corpus jobs as named queries: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, licences, line_dedup, mixing, near_duplicates, quality, sharding, source_divergence, toxicity, word_bpe
from salesmart.llm import personal_data as private


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, likeness to the trusted documents and the keep or reject verdict of every document."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    judged = quality.judge_quality(_table(spark, folder, "documents"), trusted)
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and likeness of its best window."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source has the same share, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.assign_shards(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no label of the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    seen = _table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    prior = seen.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train(docs, seen.where("toxic = 1"), seen, min(max(prior, 0.001), 0.999))
    scored = toxicity.with_scores(docs, model)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private.find_personal_data(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in private.BASE_KINDS],
        F.sha2(private.spans_as_text(F.col("base")), 256).alias("base_sha256"), private.spans_as_text(F.concat("base", "more")).alias("spans"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines that are a known licence text or notice."""
    known = spark.createDataFrame(licences.KNOWN_LICENCES, "licence string, text string")
    return licences.find_licences(_table(spark, folder, "documents"), known)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_matching_lines(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them.

    ``vocabulary`` is the path of a vocabulary file with word ends, by default the one in ``TOKENIZER_DIR``.
    """
    shared = word_bpe.load_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = _table(spark, folder, "documents").select("doc_id", word_bpe.encode(F.col("text"), shared).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(word_bpe.decode(F.col("ids"), shared), 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the wording of every source differs from the others of its language, and its most overused terms."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))
