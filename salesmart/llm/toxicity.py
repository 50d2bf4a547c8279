"""Toxicity scores from positive-unlabelled learning.

Only confirmed toxic texts are labelled; everything else is a mixture.  The non-negative risk
estimator corrects for the toxic share of that mixture: the loss of calling unlabelled texts clean,
less what its toxic part adds to it, is never pushed below zero.  Features are runs of five bytes,
so that compounds and inflected words count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved

GRAM_BYTES = 5
HASH_BITS = 22
# A model is fitted on at most so many texts of each kind and uses at most so many features.
MAX_POSITIVE = 3_000
MAX_UNLABELLED = 6_000
MAX_FEATURES = 1_000
STEPS = 400
SEED = 7


def grams(text: str | None) -> np.ndarray:
    """Hashed runs of five bytes of the lower-cased text, with a space at both ends."""
    data = np.frombuffer(b" " + (text or "").lower().encode() + b" ", dtype=np.uint8)
    n = len(data) - GRAM_BYTES + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    packed = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM_BYTES):
        packed = packed << np.uint64(8) | data[i : i + n]
    return (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Weights of the chosen grams, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> pd.Series:
        place = np.full(1 << HASH_BITS, len(self.features), dtype=np.int32)
        place[self.features] = np.arange(len(self.features))
        weights = np.append(self.weights, 0.0)
        sums = np.array([weights[np.unique(place[grams(t)])].sum() for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30))))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative risk estimator.

    Risk = prior * loss(positive as toxic) + max(0, loss(unlabelled as clean) - prior * loss(positive as clean)).
    When the second part turns negative, the step undoes that part instead of following it further.
    """
    add_one = lambda x: np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    p, u = add_one(positive), add_one(unlabelled)
    w, mean, square = np.zeros(p.shape[1], dtype=np.float32), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        toxic_p, toxic_u = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_slope = u.T @ toxic_u / len(u) - prior * (p.T @ toxic_p) / len(p)
        slope = prior * (p.T @ (toxic_p - 1)) / len(p) + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += 1e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w[:-1], float(w[-1])


def train(
    docs: DataFrame, toxic_ids: DataFrame, unlabelled_ids: DataFrame, prior: float, max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED
) -> Model:
    """A model from the texts that ``toxic_ids`` (doc_id) confirms as toxic and from those of ``unlabelled_ids``, a mixture.

    ``prior`` is the toxic share of the mixture.  Both samples are the documents whose hashed ids come first, so they don't
    depend on the order of rows.  Without any confirmed text, every document scores the prior.  Only counts and the
    chosen features of the sampled texts leave the executors, however long the texts are.
    """
    first = lambda ids, n: ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(n)
    chosen = first(toxic_ids, max_positive).withColumn("positive", F.lit(True)).union(first(unlabelled_ids, max_unlabelled).withColumn("positive", F.lit(False)))
    # The chosen ids are bounded by the two sample sizes.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text").transform(saved)

    def count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for kind, texts in frame.groupby("positive")["text"]:
                n = sum(np.bincount(np.unique(grams(t)), minlength=1 << HASH_BITS) for t in texts)
                yield pd.DataFrame({"positive": kind, "gram": np.flatnonzero(n), "n": n[n > 0]})

    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    if len(sizes) < 2:
        return Model(np.empty(0, dtype=np.int64), np.empty(0), float(np.log(prior / (1 - prior))))
    share = lambda kind: F.sum(F.when(F.col("positive") == kind, F.col("n")).otherwise(0)) / sizes[kind]
    shares = sample.mapInPandas(count_grams, "positive boolean, gram long, n long").groupBy("gram").agg(share(True).alias("toxic"), share(False).alias("others"))
    lift = (F.col("toxic") - F.col("others")) / F.sqrt((F.col("toxic") + F.col("others")) / 2 + 1 / sizes[True])
    best = shares.select("gram", lift.alias("lift")).where("lift > 0").orderBy(F.desc("lift"), "gram").limit(MAX_FEATURES).collect()
    features = np.sort(np.array([r["gram"] for r in best], dtype=np.int64))

    def features_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"positive": frame["positive"], "places": [np.flatnonzero(np.isin(features, grams(t))) for t in frame["text"]]})

    rows = sample.mapInPandas(features_of, "positive boolean, places array<int>").collect()
    matrices = []
    for kind in (True, False):
        texts = [r["places"] for r in rows if r["positive"] is kind]
        matrix = np.zeros((len(texts), len(features)), dtype=np.float32)
        for row, places in zip(matrix, texts, strict=True):
            row[places] = 1
        matrices.append(matrix)
    weights, bias = fit_non_negative(*matrices, prior)
    return Model(features, weights, bias)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``: how likely the whole text is toxic.  NULL and empty texts get the model's base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of bounded size

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return shared.value.scores(texts)

    return docs.withColumn("score", score("text"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept apart for testing."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
