"""Principal-component projection of buyers' z-scored RFM vectors onto a 2-D map.

The 3x3 population covariance matrix is one aggregation over the buyers; its eigenvectors are a
model parameter computed on the driver from nine numbers.  Projection is a dot product with
literal axes, a projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.features import Z_COLUMNS


@dataclass(frozen=True)
class Axes:
    """Principal axes (unit vectors in feature order) and the variance share of each."""

    vectors: tuple[tuple[float, ...], ...]
    ratios: tuple[float, ...]


def covariance(scaled: DataFrame) -> np.ndarray:
    """Population covariance matrix of the z-vectors (one aggregation, nine numbers)."""
    n = len(Z_COLUMNS)
    aggs = []
    for i in range(n):
        for j in range(i, n):
            aggs.append(F.covar_pop(Z_COLUMNS[i], Z_COLUMNS[j]).alias(f"c{i}{j}"))
    row = scaled.agg(*aggs).first()
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            value = row[f"c{i}{j}"]
            cov[i, j] = cov[j, i] = 0.0 if value is None else float(value)
    return cov


def principal_axes(cov: np.ndarray, components: int = 2) -> Axes:
    """Unit eigenvectors of the largest eigenvalues, each signed so its largest-magnitude entry is
    positive, with eigenvalue over the sum of all eigenvalues."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:components]
    total = float(values.sum())
    axes, ratios = [], []
    for idx in order:
        vec = vectors[:, idx]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        axes.append(tuple(float(v) for v in vec))
        ratios.append(float(values[idx]) / total if total > 0 else 0.0)
    return Axes(tuple(axes), tuple(ratios))


def fit_axes(scaled: DataFrame, components: int = 2) -> Axes:
    """Principal axes of the buyers' z-vectors."""
    return principal_axes(covariance(scaled), components)


def project(scaled: DataFrame, axes: Axes) -> DataFrame:
    """Every buyer with ``pca_1``, ``pca_2``, ...: dot products of each buyer's z-vector with the axes."""
    cols = ["*"]
    for n, vec in enumerate(axes.vectors, start=1):
        dot = None
        for c, w in zip(Z_COLUMNS, vec):
            term = F.col(c) * F.lit(float(w))
            dot = term if dot is None else dot + term
        cols.append(dot.alias(f"pca_{n}"))
    return scaled.select(*cols)


def axes_frame(spark, axes: Axes) -> DataFrame:
    """Axes as rows: component, loadings on recency, frequency, monetary, and explained_ratio."""
    rows = [(n, *vec, ratio) for n, (vec, ratio) in enumerate(zip(axes.vectors, axes.ratios), start=1)]
    return spark.createDataFrame(
        rows, "component int, recency double, frequency double, monetary double, explained_ratio double"
    )
