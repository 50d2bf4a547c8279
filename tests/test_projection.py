import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators.features import Z_COLUMNS
from salesmart.operators.projection import fit_axes, project
from salesmart.plans import queries as Q
from salesmart.plans import segment as G


def _closed_form(x, y, w):
    """Eigen-decomposition of a 3x3 correlation matrix in closed form (Smith, CACM 1961)."""
    p = math.sqrt((x * x + y * y + w * w) / 3)
    phi = math.acos(max(-1.0, min(1.0, x * y * w / p ** 3))) / 3
    l1 = 1 + 2 * p * math.cos(phi)
    l3 = 1 + 2 * p * math.cos(phi + 2 * math.pi / 3)
    l2 = 3 - l1 - l3
    vectors = []
    for lam in (l1, l2):
        v = np.cross([1 - lam, x, y], [x, 1 - lam, w])
        v = v / np.linalg.norm(v)
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        vectors.append(v)
    return [l1 / 3, l2 / 3], vectors


@pytest.fixture(scope="module")
def scaled(spark, medium):
    buyers = G.prepare_buyers(Q._stored_facts(Q._star(spark, medium)))
    yield buyers.scaled
    buyers.release()


def test_axes_match_closed_form(scaled):
    axes = fit_axes(scaled)
    corr = scaled.agg(
        F.corr("recency_z", "frequency_z"), F.corr("recency_z", "monetary_z"), F.corr("frequency_z", "monetary_z")
    ).first()
    ratios, vectors = _closed_form(*corr)
    np.testing.assert_allclose(axes.ratios, ratios, atol=1e-9)
    np.testing.assert_allclose(axes.vectors, vectors, atol=1e-9)


def test_projection_is_centred_and_uncorrelated(scaled):
    mapped = project(scaled, fit_axes(scaled))
    stats = mapped.agg(F.avg("pca_1"), F.avg("pca_2"), F.corr("pca_1", "pca_2")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1]) < 1e-9 and abs(stats[2]) < 1e-9


def test_z_scores_are_standard(scaled):
    stats = scaled.agg(*[F.avg(c) for c in Z_COLUMNS], *[F.var_pop(c) for c in Z_COLUMNS]).first()
    assert all(abs(v) < 1e-9 for v in stats[:3]) and all(abs(v - 1) < 1e-9 for v in stats[3:])


def test_constant_feature_scores_zero(spark):
    from salesmart.operators.features import standardize

    rfm = spark.createDataFrame([(1, 5, 2, 1.0), (2, 5, 4, 3.0)], "customer_id long, recency int, frequency long, monetary double")
    rows = standardize(rfm).orderBy("customer_id").collect()
    assert [r["recency_z"] for r in rows] == [0.0, 0.0]
    assert [r["frequency_z"] for r in rows] == [-1.0, 1.0]
