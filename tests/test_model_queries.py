"""Queries without a plain-SQL statement, checked against other queries they must agree with."""

import pytest
from pyspark.sql import functions as F

from salesmart.plans import queries as Q


def _by_id(df, *columns):
    return {r["customer_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_write_back_matches_labels_and_projection(spark, small):
    stored = _by_id(Q.write_back_segments(spark, small), "segment", "pca_1", "pca_2")
    labels = _by_id(Q.label_customers(spark, small), "segment")
    mapped = _by_id(Q.pca_project(spark, small), "pca_1", "pca_2")
    customers = _by_id(Q.conform_customers(spark, small).where(F.col("problem").isNull()), "segment")
    assert set(stored) == set(customers)
    for cid, (segment, p1, p2) in stored.items():
        if cid in labels:
            assert segment == labels[cid][0]
            assert p1 == pytest.approx(mapped[cid][0], abs=1e-9) and p2 == pytest.approx(mapped[cid][1], abs=1e-9)
        else:
            assert segment == customers[cid][0] and p1 is None and p2 is None
    scatter = _by_id(Q.segment_scatter(spark, small), "segment", "pca_1", "pca_2")
    assert scatter.keys() == stored.keys()
    assert all(scatter[c][0] == stored[c][0] for c in stored)


def test_pca_variance_is_the_sum_of_component_ratios(spark, small):
    ratios = [r["explained_ratio"] for r in Q.pca_components(spark, small).orderBy("component").collect()]
    kept = Q.pca_variance(spark, small).first()["variance_kept"]
    assert len(ratios) == 2 and ratios[0] >= ratios[1] >= 0
    assert kept == pytest.approx(sum(ratios)) and 0 <= kept <= 1


def test_cluster_count_sweep_reports_every_k(spark, small):
    rows = Q.cluster_count_sweep(spark, small).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 9))
    assert all(0 <= r["variance_explained"] <= 1 and r["cost"] >= 0 and r["rounds"] >= 2 for r in rows)
    assert rows[-1]["cost"] < rows[0]["cost"]


def test_segment_customers_laws(spark, small):
    df = Q.segment_customers(spark, small)
    rows = df.collect()
    rfm = {r["customer_id"]: r for r in Q.rfm_features(spark, small).collect()}
    assert {r["customer_id"] for r in rows} == set(rfm)
    clusters = {}
    for r in rows:
        assert (r["recency"], r["frequency"], r["monetary"]) == tuple(rfm[r["customer_id"]][c] for c in ("recency", "frequency", "monetary"))
        clusters.setdefault(r["segment"], set()).add(r["cluster_id"])
    assert len(clusters) == 4 and all(len(ids) == 1 for ids in clusters.values())
