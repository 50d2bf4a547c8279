import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.operators import clustering as C
from salesmart.operators.features import Z_COLUMNS
from salesmart.plans import queries as Q
from salesmart.plans import segment as G

# Persona profiles as published for the original four segments: (mean recency, mean monetary).
# Made-up mean recency and spend of each persona.
PROFILES = {
    "VIP Champions": (10.0, 9000.0),
    "Loyal Customers": (30.0, 800.0),
    "New Customers": (60.0, 500.0),
    "At Risk / Hibernating": (200.0, 600.0),
}


@pytest.mark.parametrize("order", list(itertools.permutations(PROFILES)))
def test_personas_do_not_depend_on_numbering(order):
    profile = {cid: PROFILES[name] for cid, name in enumerate(order)}
    assert C.name_personas(profile) == dict(enumerate(order))


def test_persona_collision_and_count_fail():
    with pytest.raises(C.PersonaError, match="highest spend and the highest recency"):
        C.name_personas({0: (100.0, 900.0), 1: (5.0, 10.0), 2: (6.0, 20.0), 3: (7.0, 30.0)})
    with pytest.raises(C.PersonaError, match="exactly four"):
        C.name_personas({0: (1.0, 1.0), 1: (2.0, 2.0), 2: (3.0, 3.0)})


def test_persona_ties_go_to_higher_id():
    names = C.name_personas({0: (10.0, 50.0), 1: (10.0, 50.0), 2: (30.0, 20.0), 3: (30.0, 20.0)})
    assert names[1] == S.VIP and names[3] == S.AT_RISK and names[0] == S.LOYAL and names[2] == S.NEW


def test_assignment_tie_goes_to_lower_id(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0)], "customer_id long, recency_z double, frequency_z double, monetary_z double")
    got = C.assign_clusters(df, {3: (1.0, 0.0, 0.0), 1: (-1.0, 0.0, 0.0)}).first()
    assert got["cluster_id"] == 1 and got["distance"] == 1.0


def _brute_lloyd(points, centres):
    """Plain numpy Lloyd: the independent statement of the refinement rule."""
    ids = sorted(centres)
    cur = np.array([centres[i] for i in ids], dtype=float)
    prev_assign, rounds = None, 0
    while True:
        rounds += 1
        d2 = ((points[:, None, :] - cur[None, :, :]) ** 2).sum(axis=2)
        assign = d2.argmin(axis=1)
        for j in range(len(ids)):
            members = points[assign == j]
            if len(members):
                cur[j] = members.mean(axis=0)
        if prev_assign is not None and (assign == prev_assign).all():
            return cur, np.bincount(assign, minlength=len(ids)), rounds
        prev_assign = assign


@pytest.fixture(scope="module")
def buyers(spark, medium):
    facts = Q._stored_facts(Q._star(spark, medium))
    prepared = G.prepare_buyers(facts)
    yield prepared
    prepared.release()


def test_refine_matches_brute_force(spark, medium, buyers):
    centres = Q._saved_centres(spark, medium)
    run = C.refine_centres(buyers.scaled, centres)
    points = np.array(buyers.scaled.select(*Z_COLUMNS).collect(), dtype=float)
    expected, members, rounds = _brute_lloyd(points, centres)
    assert run.rounds == rounds
    assert [run.members[c] for c in sorted(run.centres)] == list(members)
    np.testing.assert_allclose([run.centres[c] for c in sorted(run.centres)], expected, rtol=1e-9, atol=1e-12)


def test_kmeans_fit_laws(spark, medium, buyers):
    fit = C.fit_kmeans(buyers.scaled, [4], restarts=10, seed=42)[4]
    points = np.array(buyers.scaled.select(*Z_COLUMNS).collect(), dtype=float)
    ids = sorted(fit.centres)
    centres = np.array([fit.centres[i] for i in ids])
    d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assign = d2.argmin(axis=1)
    assert len(ids) == 4 and all(fit.members[i] >= 1 for i in ids)
    assert sum(fit.members.values()) == len(points)
    for j, cid in enumerate(ids):
        np.testing.assert_allclose(points[assign == j].mean(axis=0), fit.centres[cid], rtol=1e-9, atol=1e-12)
    assert fit.cost == pytest.approx(d2.min(axis=1).sum(), rel=1e-9)
    saved = C.refine_centres(buyers.scaled, Q._saved_centres(spark, medium))
    assert fit.cost <= 1.02 * saved.cost


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(3)
    truth = np.array([[0.0, 0.0, 0.0], [8.0, 0.0, 0.0], [0.0, 8.0, 0.0], [0.0, 0.0, 8.0]])
    rows = []
    for label, centre in enumerate(truth):
        for p in rng.normal(centre, 0.3, size=(50, 3)):
            rows.append((len(rows), *map(float, p), label))
    df = spark.createDataFrame(rows, "customer_id long, recency_z double, frequency_z double, monetary_z double, label int")
    fit = C.fit_kmeans(df, [4], restarts=4, seed=1)[4]
    labels = C.assign_clusters(df, fit.centres)
    pairs = labels.groupBy("cluster_id").agg(F.count_distinct("label").alias("n")).collect()
    assert len(pairs) == 4 and all(r["n"] == 1 for r in pairs)


def test_too_few_buyers_fail(spark):
    df = spark.createDataFrame([(i, float(i), 0.0, 0.0) for i in range(3)], "customer_id long, recency_z double, frequency_z double, monetary_z double")
    with pytest.raises(ValueError, match="cannot form 4 clusters"):
        C.fit_kmeans(df, [4])


def test_label_customers_needs_a_persona_for_every_cluster(spark):
    df = spark.createDataFrame([(1, 0, 0.0)], "customer_id long, cluster_id int, distance double")
    with pytest.raises(Exception, match="no persona for cluster 0"):
        C.label_customers(df, {1: S.VIP}).collect()


def test_facts_are_read_once_for_the_buyers_features(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    facts = spark.range(60).selectExpr(
        "id % 7 as customer_id", "date_add(date'2025-01-01', int(id)) as sale_date", "cast(id as decimal(18,4)) as total_price"
    )
    buyers = G.prepare_buyers(facts.mapInPandas(counted, facts.schema))
    assert buyers.scaled.count() == 7 and min(r["recency"] for r in buyers.rfm.collect()) == 1
    assert read.value == 60


def test_rounds_compare_old_centres_only_when_cluster_sizes_stay(spark, medium, buyers, monkeypatch):
    compared, partials = [], C._round_partials
    monkeypatch.setattr(C, "_round_partials", lambda plan: compared.append(plan[0][3] is not None) or partials(plan))
    run = C.refine_centres(buyers.scaled, Q._saved_centres(spark, medium))
    assert compared[-1] and compared.count(False) == run.rounds and compared.count(True) < run.rounds
