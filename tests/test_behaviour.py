"""Reports on buyers' behaviour on small hand-worked histories.  All sales are made up."""

import datetime as dt
import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.operators import behaviour
from salesmart.operators.cleaning import build_star_schema
from salesmart.operators.restatement import revenue_restatement, sale_versions
from salesmart.plans import queries as Q
from salesmart.plans.persona_history import persona_transitions, store_personas
from salesmart.plans.returning_buyers import predict_returning_buyers, train_return_model
from tests import builders as B

START = dt.date(2025, 1, 1)


def facts(spark, rows):
    """rows: (customer_id, product_id, day number, price)."""
    sales = [(i, c, p, 1, price, START + dt.timedelta(days=d)) for i, (c, p, d, price) in enumerate(rows)]
    return spark.createDataFrame(sales, "sale_id long, customer_id long, product_id long, units_sold int, total_price int, sale_date date").withColumn("total_price", F.col("total_price").cast(S.PRICE))


def test_months_are_reported_as_known_at_their_close(spark):
    customers = B.customers(spark, [(1, "Ada Stone", None, None, "2024-01-05", B.ts("2025-01-05"))])
    products = B.products(spark, [(1, "Kettle", "Home", 10.0)])
    sale = lambda sale_id, units, day, arrived: (sale_id, 1, 1, units, None, day, B.ts(arrived))
    transactions = B.transactions(spark, [
        sale(1, 2.0, "2025-01-10", "2025-01-10"), sale(1, 3.0, "2025-01-10", "2025-02-05"),  # corrected after the close
        sale(2, 1.0, "2025-01-11", "2025-02-01"), sale(2, 1.0, "2025-01-11", "2025-02-01"),  # late, and delivered twice
        sale(3, 5.0, "2025-01-12", "2025-01-12"), sale(3, 5.0, "2025-02-12", "2025-02-13"),  # moved to the next month in time for its close
        sale(4, 7.0, "2025-03-01", "2025-03-02"), sale(4, 7.0, "n/a", "2025-04-02"),  # withdrawn
    ])
    rows = revenue_restatement(sale_versions(transactions, build_star_schema(transactions, customers, products))).collect()
    assert [(r.month.month, *map(int, r[1:5])) for r in rows] == [(1, 70, 40, 10, -30), (2, 50, 50, 0, 0), (3, 70, 0, 0, -70)]
    assert rows[0].revision_percentage == pytest.approx(-300 / 7)


def test_versions_need_no_second_pass_for_missing_units(spark):
    transactions, customers, products = B.golden(spark)
    star = build_star_schema(transactions, customers, products)
    versions = sale_versions(transactions, replace(star, current=None, median=None))
    # The current sales have 4, 3, 5, 2, 1, 1, 1, 1 and 1 units and one without.
    assert [r.units_sold for r in versions.where("sale_id = 5").collect()] == [1]


def test_affinity_ignores_repeat_purchases(spark):
    once = [(1, 1, 0, 5), (1, 2, 3, 5), (2, 1, 0, 5), (2, 2, 9, 5), (3, 2, 1, 5), (3, 3, 1, 5), (4, 3, 1, 5)]
    found = behaviour.product_affinity(facts(spark, once)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2, 3, 2, 2 * 4 / 6), (2, 3, 3, 2, 1, 4 / 6)]
    assert sorted(map(tuple, behaviour.product_affinity(facts(spark, once * 3)).collect())) == sorted(map(tuple, found))
    assert behaviour.product_affinity(facts(spark, once).limit(0)).count() == 0


def test_waits_count_recent_buyers_while_watched(spark):
    # Waits of 2, 2 and 5 days; one buyer watched for 3 days and one for 10 without coming back; day 10 is the last.
    rows = [(1, 1, 0, 1), (1, 1, 0, 1), (1, 2, 2, 1), (2, 1, 4, 1), (2, 1, 6, 1), (2, 1, 9, 1), (3, 1, 5, 1), (3, 1, 10, 1), (4, 1, 7, 1), (5, 1, 0, 1)]
    found = behaviour.time_to_second_purchase(facts(spark, rows)).collect()
    assert [tuple(r)[:3] for r in found] == [(2, 5, 2), (5, 2, 1)]
    assert [r.returned_share for r in found] == pytest.approx([1 - 3 / 5, 1 - 3 / 5 * 1 / 2])


def test_planted_days_stand_out_but_a_season_does_not(spark):
    draw = random.Random(2)
    level = lambda d: (300 if 330 <= d < 365 else 100) + 40 * (d % 7 == 5)
    revenue = {d: level(d) + draw.randint(-9, 9) for d in range(365)} | {100: 1000, 345: 2000}
    del revenue[200]  # a missing delivery
    found = behaviour.revenue_anomalies(facts(spark, [(1, 1, d, r) for d, r in revenue.items()])).collect()
    assert len(found) == 365 and found[200].revenue == 0
    flagged = {(r.day - START).days: r.anomaly for r in found if r.anomaly}
    assert {d: flagged.get(d) for d in (100, 200, 345)} == {100: "spike", 200: "drop", 345: "spike"}
    # The season's first and last week may stand out against the quiet weeks beside them; its middle doesn't.
    assert not {d for d in flagged if 337 < d < 358} - {345} and all(d in (100, 200) for d in flagged if d < 320)


def test_sketches_answer_any_period(spark):
    draw = random.Random(3)
    rows = [(draw.randint(1, 4000), 1, draw.randint(0, 99), 1) for _ in range(30000)]
    sketches = behaviour.daily_buyer_sketches(facts(spark, rows))
    day = lambda d: START + dt.timedelta(days=d)
    periods = [(0, 0), (10, 40), (0, 99), (-500, 5000), (200, 300), (10, 40)]
    found = behaviour.buyers_in_periods(sketches, [(day(a), day(b)) for a, b in periods]).collect()
    exact = {(day(a), day(b)): len({c for c, _, d, _ in rows if a <= d <= b}) for a, b in periods}
    assert len(found) == 5
    for r in found:
        assert abs(r.buyers_approx - exact[r.period_start, r.period_end]) <= 0.05 * exact[r.period_start, r.period_end]


def test_a_date_scored_again_leaves_the_others_alone(spark, small, scratch):
    sales, path = Q._stored_facts(Q._star(spark, small)), f"{scratch}/personas"
    centres = Q._saved_centres(spark, small)
    early, late = dt.date(2025, 6, 30), dt.date(2025, 12, 31)
    for day in (early, late):
        store_personas(sales, day, centres, path)
    files = lambda day: sorted(spark.read.parquet(f"{path}/as_of={day}").inputFiles())
    before, matrix = (files(early), files(late)), persona_transitions(spark, path, early, late).collect()
    store_personas(sales, late, centres, path)
    assert files(early) == before[0] and files(late) != before[1]
    assert persona_transitions(spark, path, early, late).collect() == matrix
    assert sum(r.buyers for r in matrix) == sales.select("customer_id").distinct().count()
    stay = persona_transitions(spark, path, late, late).collect()
    assert all(r.from_segment == r.to_segment and r.share_percentage == 100 for r in stay)


def _auc(pairs):
    ranked = sorted(pairs)
    ranks, i = {}, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        ranks[ranked[i][0]] = (i + j + 1) / 2
        i = j
    positives = sum(y for _, y in pairs)
    return (sum(ranks[x] for x, y in pairs if y) - positives * (positives + 1) / 2) / (positives * (len(pairs) - positives))


def test_predictions_beat_recency_and_the_base_rate(spark, medium, scratch):
    sales, as_of = Q._stored_facts(Q._star(spark, medium)), dt.date(2025, 10, 2)
    train_return_model(sales, as_of, f"{scratch}/model")
    chance = {r.customer_id: r.probability for r in predict_returning_buyers(sales, as_of, f"{scratch}/model").collect()}
    days = {}
    for r in sales.select("customer_id", "sale_date").distinct().collect():
        days.setdefault(r.customer_id, []).append((r.sale_date - as_of).days)
    assert set(chance) == {c for c, d in days.items() if min(d) <= 0}
    back = {c: any(1 <= d <= 90 for d in days[c]) for c in chance}
    assert _auc([(p, back[c]) for c, p in chance.items()]) >= _auc([(max(d for d in days[c] if d <= 0), back[c]) for c in chance])
    base = [any(-90 < d <= 0 for d in v) for v in days.values() if min(v) <= -90]
    base = sum(base) / len(base)
    loss = lambda p, y: -math.log(p if y else 1 - p)
    assert sum(loss(p, back[c]) for c, p in chance.items()) < sum(loss(base, y) for y in back.values())
    # Later facts play no part.
    known = sales.where(F.col("sale_date") <= F.lit(as_of))
    train_return_model(known, as_of, f"{scratch}/again")
    assert all(r.probability == pytest.approx(chance[r.customer_id], abs=1e-9) for r in predict_returning_buyers(known, as_of, f"{scratch}/again").collect())
