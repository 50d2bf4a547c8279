"""Duplicate customers, category sequences and recommendations against brute force.  All records are made up."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from salesmart.operators import recommendations
from salesmart.operators.duplicates import duplicate_customers, similar_emails
from salesmart.operators.recommendations import recommend_products
from salesmart.operators.sequences import next_category_sequences
from salesmart.plans import queries as Q
from tests import builders as B

START = dt.date(2025, 1, 1)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _misspell(draw, text, edits):
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "x", "é", text[at] + "o"]) + text[at + 1:]
    return text


def test_misspelt_customers_are_found(spark):
    draw = random.Random(4)
    people = []
    for first, last in itertools.product(["Ada", "Bo", "Zoë", "Émile"], ["Stone", "Vale", "Oakhurst", "Li"]):
        name, user = f"{first} {last}", f"{first}.{last}{draw.randint(1, 99)}".lower()
        people.append((name, f"{user}@example.com"))
        # Only the part before the @ and its far side are misspelt, never the @ itself.
        people += [(_misspell(draw, name, draw.randint(0, 3)), f"{_misspell(draw, user, draw.randint(0, 2))}@example.{draw.choice(['com', 'co'])}") for _ in range(6)]
    people += [("Al Fox", "a@example.com"), ("Al Fox", "b@example.com"), ("Al  FOX ", " A@EXAMPLE.COM"), ("Cy Moor", "a@example.com")]
    rows = [(i, n, e, None, "2025-01-05", B.ts("2025-01-05")) for i, (n, e) in enumerate(people)]
    left_out = [(900, "Al Fox", None, None, None, B.ts("2025-01-05")), (901, None, "a@example.com", None, None, B.ts("2025-01-05")), (902, "Al Fox", " ", None, None, B.ts("2025-01-05"))]
    # An address that a later version replaces no longer counts.
    left_out += [(903, "Al Fox", "a@example.com", None, None, B.ts("2025-01-05")), (903, "Al Fox", "another@example.com", None, None, B.ts("2025-02-05"))]
    found = sorted(map(tuple, duplicate_customers(B.customers(spark, (rows + left_out) * 2)).collect()))
    tidy = [(" ".join(n.split()).lower(), e.strip().lower()) for n, e in people]
    pairs = [(i, j, _distance(tidy[i][0], tidy[j][0]), _distance(tidy[i][1], tidy[j][1])) for i, j in itertools.combinations(range(len(tidy)), 2)]
    expected = [p for p in pairs if max(p[2:]) <= 2]
    assert found == expected and len(expected) > 50
    assert duplicate_customers(B.customers(spark, [])).count() == 0


def test_rests_of_addresses_are_not_broadcast(spark, small, capsys):
    similar_emails(spark.read.parquet(f"{small}/customer_feed.parquet").select("email").distinct()).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_sequences_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(draw.randint(1, 30), draw.choice("ABCD"), draw.randint(0, 12)) for _ in range(250)]
    purchases = spark.createDataFrame([(c, g, START + dt.timedelta(days=d)) for c, g, d in rows], "customer_id long, category string, sale_date date")
    followers = {}
    for buyer in {c for c, _, _ in rows}:
        own = {(d, g) for c, g, d in rows if c == buyer}
        for size in (1, 2, 3):
            for chosen in itertools.combinations(sorted(own), size):
                if len({d for d, _ in chosen}) == size:
                    followers.setdefault(tuple(g for _, g in chosen), set()).add(buyer)
    total = len({c for c, _, _ in rows})
    expected = {s: (len(b), len(b) / len(followers[s[:-1]])) for s, b in followers.items() if len(s) > 1 and len(b) * 100 >= 40 * total}
    found = next_category_sequences(purchases.union(purchases), 40).collect()
    assert {(*r.history, r.next_category): (r.buyers, r.confidence) for r in found} == expected
    assert len(found) == len(expected) and {len(s) for s in expected} == {2, 3}
    assert next_category_sequences(purchases.limit(0)).count() == 0


def _sales(spark, rows):
    return spark.createDataFrame([(c, p, START + dt.timedelta(days=d)) for c, p, d in rows], "customer_id long, product_id long, sale_date date")


def test_tastes_without_common_products_stay_apart(spark):
    draw = random.Random(6)
    # Even buyers buy products 0 to 29, odd ones 100 to 129, and there are far more of the even ones.
    rows = [(b, draw.randrange(30) + 100 * (b % 2), 0) for b in [*range(0, 200, 2), *range(1, 41, 2)] for _ in range(6)]
    loner = [(10**12, 500, 0)]
    found = recommend_products(_sales(spark, rows + loner), START).collect()
    bought = {(b, p) for b, p, _ in rows + loner}
    offers = {}
    for r in found:
        offers.setdefault(r.customer_id, {})[r["rank"]] = r.product_id
    assert set(offers) == {b for b, _ in bought}
    assert all(sorted(o) == list(range(1, 11)) and len(set(o.values())) == 10 for o in offers.values())
    assert not {(b, p) for b, o in offers.items() for p in o.values()} & bought
    own = [(p >= 100) == b % 2 for b, o in offers.items() if b < 10**12 for p in o.values()]
    assert sum(own) >= 0.95 * len(own)


def test_offers_are_the_same_from_many_tasks(spark, monkeypatch):
    draw = random.Random(7)
    sales = _sales(spark, [(draw.randrange(60), draw.randrange(25), 0) for _ in range(400)])
    at_once = sorted(recommend_products(sales, START).collect())
    monkeypatch.setattr(recommendations, "SCORES_PER_TASK", 50)
    offers = recommend_products(sales, START)
    assert sorted(offers.collect()) == at_once and offers.rdd.getNumPartitions() > 20


def test_small_catalogues_give_fewer_offers(spark):
    found = recommend_products(_sales(spark, [(1, 1, 0), (1, 2, 0), (2, 2, 0), (2, 3, 0), (3, 4, 5)]), START).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3), (2, 1, 1)]


def test_offers_sell_nearly_as_well_as_best_sellers(spark, medium):
    sales, as_of = Q._stored_facts(Q._star(spark, medium)), dt.date(2025, 10, 2)
    offers = recommend_products(sales, as_of).collect()
    known, later, popular = {}, set(), {}
    for r in sales.select("customer_id", "product_id", "sale_date").collect():
        if r.sale_date <= as_of:
            known.setdefault(r.customer_id, set()).add(r.product_id)
            popular[r.product_id] = popular.get(r.product_id, 0) + 1
        elif (r.sale_date - as_of).days <= 90:
            later.add((r.customer_id, r.product_id))
    best = sorted(popular, key=lambda p: (-popular[p], p))
    baseline = sum((c, p) in later for c, own in known.items() for p in [p for p in best if p not in own][:10])
    assert sum((r.customer_id, r.product_id) in later for r in offers) >= 0.9 * baseline > 0
    assert sorted(recommend_products(sales.where(F.col("sale_date") <= F.lit(as_of)), as_of).collect()) == sorted(offers)
