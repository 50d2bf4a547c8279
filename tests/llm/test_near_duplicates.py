"""Links, components and groups against brute force."""

import random

import pytest

from salesmart.llm.components import connected_components
from salesmart.llm.near_duplicates import keep_one_of_each_group, link_fingerprints, near_duplicate_groups


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in (link for link in linked if link[0] != link[1]):
        root[find(a)] = find(b)
    return {frozenset(m for m in nodes if find(m) == find(n)) for n in nodes}


def as_sets(rows):
    found = {}
    for node, root in rows:
        found.setdefault(root, set()).add(node)
    return {frozenset(g) for g in found.values()}


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)], [(1, 2), (2, 1), (3, 3), (5, 4), (4, 6)]])
def test_components_of_chains_hubs_and_loops(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert as_sets(found) == groups_of(nodes, links)


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_what_brute_force_connects(spark):
    draw = random.Random(5)
    prints = set()
    for _ in range(40):
        base = draw.getrandbits(64)
        for _ in range(6):
            flipped = base
            for bit in draw.sample(range(64), draw.randint(0, 6)):
                flipped ^= 1 << bit
            prints.add(flipped)
    prints = sorted(prints)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    found = [(signed[r.a], signed[r.b]) for r in link_fingerprints(spark.createDataFrame([(s,) for s in signed], "print long")).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 4]
    assert groups_of(prints, found) == groups_of(prints, near)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text, "a"), (3, text.upper(), "b"), (9, text + "\n", "c"), (7, "quite another text of its own", "d"), (7, "quite another text of its own", "d"), (None, "no id", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "e"), (3, "b"), (7, "d")]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    # Made-up texts; two of them are alike under different ids.
    a, b = (" ".join(f"{word}{i}" for i in range(100)) for word in "ab")
    kept = lambda rows: sorted(map(tuple, keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert kept([(5, a), (5, b), (3, b)]) == [(3, b), (5, a)]
    assert kept([(5, a), (5, b), (5, b)]) == [(5, a), (5, b)]
