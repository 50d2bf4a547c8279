"""Mixing proportions and shard sizes, with odd rows."""

from collections import Counter

from salesmart.llm.mixing import mix_sources
from salesmart.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, source string, copy int, shard int"


def rows(n):
    return [(i, f"text {i} " * (i % 7), ["big", "big", "big", "small", None][i % 5], 9, 9) for i in range(n)]


def test_mix_reaches_weights_and_repeats_itself(spark):
    docs = spark.createDataFrame(rows(5000), SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    mix = mix_sources(docs, weights, total=40_000).select("doc_id", "source", "copy").collect()
    found = Counter(r.source for r in mix)
    assert set(found) == {"big", "small"}
    assert abs(found["small"] / 30_000 - 1) < 0.05 and abs(found["big"] / 10_000 - 1) < 0.05
    copies = Counter(r.doc_id for r in mix)
    assert all(max(r.copy for r in mix if r.doc_id == i) == copies[i] for i in list(copies)[:20])
    again = mix_sources(docs.repartition(7), weights, total=40_000).select("doc_id", "source", "copy").collect()
    assert Counter(again) == Counter(mix)


def test_mix_without_weights_evens_out_sources(spark):
    found = Counter(r.source for r in mix_sources(spark.createDataFrame(rows(9000), SCHEMA)).collect())
    assert all(abs(n / 3000 - 1) < 0.1 for n in found.values()) and len(found) == 3
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_fit_and_keep_every_row(spark):
    copies = [(7, "the same text", "s", 0, 0)] * 400
    odd = [(None, None, None, None, None), (8, "", None, 1, 1), (9, "x" * 5000, "s", 1, 1)]
    docs = spark.createDataFrame(rows(3000) + copies + odd, SCHEMA)
    found = assign_shards(docs, max_bytes=2000).select("doc_id", "text", "shard", "shard_bytes").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter()
    for r in found:
        sizes[r.shard] += len(r.text or "")
    assert all(n <= 2000 or shard.startswith("large-") for shard, n in sizes.items())
    assert all(sizes[r.shard] == r.shard_bytes for r in found)
    prefixes = [s for s in sizes if not s.startswith("large-")]
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)
    assert assign_shards(docs.limit(0)).count() == 0
