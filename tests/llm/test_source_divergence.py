"""The audit of sources against a term-by-term version."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from salesmart.llm.source_divergence import audit_sources, joint_tables


def plain(rows, min_documents, top):
    """Every term of every pair of sources, in plain Python."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        mine = {s: c for (g, s), c in groups.items() if g == lang}
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 2) // (sum(counts[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares, q = {s: share(c) for s, c in mine.items()}, share(sum(mine.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s, p in shares.items():
            pairs = [(-sum(f(p[t], r[t]) for t in kept), o.encode()) for o, r in shares.items() if o != s]
            terms = [(-f(p[t], q[t]), t.encode()) for t in kept if mine[s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(found)


def rows(n=300):
    """Made-up documents: common and rare words, odd characters, NULL fields, sources without terms."""
    draw = random.Random(6)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)] + ["Élan", "élan", "İx", "日本", "THE", "the", "\x7f", "12", "😀"]
    weights = [1 / (i + 1) for i in range(len(words))]
    found = [
        (draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", "z", None]), draw.choice([" ", "-", "1"]).join(draw.choices(words, weights, k=draw.randint(1, 60))))
        for _ in range(n)
    ]
    return found + [("en", "silent", "123 !"), ("en", "silent", None), ("xx", "a", "once"), ("xx", "b", ""), ("yy", "only", None)] + found[:3]


def test_audit_matches_plain_python(spark):
    docs = spark.createDataFrame(rows(), "lang string, source string, text string").selectExpr("*", "1 as n", "'x' as term")
    found = sorted(map(tuple, audit_sources(docs, 10, 10).collect()))
    assert found == plain(rows(), 10, 10)
    assert audit_sources(docs.limit(0)).count() == 0


def test_joint_tables_count_every_term_in_blocks():
    draw = np.random.default_rng(1)
    counts = np.sort(draw.zipf(1.3, size=(900, 7)) % 10**6, axis=0)  # far more different counts than a block's columns
    found = Counter()
    for a, b, n_a, n_b, terms in np.concatenate(list(joint_tables(counts)), axis=1).T.tolist():
        found[a, b, n_a, n_b] += terms
    assert found == Counter((a, b, row[a], row[b]) for row in counts.tolist() for a in range(7) for b in range(a + 1, 7))
