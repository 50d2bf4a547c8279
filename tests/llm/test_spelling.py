"""Near words and forms against a comparison of all words."""

import random

import pytest

from salesmart.llm.spelling import count_words, group_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts):
    found = {}
    for word, n in counts.items():
        others = sorted((-m, o) for o, m in counts.items() if near(word, o))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        found[word] = form, n, len(others), counts[form] if form else None
    root = lambda w: root(found[w][0]) if found[w][0] else w
    return {w: (f[0], root(w), *f[1:]) for w, f in found.items()}


def vocabulary():
    """Made-up words: a few letters only, so that many are near each other, accents, doubled letters, chains of forms."""
    draw = random.Random(8)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 8))) for _ in range(1500)}
    counts = {w: draw.choice([5, 6, 30, 200, 5000]) for w in words}
    return counts | {"running": 1, "runing": 5, "runninng": 40, "z" * 5000: 7, "z" * 4999: 90, "日本語": 3, "日本": 30, "alone": 9}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 640])
def test_forms_match_a_comparison_of_all_words(spark, filter_bytes):
    counts = vocabulary()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = group_variants(words, max_filter_bytes=filter_bytes).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain(counts)
    assert len(rows) == len(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straße STRASSE, straße\nx1straße ÉCOLES écoles", "日本 strassen" * 3, "Straße " * 2]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    # Only A-Z become lower-case.
    found = {r.word: r.n for r in count_words(docs, 6, 1).collect()}
    assert found == {"straße": 5, "strasse": 1, "Écoles": 1, "écoles": 1, "strassen": 3}
    assert count_words(docs, 6, 2).count() == 2
    assert group_variants(count_words(docs.limit(0))).count() == 0
