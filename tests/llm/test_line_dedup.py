"""Line removal against a comparison of every pair of lines."""

import random

from salesmart.llm.line_dedup import remove_matching_lines


def plain(docs):
    seen, left = [], {}
    for doc_id, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            words = set(line.split())
            if not words or not any(5 * len(words & other) >= 4 * len(words | other) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        left[doc_id] = "\n".join(kept)
    return left


def test_same_lines_go_as_with_all_pairs(spark):
    # Made-up lines: variants of a few originals, short lines, blank lines.
    draw = random.Random(4)
    originals = [[f"w{draw.randint(0, 60)}" for _ in range(draw.randint(1, 25))] for _ in range(30)]
    docs = []
    for doc_id in range(40):
        lines = []
        for _ in range(draw.randint(1, 6)):
            line = list(draw.choice(originals))
            for _ in range(draw.randint(0, 3)):
                line[draw.randrange(len(line))] = f"w{draw.randint(0, 90)}"
            lines.append(" ".join(line) if draw.random() < 0.9 else " ")
        docs.append((doc_id, "\n".join(lines)))
    found = remove_matching_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == plain(docs)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b\na b"), (None, "a b")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_matching_lines(docs).collect()}
    assert found == {1: (None, 0, 0), 2: ("", 1, 0), 3: ("a b", 2, 1), None: ("a b", 1, 0)}


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "x y z w"), (5, "x y z w"), (5, "only here now ok")]
    found = remove_matching_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found) == [(1, "x y z w", 0), (5, "", 1), (5, "only here now ok", 0)]
    assert remove_matching_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
