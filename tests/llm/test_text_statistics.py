"""Text statistics, personal data and fingerprints against plain Python versions of their rules."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import near_duplicates, personal_data, quality

SPACE = re.compile("[^\x20\x09-\x0d]+")


def texts(seed=3):
    """Made-up texts: random words with repeated passages, odd spacing, symbols and personal data."""
    draw = random.Random(seed)
    vocabulary = ["of", "the", "Red", "naïve", "x%%%", "|", "über", "a", "bb", "😀", "<tag>"]
    personal = [
        "ann.b@mail.example.com", "x@y", "a@b.com_c@d.org", "@@a@b.c..d", "10.0.0.1", "999.1.1.1", "1.2.3.4.5.6.7.8", "0001.2.3.255", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "4111111111111111222", "12--34", "+1 (979) 555-6697", "+12", "+1234567890123456", "+49 30 1234567.", "tel 555-123-4567", "IBAN GB82WEST12345698765432",
    ]
    found = [None, "", " \n\t ", "one", "one two three four five", "a b c d e a b c d e", "l1 x\nl1 x\n\n\nl1 x", "a\x0bb\x0cc\rd", "é" * 5000, "7" * 30000, "w@" * 4000]
    for _ in range(120):
        parts = [draw.choice(vocabulary + personal * (draw.random() < 0.5)) for _ in range(draw.randint(1, 90))]
        if draw.random() < 0.4:
            parts += parts[: draw.randint(3, 12)]
        found.append("".join(p + draw.choice([" ", " ", " ", "\n", "  ", "\t"]) for p in parts))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")


def plain_statistics(text):
    text = text or ""
    words = SPACE.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_python(docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.judge_quality(docs, docs.limit(0)).select("doc.doc_id", *columns, "base_failed", "kept").collect()
    assert len(found) == len(texts())
    for row in found:
        expected = plain_statistics(texts()[row.doc_id])
        assert tuple(row[c] for c in columns) == expected, texts()[row.doc_id]
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.base_failed and row.kept)


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else v * 2 - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, right in rules for m in re.finditer(pattern, text or "") if right(m[0])]


def test_personal_data_matches_plain_python(docs):
    short = docs.where("text is null or length(text) < 5000")  # the plain patterns take quadratic time on longer runs
    found = personal_data.find_personal_data(short).select("doc_id", personal_data.spans_as_text(F.col("base")).alias("base"), "more").collect()
    assert {r.doc_id: r.base for r in found} == {i: ",".join(plain_spans(t)) for i, t in enumerate(texts()) if len(t or "") < 5000}
    kinds = Counter(s.kind for r in found for s in r.more)
    assert kinds["account"] and kinds["local_phone"]


def test_personal_data_takes_long_runs(docs):
    assert personal_data.find_personal_data(docs.where("length(text) >= 5000")).where(F.size("base") > 0).count() == 0


def test_context_decides_ambiguous_numbers(spark):
    rows = [(1, "call 555-123-4567 now"), (2, "part 555-123-4567 now"), (3, "GB82 WEST 1234 5698 7654 32"), (4, "GB83 WEST 1234 5698 7654 32")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [s.kind for s in r.more] for r in found} == {1: ["local_phone"], 2: [], 3: ["account"], 4: []}


def test_accounts_end_where_their_country_says(spark):
    # Published example numbers in made-up sentences.
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    texts = [f"{numbers[0]} Please pay", f"IBAN {numbers[1]} BIC COBADEFFXXX", f"{numbers[0]} BIC ok", f"{numbers[1]} {numbers[2]} 2024", f"TO {numbers[3]} NOW", f"{numbers[0]}1"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.more if s.kind == "account"] for r in found} == {0: [numbers[0]], 1: [numbers[1]], 2: [numbers[0]], 3: numbers[1:3], 4: [numbers[3]], 5: []}


def plain_fingerprint(text):
    words = SPACE.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_python(docs):
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == {i: plain_fingerprint(t) for i, t in enumerate(texts())}
    assert {r.component_id for r in found if r.doc_id < 3} == {0}


def test_quality_prefers_texts_like_the_trusted(spark):
    # Made-up corpus: plain sentences and rows of symbols.
    draw = random.Random(1)
    good = [" ".join(draw.choice("red green blue stone river hill tree bird".split()) + str(draw.randint(0, 9)) for _ in range(60)) for _ in range(60)]
    bad = [" ".join(draw.choice("red green blue stone river hill tree bird".split()) + "%%%" + str(draw.randint(0, 9)) for _ in range(60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + bad)], "doc_id long, text string, kept string")
    kept = quality.keep_good_documents(docs, docs.where("doc_id < 30"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    assert quality.keep_good_documents(docs.limit(0), docs).count() == 0


def test_every_ngram_has_its_own_count(spark):
    # Made-up corpus with more different words than any table of fixed size would tell apart.
    draw = random.Random(4)
    texts = [" ".join(f"{'good' if i % 2 else 'bad'}{draw.randint(0, 60000)}" for _ in range(400)) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (900, None)], "doc_id long, text string")
    trusted = {i for i in range(400) if i % 4 == 1}
    ngrams = lambda t: [g for pair in zip(t.split(), [*t.split()[1:], None]) for g in (pair[0], pair)]
    rows = [*enumerate(texts), (0, texts[0])]
    n_all, n_trusted = Counter(g for _, t in rows for g in ngrams(t)), Counter(g for i, t in rows if i in trusted for g in ngrams(t))
    part = n_trusted.total() / n_all.total()
    weight = lambda g: math.log((n_trusted[g] + 20 * part) / (part * (n_all[g] + 20)))
    expected = {i: sum(map(weight, ngrams(t))) / len(ngrams(t)) for i, t in rows} | {900: 0}
    found = quality.judge_quality(docs, docs.where("doc_id % 4 = 1 and doc_id < 400"), common_slots=1024).select("doc.doc_id", "log_ratio").collect()
    assert len(found) == 402
    assert all(r.log_ratio == pytest.approx(expected[r.doc_id], abs=1e-6) for r in found)


def test_digest_of_no_spans(spark):
    found = personal_data.find_personal_data(spark.createDataFrame([(1, None)], "doc_id long, text string"))
    assert found.select(F.sha2(personal_data.spans_as_text(F.col("base")), 256)).first()[0] == hashlib.sha256(b"").hexdigest()
