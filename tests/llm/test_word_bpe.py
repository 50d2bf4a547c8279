"""Encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.word_bpe import WordBpe, decode, encode, load_vocabulary

# Made-up texts: odd spacing, case, accents, digits, special tokens inside words, long runs.
TEXTS = [
    None, "", " \n\t ", "Hello, World! it's DON'T 12345", "a<|endoftext|>b <|startoftext|><|endoftext|", "ΑΣ Σ İstanbul ẞ ſ", "été  x y\x1cz\x85w",
    "a" * 3000, "ab" * 2000 + "!" * 999, "日本語 한국어 😀😀 \x00\x07", "  two  spaces ", "Hello, World! it's DON'T 12345",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_texts_match_the_library(spark, path):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choice("abetiniong' thersx!?é12Σ\n") for _ in range(draw.randint(1, 300))) for _ in range(300)]
    library, shared = Tokenizer.from_file(path), load_vocabulary(spark, path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = docs.select("doc_id", encode(F.col("text"), shared).alias("tokens")).select("*", decode(F.col("tokens"), shared).alias("decoded")).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == expected, texts[row.doc_id]
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_empty_table_and_unknown_ids(spark, path):
    shared = load_vocabulary(spark, path)
    assert spark.createDataFrame([], "text string").select(encode(F.col("text"), shared)).count() == 0
    rows = spark.createDataFrame([([-1, 0, 10**6],), ([],), (None,)], "ids array<int>").select(decode(F.col("ids"), shared).alias("text")).collect()
    assert [r.text for r in rows] == ["!", "", ""]


def test_neighbours_stay_apart_as_merging_says(path):
    vocabulary, draw = WordBpe(open(path, encoding="utf-8").read()), random.Random(3)
    inner = [i for text, i in vocabulary.tokens.items() if not text.endswith("</w>") and len(text) < 4]
    pairs = [(draw.choice(inner), draw.choice(inner)) for _ in range(5000)] + [(i, i) for i in inner[:500]]
    apart = vocabulary.stay_apart(*np.array(pairs, dtype=np.int64).T)
    characters = lambda i: [vocabulary.tokens[c] for c in vocabulary.strings[i]]
    assert apart.tolist() == [vocabulary.merged(characters(a) + characters(b)) == [a, b] for a, b in pairs]
    assert 0 < apart.sum() < len(pairs)
