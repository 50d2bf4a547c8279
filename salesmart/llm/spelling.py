"""Groups words with the far more common words that they are one letter away from.

Every word generates its shorter and equally long neighbours as hashes and probes them against
Bloom filters of the vocabulary, one for each word length.  Only hits become words again and go
through the shuffle, where a join with the vocabulary itself removes the false ones.  Longer neighbours
need no probe: each of them finds the shorter word by itself.

A word's hash is a sum with one addend per letter and place, so a neighbour's hash takes one addition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved

MIN_LETTERS = 6
MIN_OCCURRENCES = 5
TIMES_MORE = 5
# Words per 64-byte block of a filter, and the parts of a block: a word sets one of the 64 bits in each.
WORDS_PER_BLOCK = 32
PARTS = 8
# Filters shared with the executors at once; a larger vocabulary takes several passes.
MAX_FILTER_BYTES = 64 << 20
PROBES_AT_ONCE = 1 << 20

# Runs are letters of ASCII and the upper half of Latin-1; of these only A-Z become lower-case.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
_PLACE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_PLACE_INVERSE = np.uint64(pow(_PLACE, -1, 1 << 64))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, n) of every word with enough letters and occurrences in the texts of ``docs``; NULL texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                found.update(text.as_py().encode("latin-1", "replace").translate(_LETTERS).split())
            long = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= min_letters}
            yield pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

    counted = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words in groups of one length: their positions, and their letters as a matrix of code points."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths):
        chosen = np.flatnonzero(lengths == length)
        yield chosen, np.frombuffer("".join(words[i] for i in chosen).encode("utf-32-le"), dtype=np.uint32).reshape(-1, length)


def _addends(letters: np.ndarray) -> np.ndarray:
    """What each letter of each word (row) adds to the word's hash."""
    places = np.cumprod(np.full(letters.shape[1], _PLACE, dtype=np.uint64))
    return _mixed(letters.astype(np.uint64)) * places


@dataclass(frozen=True)
class Filters:
    """Bloom filters side by side: words of length n have ``size[n]`` blocks from ``start[n]`` on.

    ``bits`` holds only the blocks from ``first`` on; a probe of any other block is no hit.
    """

    start: dict[int, int]
    size: dict[int, int]
    first: int = 0
    bits: np.ndarray | None = None

    def blocks(self, length: int, hashes: np.ndarray) -> np.ndarray:
        share = _mixed(hashes) >> np.uint64(33)
        return (share * np.uint64(self.size[length]) >> np.uint64(31)).astype(np.int64) + self.start[length]

    def hits(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may belong to a word of this length."""
        if length not in self.size:
            return np.empty(0, dtype=np.int64)
        block = self.blocks(length, hashes) - self.first
        left = np.flatnonzero((block >= 0) & (block < len(self.bits)))
        for part in range(PARTS):
            bit = hashes[left] >> np.uint64(6 * part + 10) & np.uint64(63)
            left = left[(self.bits[block[left], part] >> bit & np.uint64(1)).astype(bool)]
        return left


def _filters(words: DataFrame, max_bytes: int) -> Iterator[Filters]:
    """The filters of all ``words``, in passes of at most ``max_bytes``."""
    counts = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}  # a row per word length
    size = {length: -(-n // WORDS_PER_BLOCK) for length, n in counts.items()}
    start = dict(zip(size, np.cumsum([0, *size.values()]).tolist(), strict=False))
    layout, n_blocks = Filters(start, size), sum(size.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"].to_pylist()):
                hashes = _addends(letters).sum(axis=1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(layout.blocks(letters.shape[1], hashes)), pa.array(hashes.view(np.int64))], ["block", "hash"])

    bit = lambda part: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("hash", 6 * part + 10).bitwiseAND(F.lit(63)).cast("int"))
    blocks = words.select("word").mapInArrow(place, "block long, hash long").groupBy("block").agg(*[F.bit_or(bit(p)).alias(f"part{p}") for p in range(PARTS)]).transform(saved)
    at_once = max_bytes // (8 * PARTS)
    for first in range(0, n_blocks, at_once):
        found = blocks.where(F.col("block").between(first, first + at_once - 1)).toArrow()  # at most ``max_bytes`` of bits
        bits = np.zeros((min(at_once, n_blocks - first), PARTS), dtype=np.uint64)
        bits[found["block"].to_numpy() - first] = np.stack([found[f"part{p}"].to_numpy().view(np.uint64) for p in range(PARTS)], axis=1)
        yield Filters(start, size, first, bits)


def _neighbours(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[int, int, int]]:
    """(row, place, letter) of the probable neighbours: the letter put at that place, or -1 if the place is left out.

    Of two words that differ in a letter, the one with the smaller letter finds the other.
    """
    length, addends = letters.shape[1], _addends(letters)
    places = np.cumprod(np.full(length, _PLACE, dtype=np.uint64))
    total = addends.sum(axis=1, dtype=np.uint64)
    before, values = np.zeros_like(total), _mixed(alphabet.astype(np.uint64))
    for i in range(length):
        after = total - before - addends[:, i]
        # Leaving out either of two equal neighbours gives the same word, so only the last of them goes.
        last = np.flatnonzero(letters[:, i] != letters[:, i + 1]) if i + 1 < length else np.arange(len(letters))
        yield from ((row, i, -1) for row in last[filters.hits(length - 1, (before + after * _PLACE_INVERSE)[last])].tolist())
        row, letter = np.nonzero(letters[:, i, None] < alphabet)
        found = filters.hits(length, (before + after)[row] + values[letter] * places[i])
        yield from zip(row[found].tolist(), [i] * len(found), alphabet[letter[found]].tolist(), strict=True)
        before = before + addends[:, i]


def near_words(words: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """(word, n, near, near_n) for every two of the ``words`` (word, n) that differ by one letter put in, left out or replaced."""
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]), dtype=np.uint32)

    def probe(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(PROBES_AT_ONCE // max(len(alphabet), 1), 1)
            for batch in batches:
                spelled, n = batch["word"].to_pylist(), batch["n"].to_pylist()
                for chosen, letters in _by_length(spelled):
                    for at in range(0, len(chosen), step):
                        found = [(int(chosen[at + row]), i, letter) for row, i, letter in _neighbours(letters[at : at + step], alphabet, shared.value)]
                        changed = [spelled[k][:i] + (chr(letter) if letter >= 0 else "") + spelled[k][i + 1 :] for k, i, letter in found]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([spelled[k] for k, *_ in found], pa.string()), pa.array([n[k] for k, *_ in found], pa.int64()), pa.array(changed, pa.string())], ["word", "n", "near"]
                        )

        return run

    spark = words.sparkSession
    found = spark.createDataFrame([], "word string, n long, near string")
    for filters in _filters(words, max_filter_bytes):
        found = found.union(words.select("word", "n").mapInArrow(probe(spark.sparkContext.broadcast(filters)), "word string, n long, near string"))
    found = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n").transform(saved)
    return found.union(found.select("near", "near_n", "word", "n"))


def group_variants(words: DataFrame, times_more: int = TIMES_MORE, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the ``words`` (word, n), which must be distinct and not NULL.

    ``form`` is the commonest of the ``n_near`` near words (of equal ones the first in code-point order), if it is
    at least ``times_more`` times as common; else it is NULL, as ``form_n`` is.  ``root`` is where the forms lead in
    the end, the word itself if it has none.  No words give no rows.
    """
    words = words.select("word", "n").transform(saved)
    best = F.min(F.struct((-F.col("near_n")).alias("place"), "near")).alias("best")
    near = near_words(words, max_filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.place") >= times_more * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.place")).alias("form_n")
    ).transform(saved)

    # Every step doubles how far a word has followed the forms; each is far commoner than the one before, so the way is short.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while not (further := roots.join(roots.toDF("root", "next"), "root").select("word", "next").transform(saved)).isEmpty():
        roots = roots.join(further, "word", "left").select("word", F.coalesce("next", "root").alias("root")).transform(saved)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
