"""Encodes and decodes texts with a byte-pair vocabulary that marks the ends of words.

Greedy longest match proposes the tokens of each word.  Merging yields exactly that proposal if it
keeps every two neighbours apart, so one vectorised check of the neighbours accepts most words at
once.  The others are merged pair by pair, in the order of the vocabulary's merges.

Words repeat, so every batch encodes each distinct run of characters between spaces once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Distinct runs encoded and texts decoded in one go, which bounds a task's memory.
RUNS_AT_ONCE = 1 << 15
TEXTS_AT_ONCE = 1000
NEVER = np.iinfo(np.int64).max


class WordBpe:
    """A vocabulary of the ``tokenizers`` library: BPE over bytes, with word ends and special tokens.

    How texts are normalised and cut into words is read from the same file.
    """

    def __init__(self, definition: str):
        tokenizer, model = Tokenizer.from_str(definition), json.loads(definition)["model"]
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.end, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        # What makes a run need a look of its own: special tokens, spaces outside ASCII, and being empty.
        self.odd = re.compile("(" + "|".join([*map(re.escape, sorted(self.special, key=len, reverse=True)), r"\s", "^$"]) + ")")
        self.strings = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        if len({token for *_, token in merges}) < len(merges) or any(made_late(merges)):
            raise ValueError("every token must come from one merge, after both of its parts")
        self.merge_of = {(a, b): (rank, token) for rank, (a, b, token) in enumerate(merges)}
        left, right, token = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self.pairs, self.ranks = (left << 32 | right)[order], order
        # Of each token: the merge that makes it (none for single bytes) and its two parts.
        self.made, self.first, self.last = (np.full(len(self.strings), fill, dtype=np.int64) for fill in (-1, 0, 0))
        self.made[token], self.first[token], self.last[token] = np.arange(len(merges)), left, right
        # Proposals use only tokens that merging their own text gives.
        last = -len(self.end) - 1
        symbols = lambda text: [*text[:last], text[last:]] if text.endswith(self.end) else list(text)
        self.tokens = {text: i for text, i in vocabulary.items() if self.merged([vocabulary[s] for s in symbols(text)]) == [i]}
        # A line feed stands for the end of a word, so that one search proposes tokens for many words.
        self.matcher = Automaton()
        for text, i in self.tokens.items():
            self.matcher.add_word(text.removesuffix(self.end) + "\n" * text.endswith(self.end), i)
        self.matcher.make_automaton()
        self.ends_word = np.array([text.endswith(self.end) for text in self.strings])

    def proposed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by greedy longest match, and the word that each belongs to."""
        ends = np.cumsum([len(w) + 1 for w in words])
        found = np.array([(end, token) for end, token in self.matcher.iter_long("\n".join([*words, ""]))], dtype=np.int64).reshape(-1, 2)
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of two tokens gives these two again, for each pair.

        Undoes the merges inside the two in turn, the latest first.  At no time may there be a merge across
        the border that comes before the one just undone; of equal merges, the one further left comes first.
        """
        apart, open_pairs = np.ones(len(left), dtype=bool), np.arange(len(left))
        until_left = until_right = np.full(len(left), NEVER)
        while len(open_pairs):
            pair = left << 32 | right
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            across = np.where(self.pairs[place] == pair, self.ranks[place], NEVER)
            joined = (across < until_left) & (across <= until_right) & (across < NEVER)
            apart[open_pairs[joined]] = False
            undo_left = self.made[left] > self.made[right]
            until_left, until_right = np.where(undo_left, self.made[left], until_left), np.where(undo_left, until_right, self.made[right])
            go_on = ~joined & (np.maximum(self.made[left], self.made[right]) >= 0)
            left, right = np.where(undo_left, self.last[left], left), np.where(undo_left, right, self.first[right])
            left, right, until_left, until_right, open_pairs = (x[go_on] for x in (left, right, until_left, until_right, open_pairs))
        return apart

    def merged(self, symbols: list[int]) -> list[int]:
        """Merges neighbours, always the pair whose merge comes first in the vocabulary, then the leftmost."""
        waiting = [(*self.merge_of[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.merge_of]
        symbols, after, before = [*symbols, None], list(range(1, len(symbols) + 2)), list(range(-1, len(symbols)))
        heapify(waiting)
        while waiting:
            _, token, i, pair = heappop(waiting)
            if symbols[i] != pair[0] or symbols[after[i]] != pair[1]:
                continue  # one of the two has been merged since
            gone = after[i]
            symbols[i], symbols[gone], after[i] = token, None, after[gone]
            before[after[i]] = i
            for start in (before[i], i):
                if start >= 0 and (pair := (symbols[start], symbols[after[start]])) in self.merge_of:
                    heappush(waiting, (*self.merge_of[pair], start, pair))
        return [s for s in symbols if s is not None]

    def words(self, runs: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all runs as the file cuts them, special tokens included, and the run that each belongs to."""
        odd = [i for i, run in enumerate(runs) if self.odd.search(run)]
        plain = np.delete(np.arange(len(runs)), odd)
        # No word crosses a space, so plain runs are cut all at once and told apart by their places.
        text = self.normalizer.normalize_str("\n".join([runs[i] for i in plain]))
        starts = np.cumsum([0, *(len(run) + 1 for run in text.split(" "))])
        found = self.pre_tokenizer.pre_tokenize_str(text)
        words = [word for word, _ in found]
        owners = [plain[np.searchsorted(starts, np.array([at for _, (at, _) in found], dtype=np.int64), side="right") - 1]] if found else []
        for i in odd:
            for part in self.odd.split(runs[i]):
                more = [part] if part in self.special else [w for w, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part or ""))]
                words += more
                owners.append(np.full(len(more), i))
        owner = np.concatenate([np.empty(0, dtype=np.int64), *owners])
        order = np.argsort(owner, kind="stable")
        return [words[i] for i in order], owner[order]

    def encoded(self, runs: list[str]) -> pa.ListArray:
        """Token ids of each run."""
        words, owner = self.words(runs)
        distinct = {word: i for i, word in enumerate(dict.fromkeys(words))}
        tokens, word = self.proposed(list(distinct))
        border = word[1:] != word[:-1]
        fails = np.append(border, True) & ~self.ends_word[tokens]
        inside = np.flatnonzero(~border)
        fails[inside[~self.stay_apart(tokens[inside], tokens[inside + 1])]] = True
        failing = np.unique(word[fails])
        listed = list(distinct)
        merged = {i: self.merged([self.tokens[s] for s in [*listed[i][:-1], listed[i][-1] + self.end]]) for i in failing.tolist()}
        merged |= {distinct[text]: [token] for text, token in self.special.items() if text in distinct}

        left = ~np.isin(word, list(merged))
        tokens = np.concatenate([tokens[left], np.array([t for ids in merged.values() for t in ids], dtype=np.int64)])
        word = np.concatenate([word[left], np.repeat(np.array(list(merged), dtype=np.int64), [len(ids) for ids in merged.values()])])
        tokens = tokens[np.argsort(word, kind="stable")]
        of_word = _lists(tokens, np.bincount(word, minlength=len(distinct)))
        found = of_word.take(pa.array([distinct[w] for w in words], pa.int32()))
        sizes = np.bincount(owner, weights=pc.list_value_length(found).to_numpy(zero_copy_only=False), minlength=len(runs))
        return _lists(found.flatten(), sizes)


def _lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """The values in consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values, pa.int32()))


def made_late(merges: list[tuple[int, int, int]]) -> Iterator[bool]:
    """For each merge, whether one of its parts is only made later."""
    rank = {token: i for i, (*_, token) in enumerate(merges)}
    return (max(rank.get(a, -1), rank.get(b, -1)) >= i for i, (a, b, _) in enumerate(merges))


@dataclass(frozen=True)
class Vocabulary:
    """What the executors share: the encoder, and the tokens' strings for decoding."""

    encoder: Broadcast
    strings: Broadcast


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The vocabulary at ``path``, read by the driver and shared with all executors; its size doesn't depend on the texts."""
    with open(path, encoding="utf-8") as file:
        encoder = WordBpe(file.read())
    return Vocabulary(*map(spark.sparkContext.broadcast, (encoder, encoder.strings)))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of whole texts; none for NULL, empty and blank ones.

    Special tokens in a text are taken as such, and none are added.
    """

    encoder = vocabulary.encoder

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs = pc.ascii_split_whitespace(texts.fill_null(""))
            starts = np.append(0, np.cumsum(pc.list_value_length(runs).to_numpy(zero_copy_only=False)))
            distinct = runs.flatten().dictionary_encode()
            del texts, runs  # the words of a batch take more memory than its ids
            parts = [distinct.dictionary[i : i + RUNS_AT_ONCE].to_pylist() for i in range(0, len(distinct.dictionary), RUNS_AT_ONCE)]
            tokens = pa.concat_arrays([encoder.value.encoded(part) for part in parts or [[]]]).take(distinct.indices)
            ends = np.append(0, np.cumsum(pc.list_value_length(tokens).to_numpy(zero_copy_only=False)))
            yield pa.ListArray.from_arrays(pa.array(ends[starts].astype(np.int32)), tokens.flatten())

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The tokens' strings with spaces between; unknown ids are left out, NULL gives an empty text."""

    shared = vocabulary.strings

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = pa.array(shared.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                tokens = batch.slice(start, TEXTS_AT_ONCE).fill_null([])
                sizes = pc.list_value_length(tokens).to_numpy(zero_copy_only=False)
                yield pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), strings.take(tokens.flatten())), " ")

    return text(F.filter(ids, lambda i: (i >= 0) & (i < len(shared.value))))
