"""Column expressions shared by the corpus jobs: words and hashes of neighbouring words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Besides the space, the characters that separate words: tab, newline, vertical tab, form feed, return.
OTHER_SPACES = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The text's words in order; an empty array for NULL, empty and blank texts."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), OTHER_SPACES, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def window_hashes(items: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` neighbouring items; none if there are fewer.

    ``items`` should be a column that is already computed, as every run looks into it.
    """
    starts = F.slice(items, 1, F.greatest(F.size(items) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(items, i + k) for k in range(1, size)]))


def shingle_hashes(items: Column, size: int) -> Column:
    """Like ``window_hashes``, but a shorter non-empty array counts as one shingle."""
    return F.when((F.size(items) > 0) & (F.size(items) < size), F.array(F.xxhash64(items))).otherwise(window_hashes(items, size))
