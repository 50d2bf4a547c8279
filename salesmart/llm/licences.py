"""Recognises licence texts by the digest of their canonical form.

Case, punctuation, spacing, titles, copyright lines, owners' names and equivalent spellings don't
change what a licence says, so they are evened out first.  What remains is compared as a whole: a document, or one of its
lines, is a known licence if the digests are equal.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same in licence texts; the right-hand one is used.
SAME_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "merchantibility": "merchantability",
    "noninfringement": "non infringement",
    "copyright owner": "copyright holder",
    "http": "https",
    "gnu general public license": "gnu gpl",
    "v2 0": "version 2 0",
    "v2": "version 2",
    "v3": "version 3",
    "1 redistributions": "redistributions",
    "2 redistributions": "redistributions",
    "3 neither": "neither",
}

# Between these words, licences name their owner; the name doesn't matter.
OWNER = r" (neither the names? of|is provided by|in no event shall) .{1,200}? (nor the names of|as is and any express|be liable for any direct) "

# What a one-line notice says before the name of the licence.
NOTICES = [
    f"{subject}{verb} under {terms}"
    for subject in ("", *(f"This {thing} is " for thing in ("work", "software", "project", "program", "library", "package", "code", "file", "document")))
    for verb in ("licensed", "released", "distributed", "published", "available")
    for terms in ("", "the ", "the terms of the ")
]


def _read_known() -> list[tuple[str, str]]:
    """(SPDX identifier, text) from ``licence_texts``: a folder per licence with its full texts, its standard notice and its names."""
    found = []
    for folder in sorted(files("salesmart.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        for file in sorted(folder.iterdir(), key=lambda f: f.name):
            text = file.read_text("utf-8")
            texts = [notice + name for name in text.splitlines() for notice in NOTICES] if file.name == "names.txt" else [text]
            found += [(folder.name, t) for t in texts]
    return found


KNOWN_LICENCES = _read_known()


# Lines that may stand above the text of a short licence or be missing: owners, reserved rights, the licence's title.
# Title words are matched without a way back, which would take stack space for every word of a long line.
MARKS = r"[^\p{L}\p{N}\r\n]"
TITLE_WORDS = "the|mit|expat|isc|zlib|0bsd|bsd|new|or|revised|modified|simplified|zero|[0-4]|clause"
HEADINGS = (
    r"(?m)^(?:[ \t]*(?:copyright[ \t]+(?:\(c\)|©|[0-9\[<{])|\(c\)|©)[^\n]*"
    rf"|{MARKS}*+(?:all rights reserved|(?:(?:{TITLE_WORDS}){MARKS}++)++licen[cs]e(?:{MARKS}++(?:mit|expat|isc|0bsd|bsd(?:-[0-4]-clause)?))?){MARKS}*+)$"
)


def canonical(text: Column) -> Column:
    """A licence text without what doesn't matter to its meaning; empty for NULL."""
    headless = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), HEADINGS, "")
    plain = F.concat(F.lit(" "), F.regexp_replace(headless, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    spelled = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SAME_SPELLINGS.items(), plain)
    return F.btrim(F.regexp_replace(spelled, OWNER, " $1 $2 "))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every whole text and every line of ``docs`` that is a known licence.

    ``known`` has licence and text; texts with equal canonical forms but several names give a row for
    each name.  Returns doc_id, line (from 0; NULL for the whole text), licence and digest.  NULL,
    empty and unmatched texts give no row; a text of one line is reported as whole and as line 0.
    """
    digests = known.select("licence", canonical(F.col("text")).alias("form")).where("form <> ''").select("licence", F.sha2("form", 256).alias("digest")).distinct()
    whole = docs.select("doc_id", F.lit(None).cast("int").alias("line"), "text")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    units = whole.union(lines).select("doc_id", "line", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return units.join(digests, "digest").select("doc_id", "line", "licence", "digest")
