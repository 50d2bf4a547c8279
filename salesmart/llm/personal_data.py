"""Finds personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

E-mail and IP addresses, card numbers and international phone numbers are reported whenever they
pass their check.  Other kinds are ambiguous on their own: an account number has to pass mod-97, and
a short card number or a phone number without country code also needs a word nearby that explains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Countries by the length of their account numbers (IBAN).  It tells where a number ends when words in capitals follow it.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
ACCOUNTS = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())

# Lookbehinds and possessive quantifiers keep the search linear on long runs of the same characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "account": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNTS})(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "short_card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,14}(?![0-9]| [0-9]|-[0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Score without any context, and words that raise it when they stand near the span.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "account": 0.7, "local_phone": 0.3, "short_card": 0.3}
CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": "ip|address|server|host",
    "card": "card|visa|credit|debit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "account": "iban|account|bank|transfer",
    "local_phone": "phone|tel|call|mobile|fax",
    "short_card": "card|amex|credit|debit|payment",
}
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod_97(account: Column) -> Column:
    """Remainder of an account number: first four characters last, letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), lambda acc, c: (acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _confirmed(kind: str, found: Column) -> Column:
    """Whether a match passes the check of its kind."""
    n = F.length(_digits(found))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": n.between(16, 19) & F.call_function("luhn_check", _digits(found)),
        "phone": n.between(8, 15),
        "account": _mod_97(found) == 1,
        "local_phone": F.lit(True),
        "short_card": F.call_function("luhn_check", _digits(found)),
    }[kind]


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind from left to right, in code points."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The pieces between matches tell where each match begins.
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"))
    step = lambda acc, x: F.struct(
        (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("at"),
        F.when(x["found"].isNull() | ~_confirmed(kind, x["found"]), acc["all"]).otherwise(
            F.array_append(acc["all"], F.struct((acc["at"] + F.length(x["gap"])).alias("start"), (acc["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("end")))
        ).alias("all"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.when(text.rlike(pattern), F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("all")), step)["all"]).otherwise(none)
    return spans


def _scored(text: Column, kind: str, spans: Column) -> Column:
    around = lambda s: F.lower(F.substr(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, s["end"] - s["start"] + 2 * CONTEXT_CHARS))
    score = lambda s: F.lit(SCORES[kind]) + F.when(around(s).rlike(rf"\b(?:{CONTEXT_WORDS[kind]})"), CONTEXT_SCORE).otherwise(0.0)
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.least(score(s), F.lit(1.0)).alias("score")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, more) for every row of ``docs`` (doc_id, text): arrays of spans with kind and score.

    ``base`` has the four kinds that stand on their own, ``more`` those that their surroundings bring
    to the minimum score and that no base span touches.  Spans of a kind don't overlap; positions are
    code points from 0, end exclusive.  NULL and empty texts have none.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind in PATTERNS:
        rows = rows.withColumn(f"{kind}_at", _spans(F.col("text"), kind))
    scored = {kind: _scored(F.col("text"), kind, F.col(f"{kind}_at")) for kind in PATTERNS}
    rows = rows.select(
        "doc_id",
        F.concat(*[scored[k] for k in BASE_KINDS]).cast(f"array<{SPAN}>").alias("base"),
        F.concat(*[scored[k] for k in PATTERNS if k not in BASE_KINDS]).cast(f"array<{SPAN}>").alias("more"),
    )
    touches = lambda x: F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    return rows.withColumn("more", F.filter("more", lambda x: (x["score"] >= MIN_SCORE) & ~touches(x)))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
