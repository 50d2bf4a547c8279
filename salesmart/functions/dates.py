"""Parsing of free-text calendar dates as the feeds deliver them.

Accepted text, after surrounding white space is removed: ``yyyy-MM-dd`` or ``yyyy/MM/dd``,
optionally followed by one space or ``T`` and ``HH:mm:ss``.  The day part is the date and
must be a real calendar day; anything else (NULL included) is unparseable.  Everything is a
built-in expression, so it stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it, written as a Java regex class.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# A day written with dashes or slashes, then an optional clock time.
_DAY_DASH = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_SLASH = r"[0-9]{4}/[0-9]{2}/[0-9]{2}"
_YEAR_NOT_ZERO = r"(?!0000)"
_CLOCK = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_TEXT = rf"^{WHITE_SPACE}*{_YEAR_NOT_ZERO}({_DAY_DASH}|{_DAY_SLASH})(?:{_CLOCK})?{WHITE_SPACE}*$"


def strip_edges(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks, no-break spaces)."""
    return F.btrim(text, F.lit(_SPACES))


def parse_date_text(text: Column) -> Column:
    """Calendar date of a free-text day, or NULL when it cannot be read.

    The pattern picks the day part (year 0000 excluded); the cast then rejects days that are
    not on the calendar, such as 2024-02-30.  Every sale passes here, so the text is matched once
    and the day is cast without a format, which would take a date formatter per row.
    """
    day = F.regexp_extract(text, _DATE_TEXT, 1)
    return F.replace(day, F.lit("/"), F.lit("-")).try_cast("date")


def text_beside_date(text: Column, day: Column) -> Column:
    """``text`` unless it is just ``yyyy-MM-dd`` of the ``day`` read from it; then NULL, as :func:`whole_date_text` can restore it."""
    return F.when(day.isNull() | (F.length(text) != 10) | F.contains(text, F.lit("/")), text)


def whole_date_text(rest: Column, day: Column) -> Column:
    """The text that :func:`text_beside_date` shortened."""
    return F.coalesce(rest, day.cast("string"))


def date_text_shape(text: Column) -> Column:
    """Shape of a raw date text: null, date, date_time, slash_date or other (pattern only)."""
    stripped = strip_edges(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(stripped.rlike(rf"^{_DAY_DASH}$"), F.lit("date"))
        .when(stripped.rlike(rf"^{_DAY_DASH}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$"), F.lit("date_time"))
        .when(stripped.rlike(rf"^{_DAY_SLASH}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$"), F.lit("slash_date"))
        .otherwise(F.lit("other"))
    )


def was_padded(text: Column) -> Column:
    """True when the text had surrounding white space (NULL text is not padded)."""
    return F.coalesce(strip_edges(text) != text, F.lit(False))


def month_text(day: Column) -> Column:
    """'yyyy-MM' month of a date."""
    return F.date_format(day, "yyyy-MM")
