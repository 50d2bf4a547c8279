import datetime as dt
import decimal
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.dates import date_text_shape, parse_date_text, was_padded
from salesmart.functions.money import millions_label, ratio_half_up
from salesmart.functions.text import email_from_name, nfc, tidy_email, tidy_name

DATE_CASES = [
    (" 2024-03-05", dt.date(2024, 3, 5)),
    ("2024-03-05T23:10:00", dt.date(2024, 3, 5)),
    ("2024-03-05 23:10:00", dt.date(2024, 3, 5)),
    ("2024/03/05", dt.date(2024, 3, 5)),
    ("2024/03/05 01:02:03", dt.date(2024, 3, 5)),
    ("2024-03-05\t ", dt.date(2024, 3, 5)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("31-12-2024", None),
    ("n/a", None),
    ("", None),
    ("yesterday", None),
    ("0000-00-00", None),
    ("0000-01-01", None),
    ("2024-03/05", None),
    ("2024-03-05 25:00:00", None),
    ("2024-03-05T10:00", None),
    ("2024-03-05  10:00:00", None),
    (None, None),
]


def test_parse_date_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    assert got == [d for _, d in DATE_CASES]


def test_time_of_day_never_changes_the_date(spark):
    texts = [f"2025-06-30{sep}{h:02d}:{m:02d}:{s:02d}" for sep in " T" for h, m, s in [(0, 0, 0), (12, 30, 15), (23, 59, 59)]]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0] for r in df.select(parse_date_text(F.col("t"))).collect()} == {dt.date(2025, 6, 30)}


def test_date_shapes(spark):
    cases = [
        (None, "null", False), ("2024-01-02", "date", False), (" 2024-01-02", "date", True),
        ("2024-01-02 10:11:12", "date_time", False), ("2024-01-02T10:11:12", "date_time", False),
        ("2024/01/02", "slash_date", False), ("2024/01/02 10:11:12", "slash_date", False),
        ("2024-02-30", "date", False), ("31-12-2024", "other", False), ("", "other", False), ("n/a ", "other", True),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = df.select(date_text_shape(F.col("t")), was_padded(F.col("t"))).collect()
    assert [(r[0], r[1]) for r in got] == [(s, p) for _, s, p in cases]


def test_names_and_emails(spark):
    # Made-up names: decomposed accents, padding, doubled inner spaces, mixed case.
    decomposed = unicodedata.normalize("NFD", "  Iñigo   Lefèvre ")
    rows = [(decomposed, None), ("Ada\tStone", " ADA.Stone@Example.COM "), (None, ""), ("Bo Li", "   ")]
    df = spark.createDataFrame(rows, "name string, email string")
    out = df.select(
        tidy_name(F.col("name")).alias("n"), tidy_email(F.col("email")).alias("e"), nfc(F.col("name")).alias("c")
    ).withColumn("derived", email_from_name(F.col("n"))).collect()
    assert out[0]["n"] == unicodedata.normalize("NFC", "Iñigo Lefèvre")
    assert out[0]["derived"] == unicodedata.normalize("NFC", "iñigo.lefèvre@example.com")
    assert out[0]["c"] == unicodedata.normalize("NFC", decomposed)
    assert out[1]["n"] == "Ada Stone" and out[1]["e"] == "ada.stone@example.com"
    assert out[2]["n"] is None and out[2]["e"] is None and out[2]["c"] is None
    assert out[3]["e"] is None and out[3]["derived"] == "bo.li@example.com"


def _half_up(n, d, scale, factor):
    q = decimal.Decimal(factor) * n / d
    return float(q.quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP))


money = st.decimals(min_value=0, max_value=10**9, places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(money, st.integers(min_value=1, max_value=10**6)), min_size=1, max_size=20))
def test_ratio_half_up_is_exact(spark, pairs):
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(18,4), d bigint")
        got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, factor=100)).collect()]
        assert got == [_half_up(n, decimal.Decimal(d), 2, 100) for n, d in pairs]


def test_ratio_half_up_ties_and_zero(spark):
    rows = [(decimal.Decimal("1.0050"), 1), (decimal.Decimal("0.0125"), 1), (decimal.Decimal("2.0000"), 3), (decimal.Decimal("5.0000"), 0)]
    df = spark.createDataFrame(rows, "n decimal(18,4), d bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, 0.01, 0.67, None]


def test_millions_label(spark):
    rows = [(decimal.Decimal("1495000.0000"),), (decimal.Decimal("1494999.9999"),), (decimal.Decimal("12345678.9000"),)]
    df = spark.createDataFrame(rows, "r decimal(28,4)")
    got = df.select(millions_label(F.col("r"), 2), millions_label(F.col("r"), 1)).collect()
    assert [tuple(r) for r in got] == [("$1.50M", "$1.5M"), ("$1.49M", "$1.5M"), ("$12.35M", "$12.3M")]
