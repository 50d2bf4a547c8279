"""Small hand-built feeds for tests.  All names, addresses and records are made up."""

import datetime as dt

from salesmart import schema as S


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def transactions(spark, rows):
    """rows: (sale_id, customer_id, product_id, units, total, sale_date, ingested_at)."""
    return spark.createDataFrame(rows, S.TRANSACTION_FEED)


def customers(spark, rows):
    """rows: (customer_id, name, email, segment, joined_date, updated_at)."""
    return spark.createDataFrame(rows, S.CUSTOMER_FEED)


def products(spark, rows):
    """rows: (product_id, item_name, category, price)."""
    return spark.createDataFrame(rows, S.PRODUCT_FEED)


def golden(spark):
    """A hand-sized star: five customers, five products, seven sales, with odd rows added:
    a re-delivered sale, a corrected sale, a sale of an unknown product, an unknown buyer,
    an unreadable date and a NaN unit count."""
    cust = customers(spark, [
        (1, "Ada Stone", None, "Unsegmented", "2025-01-05", ts("2025-01-05")),
        (2, "Ben Vale", None, None, "2025-01-20", ts("2025-01-20")),
        (3, "Cy Moor", None, "", "2025-02-10 08:00:00", ts("2025-02-10")),
        (4, "Di Park", None, "Unsegmented", "2025/01/02", ts("2025-01-02")),
        (5, "Eli Roth", None, "Unsegmented", "2025-02-15", ts("2025-02-15")),
        (5, "Eli Roth", None, "Unsegmented", "2025-02-15", ts("2025-02-15")),
    ])
    prod = products(spark, [
        (1, "Kettle", "Home", 40.0), (2, "Lamp", "Home", None), (3, "Mug", "Home", 20.0),
        (4, "Atlas", "Books", 10.0), (5, "Diary ", "Books", 15.0), (5, "Diary ", "Books", 15.0),
    ])
    sales = transactions(spark, [
        (1, 1, 1, 4.0, None, "2025-01-10", ts("2025-01-10")),
        (2, 1, 2, 3.0, 999.0, "2025-02-20", ts("2025-02-20")),
        (3, 1, 1, 2.0, None, "2025-03-31", ts("2025-03-31")),
        (3, 1, 1, 5.0, None, "2025-03-31", ts("2025-04-02")),
        (4, 2, 3, 2.0, None, " 2025-01-15", ts("2025-01-15")),
        (5, 2, 2, float("nan"), None, "2025-03-20T09:00:00", ts("2025-03-20")),
        (6, 3, 4, 1.0, None, "2025/03/25", ts("2025-03-25")),
        (7, 4, 3, 1.0, None, "2025-01-03", ts("2025-01-03")),
        (7, 4, 3, 1.0, None, "2025-01-03", ts("2025-01-03")),
        (8, 4, 99, 1.0, None, "2025-01-04", ts("2025-01-04")),
        (9, 77, 1, 1.0, None, "2025-01-04", ts("2025-01-04")),
        (10, 1, 1, 1.0, None, "31-12-2024", ts("2025-01-04")),
    ])
    return sales, cust, prod
