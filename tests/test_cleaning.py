import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import cleaning as K
from tests.builders import customers, golden, products, transactions, ts

D = decimal.Decimal


def _facts(spark):
    sales, cust, prod = golden(spark)
    return K.build_star_schema(sales, cust, prod)


def test_dedupe_keeps_latest_version_and_counts_versions(spark):
    sales, _, _ = golden(spark)
    rows = {r["sale_id"]: r for r in K.dedupe_transactions(sales).collect()}
    assert len(rows) == 10
    assert rows[3]["units_sold"] == 5.0 and rows[3]["versions"] == 2
    assert rows[7]["versions"] == 1
    assert rows[5]["units_sold"] is None


def test_dedupe_ignores_row_order_and_copies(spark):
    sales, _, _ = golden(spark)
    base = sorted(map(tuple, K.dedupe_transactions(sales).collect()))
    shuffled = sales.union(sales).orderBy(F.rand(7)).repartition(5)
    assert sorted(map(tuple, K.dedupe_transactions(shuffled).collect())) == base


def test_conform_customers_flags_problems(spark):
    # Made-up customers and addresses.
    cust = customers(spark, [
        (1, "  ann   lee ", None, None, "2024-01-01", ts("2024-01-01")),
        (1, "Ann Lee", " ANN@MAIL.TEST ", "VIP Champions", "2024-01-01", ts("2024-03-01")),
        (2, None, "x@mail.test", "Unsegmented", "2024-01-01", ts("2024-01-01")),
        (3, "Cal Roe", "ann@mail.test", "Unsegmented", "2024-02-30", ts("2024-01-01")),
        (4, "Dee Fox", "ann@mail.test", "Unsegmented", "2024-01-05", ts("2024-01-01")),
        (5, "Eve Ng", "dup@mail.test", "Unsegmented", "2024-01-05", ts("2024-01-01")),
        (6, "Fay Oz", "DUP@mail.test", "", "2024-01-05 10:00:00", ts("2024-01-01")),
        (7, "   ", None, None, "2024-01-05", ts("2024-01-01")),
    ])
    got = {r["customer_id"]: r for r in K.conform_customers(cust).collect()}
    assert got[1]["customer_name"] == "Ann Lee" and got[1]["email"] == "ann@mail.test"
    assert got[1]["segment"] == "VIP Champions" and got[1]["problem"] == "duplicate_email"
    assert got[2]["problem"] == "missing_name"
    assert got[3]["problem"] == "bad_join_date"
    assert got[4]["problem"] == "duplicate_email"
    assert got[5]["problem"] == got[6]["problem"] == "duplicate_email"
    assert got[6]["segment"] == "Unsegmented" and got[6]["joined_date"] == dt.date(2024, 1, 5)
    assert got[7]["problem"] == "missing_name"


def test_conform_products_fills_category_mean(spark):
    _, _, prod = golden(spark)
    got = {r["product_id"]: r for r in K.conform_products(prod).collect()}
    assert len(got) == 5
    assert got[2]["price"] == D("30.0000") and got[2]["price_imputed"]
    assert got[5]["product_name"] == "Books Diary" and not got[5]["price_imputed"]
    fills = {r["category"]: r for r in K.impute_category_price(K.distinct_products(prod)).collect()}
    assert fills["Home"]["known_products"] == 2 and fills["Home"]["filled_products"] == 1
    assert fills["Books"]["fill_price"] == D("12.5000")


def test_fill_price_rounds_half_up(spark):
    prod = products(spark, [(1, "a", "C", 0.01), (2, "b", "C", 0.02), (3, "c", "C", 0.02), (4, "d", "C", float("nan"))])
    got = {r["product_id"]: r["price"] for r in K.conform_products(prod).collect()}
    assert got[4] == D("0.0167")


def test_category_without_known_price_fails(spark):
    prod = products(spark, [(1, "a", "Home", 10.0), (2, "b", "Toys", None), (3, "c", "Toys", float("nan"))])
    with pytest.raises(Exception, match="no known price in category Toys"):
        K.conform_products(prod).collect()


def test_median_of_even_count_is_mean_of_middle_values(spark):
    sales = transactions(spark, [
        (i, 1, 1, u, None, "2025-01-01", ts("2025-01-01")) for i, u in enumerate([1.0, 2.0, 3.0, 4.0, None, float("nan")])
    ])
    row = K.impute_median_units(K.dedupe_transactions(sales, with_versions=False)).first()
    assert (row["median_units"], row["fill_units"], row["rows_filled"]) == (2.5, 2, 2)


def test_golden_facts(spark):
    star = _facts(spark)
    facts = {r["sale_id"]: r for r in star.facts.collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5, 6, 7]
    # Current known units are 4, 3, 5, 2, 1, 1 and three rejected 1s: the median (taken before
    # rejection) is 1, so sale 5 with NaN units gets 1 unit at the filled Lamp price of 30.
    assert star.median.first()["median_units"] == 1.0
    assert [facts[i]["total_price"] for i in range(1, 8)] == [
        D("160.0000"), D("90.0000"), D("200.0000"), D("40.0000"), D("30.0000"), D("10.0000"), D("20.0000")
    ]
    assert facts[5]["units_sold"] == 1
    assert facts[4]["sale_date"] == dt.date(2025, 1, 20)
    assert facts[7]["sale_date"] == dt.date(2025, 1, 3)
    reasons = {r["sale_id"]: r["reason"] for r in star.quarantine.collect()}
    assert reasons == {8: "unknown_product", 9: "unknown_customer", 10: "bad_date"}


def test_quarantine_reason_order(spark):
    sales = transactions(spark, [
        (1, 77, 99, 1.0, None, "bad", ts("2025-01-01")),
        (2, 77, 99, 1.0, None, "2025-01-01", ts("2025-01-01")),
        (3, 1, 99, 1.0, None, "2025-01-01", ts("2025-01-01")),
    ])
    cust = customers(spark, [(1, "Ann Lee", None, None, "2024-01-01", ts("2024-01-01"))])
    prod = products(spark, [(1, "a", "C", 1.0)])
    star = K.build_star_schema(sales, cust, prod)
    assert {r["sale_id"]: r["reason"] for r in star.quarantine.collect()} == {
        1: "bad_date", 2: "unknown_customer", 3: "unknown_product"
    }
    assert star.facts.count() == 0


def test_accepted_and_rejected_partition_current_sales(spark, odd):
    from salesmart.sources.feeds import read_feeds

    feeds = read_feeds(spark, odd)
    star = K.build_star_schema(feeds.transactions, feeds.customers, feeds.products)
    current = {r[0] for r in star.current.select("sale_id").collect()}
    accepted = [r[0] for r in star.facts.select("sale_id").collect()]
    rejected = [r[0] for r in star.quarantine.select("sale_id").collect()]
    assert len(accepted) == len(set(accepted)) and len(rejected) == len(set(rejected))
    assert set(accepted).isdisjoint(rejected) and set(accepted) | set(rejected) == current
    clamped = star.sales.where(F.col("sale_date") < F.col("joined_date")).count()
    assert clamped == 0


def test_general_imputers(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0, 2.0), (2, "a", 2.0, None), (3, "a", None, 3.0), (4, "b", float("nan"), 7.9), (5, "b", 4.0, float("nan"))],
        "id long, g string, v double, u double",
    )
    by_group = {r["id"]: r["v"] for r in K.impute_group_mean(df, "v", "g").collect()}
    assert by_group[3] == D("1.5000") and by_group[4] == D("4.0000") and by_group[1] == D("1.0000")
    median = {r["id"]: r["u"] for r in K.impute_median(df, "u").collect()}
    assert median == {1: 2, 2: 3, 3: 3, 4: 7, 5: 3}


def test_normalize_dates(spark):
    df = spark.createDataFrame([("2024/01/02 10:00:00", " 2024-01-03 "), ("bad", None)], "a string, b string")
    rows = K.normalize_dates(df, ["a", "b"]).collect()
    assert (rows[0]["a"], rows[0]["b"]) == (dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert (rows[1]["a"], rows[1]["b"]) == (None, None)


def test_plain_date_texts_travel_as_dates_and_come_back_whole(spark):
    texts = ["2025-01-04", " 2025-01-04", "2025/01/04", "2025-01-04 10:00:00", "2025-02-30", "", None]
    sales = transactions(spark, [(i, 1, 1, 1.0, None, text, ts("2025-01-04")) for i, text in enumerate(texts)])
    _, cust, prod = golden(spark)
    star = K.build_star_schema(sales, cust, prod)
    assert [r["sale_date"] for r in star.current.orderBy("sale_id").collect()] == [None, *texts[1:]]
    assert [r["sale_date"] for r in star.checked.orderBy("sale_id").collect()] == texts
