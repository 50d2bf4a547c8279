"""Personas outlive later loads, and late deliveries and growth figures are right."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import reports
from salesmart.operators.clustering import Run, lloyd
from salesmart.plans import queries as Q
from salesmart.plans.incremental import _clock_time, upsert_customers
from salesmart.plans.load import load_star_schema
from salesmart.plans.segment import write_back
from salesmart.schema import CUSTOMER_FEED


def test_personas_survive_reload_and_empty_upsert(spark, small, scratch):
    store = load_star_schema(spark, small, scratch).store
    buyers = store.read("fact_sales").select("customer_id").distinct().checkpoint()
    write_back(store, buyers.select("customer_id", F.lit("VIP Champions").alias("segment"), F.lit(1.5).alias("pca_1"), F.lit(2.5).alias("pca_2")))
    before = sorted(map(tuple, store.read("dim_customers").collect()))
    assert sum(r[-1] == 2.5 for r in before) == buyers.count()
    load_star_schema(spark, small, scratch)
    assert sorted(map(tuple, store.read("dim_customers").collect())) == before
    upsert_customers(store, spark.read.parquet(f"{small}/customer_feed.parquet"))
    upsert_customers(store, spark.createDataFrame([], CUSTOMER_FEED))
    assert sorted(map(tuple, store.read("dim_customers").collect())) == before


def test_reloaded_store_keeps_the_first_delivery_segmented(spark, small):
    found = Q.reload_segmented_store(spark, small).cache()
    assert found.count() == found.select("customer_id").distinct().count()
    assert 0 < found.where("pca_1 is not null").count() < found.count()


def test_clock_times_ignore_zones(spark):
    moment = dt.datetime(2025, 1, 1, 5, 6, 7, 89)
    assert spark.range(1).select(_clock_time(moment)).first()[0] == moment


def test_unsettled_clusters_are_an_error(spark):
    points = spark.createDataFrame([(float(i), 0.0, 0.0) for i in range(50)], "recency_z double, frequency_z double, monetary_z double")
    centres = {0: (0.0, 0.0, 0.0), 1: (1.0, 0.0, 0.0)}
    from salesmart.operators.features import Z_COLUMNS

    points = points.toDF(*Z_COLUMNS)
    with pytest.raises(RuntimeError, match="still change"):
        lloyd(points, [Run(centres=dict(centres))], max_rounds=2)
    assert lloyd(points, [Run(centres=dict(centres))])[0].converged


def _facts(spark, rows):
    return spark.createDataFrame([(c, dt.date.fromisoformat(d), Decimal(p)) for c, d, p in rows], "customer_id long, sale_date date, total_price decimal(18,4)")


def test_growth_skips_gaps(spark):
    rows = [(1, "2024-01-03", 100), (2, "2024-01-09", 100), (1, "2024-02-01", 150), (1, "2024-04-01", 10)]
    found = [tuple(r)[1:] for r in reports.monthly_revenue_growth(_facts(spark, rows)).collect()]
    assert found == [(200, 2, None, None, None, None), (150, 1, -50, -1, -25.0, -50.0), (10, 1, None, None, None, None)]


def test_repeat_purchases_count_later_days_only(spark):
    rows = [(1, "2024-01-03", 1), (1, "2024-01-03", 1), (2, "2024-01-01", 1), (2, "2024-01-31", 1), (3, "2024-01-01", 1), (3, "2024-03-31", 1)]
    people = spark.createDataFrame([(i, dt.date(2023, 12, 5)) for i in range(1, 5)], "customer_id long, joined_date date")
    found = [tuple(r) for r in reports.repeat_purchase_rate(_facts(spark, rows), people).collect()]
    assert found == [("2023-12", 30, 4, 3, 1, 25.0), ("2023-12", 90, 4, 3, 2, 50.0), ("2023-12", 180, 4, 3, 2, 50.0)]
