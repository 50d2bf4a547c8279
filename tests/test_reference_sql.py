"""Every query with a plain-SQL statement must return exactly what DuckDB computes from it."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from salesmart.plans import queries as Q
from salesmart.plans.reference_sql import reference_sql

FEEDS = ["transaction_feed", "customer_feed", "product_feed", "rfm_centres"]

# Query name -> reference statement, where they differ.
STATEMENT = {
    "load_star_schema": "fact_sales",
    "resume_interrupted_load": "fact_sales",
    "append_with_key_check": "fact_sales",
    "incremental_load": "fact_sales",
    "stream_load_transactions": "fact_sales",
    "score_with_saved_model": "label_customers",
    "export_csv_extracts": "star_table_counts",
    "export_dashboard": "dashboard_row_counts",
    "add_pca_columns": "dim_customers_with_map",
    "upsert_customers": "dim_customers",
    "stream_customer_upserts": "dim_customers",
    "stream_monthly_revenue": "monthly_trend",
    "stream_rfm_state": "rfm_features",
    "stream_quarantine_counts": "quarantine_counts",
}

PLAIN = [
    "dedupe_transactions", "parse_sale_dates", "conform_customers", "conform_products", "impute_category_price",
    "impute_median_units", "clamp_to_join_date", "price_transactions", "quarantine_transactions", "rfm_features",
    "rfm_features_as_of", "standardize_rfm", "assign_clusters", "variance_explained", "cluster_profile",
    "persona_map", "label_customers", "segment_counts", "persona_profile", "category_revenue_share",
    "monthly_active_customers", "product_performance", "kpi_summary", "monthly_trend", "peak_and_latest_month",
    "category_revenue", "segment_spending", "top_customers", "join_cohorts", "segment_category_mix",
    "monthly_segment_revenue", "cohort_activity", "top_products_per_category", "customer_lifetime_summary",
    "repriced_revenue_impact", "null_audit", "key_audit", "orphan_audit", "late_arrival_audit",
    "date_format_audit", "row_count_audit", "segment_coverage", "segment_migration", "pareto_share",
    "revenue_restatement", "product_affinity", "time_to_second_purchase", "revenue_anomalies", "next_category_sequences",
]
ALL = PLAIN + sorted(STATEMENT)
ODD = PLAIN + ["load_star_schema", "stream_load_transactions", "export_csv_extracts"]


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _duck(folder, statement):
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    return con.execute(reference_sql(statement)).fetchall()


def _check(spark, folder, name):
    got = _rows(getattr(Q, name)(spark, folder).collect())
    want = _rows(_duck(folder, STATEMENT.get(name, name)))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sql(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def test_ordered_reports_keep_their_order(spark, small):
    df = Q.category_revenue_share(spark, small)
    revenue = [r["total_revenue"] for r in df.collect()]
    assert revenue == sorted(revenue, reverse=True)
    months = [r["month"] for r in Q.monthly_trend(spark, small).collect()]
    assert months == sorted(months)
