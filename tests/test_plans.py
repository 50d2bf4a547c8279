"""Plan-shape guards: the physical plans of the reports must scale out.

No Cartesian product or nested-loop join (every join is an equi-join), no window over a single
partition, and the raw feeds are read with only the columns the query needs.
"""

import contextlib
import io

import pytest

from salesmart.operators.cleaning import build_star_schema
from salesmart.plans import queries as Q
from salesmart.plans.load import materialised, star_tables
from salesmart.sources.feeds import read_feeds
from tests.builders import golden

LAZY = [
    "dedupe_transactions", "parse_sale_dates", "conform_customers", "conform_products", "clamp_to_join_date",
    "price_transactions", "rfm_features", "rfm_features_as_of", "standardize_rfm", "category_revenue_share",
    "monthly_active_customers", "product_performance", "kpi_summary", "monthly_trend", "category_revenue",
    "cohort_activity", "top_products_per_category", "customer_lifetime_summary", "repriced_revenue_impact",
    "null_audit", "key_audit", "orphan_audit", "late_arrival_audit", "date_format_audit", "assign_clusters",
    "label_customers", "segment_spending", "top_customers", "segment_category_mix", "monthly_segment_revenue",
    "pareto_share", "approx_monthly_active_customers", "approx_pareto_share", "approx_product_buyers",
    "approx_spend_deciles", "impute_median_units", "approx_median_units",
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _windows(plan):
    """Argument lines of every Window operator in a formatted plan."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.rstrip().endswith(") Window"):
            found += [lines[j] for j in range(i + 1, min(i + 6, len(lines))) if lines[j].startswith("Arguments:")]
    return found


@pytest.mark.parametrize("name", LAZY)
def test_plan_scales_out(spark, small, name):
    plan = _plan(getattr(Q, name)(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for arguments in _windows(plan):
        assert "], [], [" not in arguments, f"{name} has a window over a single partition"


def test_report_scans_only_needed_columns(spark, small):
    plan = _plan(Q.monthly_trend(spark, small))
    customer_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "customer_name" in line]
    assert customer_scans and all("updated_at" in line for line in customer_scans)
    product_scans = [line for line in plan.splitlines() if "ReadSchema: struct<product_id:bigint,category" in line]
    assert product_scans


def test_latest_versions_combine_on_the_map_side(spark, small):
    plan = _plan(Q.dedupe_transactions(spark, small))
    assert "partial_max" in plan


def test_facts_are_built_without_the_feeds_own_totals(spark, small):
    assert "total_price" in _sales_scans(Q.price_transactions(spark, small))
    assert "total_price" not in _sales_scans(Q.rfm_features(spark, small))


def _sales_scans(df):
    """The columns that the plan reads from the transaction feed."""
    return " ".join(line for line in _plan(df).splitlines() if "ReadSchema" in line and "sale_id" in line)


def test_window_check_sees_partitioned_windows(spark, small):
    windows = _windows(_plan(Q.top_products_per_category(spark, small)))
    assert windows and all("], [], [" not in w for w in windows)


def test_staged_load_does_not_read_the_feeds_again(spark, small):
    feeds = read_feeds(spark, small)
    with materialised(build_star_schema(feeds.transactions, feeds.customers, feeds.products)) as staged:
        for table in star_tables(staged).values():
            assert table.inputFiles() and not [f for f in table.inputFiles() if small in f]


def test_staged_load_keeps_only_what_its_tables_need(spark):
    sales, customers, products = golden(spark)
    with materialised(build_star_schema(sales, customers, products)) as staged:
        assert not {"total_price", "ingested_at"} & set(staged.checked.columns)
        texts = {r["sale_id"]: r["sale_date"] for r in staged.checked.collect()}
        assert texts[1] is None and texts[10] == "31-12-2024"
        assert {r["sale_id"]: r["sale_date_text"] for r in staged.quarantine.collect()} == {8: "2025-01-04", 9: "2025-01-04", 10: "31-12-2024"}
