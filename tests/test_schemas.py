"""Output columns and types of the main queries, as the library promises them."""

import pytest

from salesmart.plans import queries as Q

MONEY = "decimal(28,4)"
PRICE = "decimal(18,4)"

SCHEMAS = {
    "dedupe_transactions": "sale_id bigint, customer_id bigint, product_id bigint, units_sold double, total_price double, sale_date string, ingested_at timestamp_ntz, versions bigint",
    "parse_sale_dates": "sale_id bigint, ingested_at timestamp_ntz, sale_date date",
    "conform_customers": "customer_id bigint, customer_name string, email string, segment string, joined_date date, problem string",
    "conform_products": f"product_id bigint, product_name string, category string, price {PRICE}, price_imputed boolean",
    "impute_category_price": f"category string, known_products bigint, fill_price {PRICE}, filled_products bigint",
    "impute_median_units": "median_units double, fill_units int, rows_filled bigint",
    "price_transactions": f"sale_id bigint, product_id bigint, units_sold int, unit_price {PRICE}, total_price {PRICE}, stale_total double",
    "rfm_features": f"customer_id bigint, recency int, frequency bigint, monetary {MONEY}",
    "category_revenue_share": f"category string, total_revenue {MONEY}, revenue_share_percentage double",
    "category_revenue": f"category string, revenue {MONEY}, label string",
    "monthly_trend": f"month date, revenue {MONEY}, units bigint, label string",
    "monthly_active_customers": "sales_month string, active_customers bigint, monthly_revenue double, monthly_units_sold bigint",
    "product_performance": f"product_id bigint, product_name string, category string, unit_price {PRICE}, total_units_sold bigint, total_revenue double",
    "kpi_summary": f"total_revenue {MONEY}, total_orders bigint, total_units bigint, total_customers bigint, first_sale date, last_sale date, avg_order_value double, revenue_label string, customers_label string, orders_label string, aov_label string",
    "cohort_activity": f"join_month string, sales_month string, months_since_join int, active_customers bigint, revenue {MONEY}, cohort_size bigint",
    "top_products_per_category": f"category string, rank int, product_id bigint, product_name string, revenue {MONEY}, units bigint",
    "customer_lifetime_summary": f"customer_id bigint, first_sale date, last_sale date, orders bigint, units bigint, spent {MONEY}, distinct_products bigint, active_months bigint, days_to_first_sale int",
    "repriced_revenue_impact": f"category string, revenue {MONEY}, imputed_price_revenue {MONEY}, imputed_units_revenue {MONEY}, imputed_share_percentage double",
    "null_audit": "table_name string, column_name string, rows bigint, missing bigint",
    "key_audit": "table_name string, key_column string, key_value string, records bigint",
    "orphan_audit": "sale_id bigint, customer_id bigint, product_id bigint, missing string",
    "late_arrival_audit": "arrival_month string, records bigint, late_records bigint, max_delay_days int",
    "date_format_audit": "shape string, padded boolean, records bigint, unparseable bigint",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, small, name):
    got = ", ".join(f"{n} {t}" for n, t in getattr(Q, name)(spark, small).dtypes)
    assert got == SCHEMAS[name]
