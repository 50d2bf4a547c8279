"""Reporting operators over the star schema: revenue, personas, cohorts, leaderboards and KPIs.

Facts are aggregated before they meet a dimension (dimension keys are unique, so this is
exact), which keeps joins at one row per customer or product.  Money is summed as decimals and
rounded half up only at the end.  Every sort ends on the group key so ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.functions.dates import month_text
from salesmart.operators.features import order_count
from salesmart.session import checkpoint_root

# Type of summed money: a sum of decimal(18,4) prices, re-summed across levels.
MONEY_TOTAL = "decimal(28,4)"
from salesmart.functions.money import (
    count_label,
    dollars,
    millions_label,
    ratio_half_up,
    round_half_up,
)


def _total_revenue(facts: DataFrame):
    """All revenue of the facts as a scalar subquery.

    Project it once with ``withColumn`` and refer to that column: every reference to a scalar
    subquery expression is planned as its own execution of the subquery.
    """
    return facts.agg(F.sum("total_price")).scalar()


def category_revenue_share(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and its share of all revenue (every fact, matched or not)."""
    per_product = facts.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))
    per_category = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"))
    )
    with_total = per_category.withColumn("_all", _total_revenue(facts))
    return with_total.select(
        "category",
        "total_revenue",
        ratio_half_up(F.col("total_revenue"), F.col("_all"), 2, factor=100).alias("revenue_share_percentage"),
    ).orderBy(F.desc("total_revenue"), "category")


def _spend_per_customer(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(
        order_count(facts).alias("orders"),
        F.sum("units_sold").alias("units"),
        F.sum("total_price").alias("spent"),
    )


def segment_spending(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Customers, total spend, mean spend per sale and per customer, for every segment.

    Non-buyers count as customers; a segment without sales has NULL money columns.
    """
    per_customer = _spend_per_customer(facts)
    joined = customers.select("customer_id", "segment").join(per_customer, "customer_id", "left")
    per_segment = joined.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("spent").alias("spent"),
        F.sum("orders").alias("orders"),
    )
    return per_segment.select(
        "segment",
        "total_customers",
        round_half_up(F.col("spent")).alias("total_spending"),
        ratio_half_up(F.col("spent"), F.col("orders")).alias("avg_sale_value"),
        ratio_half_up(F.col("spent"), F.col("total_customers")).alias("average_spending_per_customer"),
    ).orderBy(F.desc_nulls_last("total_spending"), "segment")


def monthly_active_customers(facts: DataFrame) -> DataFrame:
    """Per sales month: distinct buyers, revenue (2 places) and units."""
    return (
        facts.groupBy(month_text(F.col("sale_date")).alias("sales_month"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.sum("total_price").alias("revenue"),
            F.sum("units_sold").cast("bigint").alias("monthly_units_sold"),
        )
        .select(
            "sales_month",
            "active_customers",
            round_half_up(F.col("revenue")).alias("monthly_revenue"),
            "monthly_units_sold",
        )
        .orderBy("sales_month")
    )


def top_customers(customers: DataFrame, facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buyers with the highest rounded spend (ties by customer id), with details."""
    per_customer = _spend_per_customer(facts).select(
        "customer_id",
        F.col("orders").alias("total_orders"),
        F.col("units").cast("bigint").alias("total_units_purchased"),
        round_half_up(F.col("spent")).alias("total_spent"),
    )
    leaders = per_customer.orderBy(F.desc("total_spent"), "customer_id").limit(n)
    details = customers.select("customer_id", "customer_name", "email", "segment")
    return leaders.join(details, "customer_id").select(
        "customer_id", "customer_name", "email", "segment",
        "total_orders", "total_units_purchased", "total_spent",
    ).orderBy(F.desc("total_spent"), "customer_id")


def join_cohorts(customers: DataFrame) -> DataFrame:
    """Customers per join month and current segment."""
    return (
        customers.groupBy(month_text(F.col("joined_date")).alias("join_month"), "segment")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .orderBy("join_month", F.desc("cohort_size"), "segment")
    )


def product_performance(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Units and revenue of every catalogue product; NULL totals for unsold products."""
    per_product = facts.groupBy("product_id").agg(
        F.sum("units_sold").cast("bigint").alias("total_units_sold"),
        F.sum("total_price").alias("revenue"),
    )
    return (
        products.select("product_id", "product_name", "category", F.col("price").alias("unit_price"))
        .join(per_product, "product_id", "left")
        .select(
            "product_id", "product_name", "category", "unit_price", "total_units_sold",
            round_half_up(F.col("revenue")).alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_units_sold"), "product_id")
    )


def kpi_summary(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """The dashboard's headline figures in one row, with display labels."""
    totals = facts.agg(
        F.sum("total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    customer_count = customers.agg(F.count(F.lit(1))).scalar()
    kpis = totals.withColumn("total_customers", customer_count).select(
        "total_revenue",
        "total_orders",
        "total_units",
        "total_customers",
        "first_sale",
        "last_sale",
        ratio_half_up(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
    )
    return kpis.select(
        "*",
        dollars(F.round(F.col("total_revenue"), 2)).alias("revenue_label"),
        count_label(F.col("total_customers")).alias("customers_label"),
        count_label(F.col("total_orders")).alias("orders_label"),
        dollars(F.col("avg_order_value").cast("decimal(38,2)")).alias("aov_label"),
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Revenue and units per month (first day of the month), with a 'Jun 2025' label."""
    return (
        facts.groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("total_price").alias("revenue"), F.sum("units_sold").cast("bigint").alias("units"))
        .select("month", "revenue", "units", F.date_format("month", "MMM yyyy").alias("label"))
        .orderBy("month")
    )


def monthly_revenue_growth(facts: DataFrame) -> DataFrame:
    """Revenue and active buyers per month, and their change from the calendar month just before.

    Changes are NULL after a month without sales, percentages also when the earlier value is 0.
    """
    months = facts.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.countDistinct("customer_id").alias("active_customers")
    )
    # Each month also speaks for the one after it, so the two meet without a join or an ordered pass.
    roles = F.explode(F.array(F.struct(F.lit(0).alias("before"), F.col("month")), F.struct(F.lit(1).alias("before"), F.add_months("month", 1).alias("month"))))
    both = months.select("revenue", "active_customers", roles.alias("role"))
    pick = lambda name, before: F.max(F.when(F.col("role.before") == before, F.col(name)))
    names = ("revenue", "active_customers")
    paired = both.groupBy("role.month").agg(*[pick(n, 0).alias(n) for n in names], *[pick(n, 1).alias(f"old_{n}") for n in names])
    change = {n: F.col(n) - F.col(f"old_{n}") for n in names}
    growth = {n: 100 * change[n].cast("double") / F.nullif(F.col(f"old_{n}").cast("double"), F.lit(0.0)) for n in names}
    return paired.where(F.col("revenue").isNotNull()).select(
        "month", "revenue", "active_customers",
        change["revenue"].cast("decimal(28,4)").alias("revenue_change"), change["active_customers"].alias("active_customers_change"),
        growth["revenue"].alias("revenue_growth_percentage"), growth["active_customers"].alias("active_customers_growth_percentage"),
    ).orderBy("month")


def repeat_purchase_rate(facts: DataFrame, customers: DataFrame, within: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Share of each join month's customers who buy again within so many days of their first purchase.

    Only a purchase on a later day counts, as sales of one day may be lines of one purchase.
    """
    days = facts.groupBy("customer_id").agg(F.sort_array(F.collect_set("sale_date")).alias("days"))  # at most one entry per day
    first_two = days.select("customer_id", F.get("days", F.lit(0)).alias("first"), F.get("days", F.lit(1)).alias("second"))
    people = customers.select("customer_id", F.date_format("joined_date", "yyyy-MM").alias("join_month")).join(first_two, "customer_id", "left")
    each = people.withColumn("within_days", F.explode(F.array(*map(F.lit, within))))
    again = F.datediff("second", "first") <= F.col("within_days")
    counted = each.groupBy("join_month", "within_days").agg(F.count("*").alias("cohort_size"), F.count("first").alias("buyers"), F.count_if(again).alias("repeat_buyers"))
    return counted.withColumn("repeat_rate_percentage", 100 * F.col("repeat_buyers") / F.col("cohort_size")).orderBy("join_month", "within_days")


def peak_and_latest_month(trend: DataFrame) -> DataFrame:
    """The highest-revenue month (earliest on a tie) and the latest month, labelled in millions.

    ``trend`` has one row per month, so the two picks are ``max_by`` aggregates taken as scalar
    subqueries rather than windows over every month.
    """
    roles = trend.agg(
        F.max_by("month", F.struct(F.col("revenue"), -F.unix_date("month"))).alias("peak"),
        F.max("month").alias("latest"),
    )
    marked = trend.withColumn("_roles", roles.select(F.struct("peak", "latest")).scalar()).select(
        "month", "label", "revenue",
        (F.col("month") == F.col("_roles.peak")).alias("is_peak"),
        (F.col("month") == F.col("_roles.latest")).alias("is_latest"),
    )
    return marked.where(F.col("is_peak") | F.col("is_latest")).select(
        "month",
        "label",
        "revenue",
        millions_label(F.col("revenue"), 2).alias("value_label"),
        "is_peak",
        "is_latest",
    ).orderBy("month")


def category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category with a '$12.3M' label, largest first."""
    per_product = facts.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
        .select("category", "revenue", millions_label(F.col("revenue"), 1).alias("label"))
        .orderBy(F.desc("revenue"), "category")
    )


def segment_scatter(customers: DataFrame) -> DataFrame:
    """Every customer with persona and map coordinates (NULL for non-buyers)."""
    return customers.select("customer_id", "customer_name", "segment", "pca_1", "pca_2")


def persona_profile(labelled: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and spend of each persona."""
    return (
        labelled.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("recency").cast("double")).alias("mean_recency"),
            F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
            F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        )
        .orderBy(F.desc("mean_monetary"), "segment")
    )


def segment_counts(labelled: DataFrame) -> DataFrame:
    """Buyers per persona, largest first."""
    return (
        labelled.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), "segment")
    )


def segment_category_mix(sales: DataFrame, labelled: DataFrame) -> DataFrame:
    """Revenue, units and distinct buyers per persona and category, and each category's share of
    its persona's revenue.  ``sales`` carry their category."""
    per_pair = (
        sales.select("customer_id", "category", "units_sold", "total_price")
        .join(labelled.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "category")
        .agg(
            F.sum("total_price").alias("revenue"),
            F.sum("units_sold").cast("bigint").alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    per_segment = per_pair.groupBy("segment").agg(F.sum("revenue").alias("segment_revenue"))
    return per_pair.join(per_segment, "segment").select(
        "segment", "category", "revenue", "units", "buyers",
        ratio_half_up(F.col("revenue"), F.col("segment_revenue"), 2, factor=100).alias("share_of_segment"),
    ).orderBy("segment", F.desc("revenue"), "category")


def monthly_segment_revenue(facts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Revenue and distinct buyers per sales month and persona."""
    return (
        facts.select("customer_id", "sale_date", "total_price")
        .join(labelled.select("customer_id", "segment"), "customer_id")
        .groupBy(month_text(F.col("sale_date")).alias("sales_month"), "segment")
        .agg(F.sum("total_price").alias("revenue"), F.count_distinct("customer_id").alias("active_customers"))
        .orderBy("sales_month", "segment")
    )


def cohort_activity(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort matrix: per join month and later sales month, active buyers and revenue, with the
    months between them and the cohort's size."""
    joined = customers.select("customer_id", month_text(F.col("joined_date")).alias("join_month"))
    cells = (
        facts.select("customer_id", "sale_date", "total_price")
        .join(joined, "customer_id")
        .groupBy("join_month", month_text(F.col("sale_date")).alias("sales_month"))
        .agg(F.count_distinct("customer_id").alias("active_customers"), F.sum("total_price").alias("revenue"))
    )
    sizes = joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between(_month_start(F.col("sales_month")), _month_start(F.col("join_month"))).cast("int")
    return cells.join(sizes, "join_month").select(
        "join_month", "sales_month", months.alias("months_since_join"),
        "active_customers", "revenue", "cohort_size",
    ).orderBy("join_month", "sales_month")


def _month_start(month):
    """First day of a 'yyyy-MM' month."""
    return F.to_date(F.concat(month, F.lit("-01")))


def top_products_per_category(facts: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products of each category (ties by product id).

    Ranking runs over per-product totals (one row per sold product), partitioned by category.
    """
    per_product = facts.groupBy("product_id").agg(
        F.sum("total_price").alias("revenue"), F.sum("units_sold").cast("bigint").alias("units")
    )
    ranked = per_product.join(products.select("product_id", "product_name", "category"), "product_id")
    order = Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_id", "product_name", "revenue", "units")
        .orderBy("category", "rank")
    )


def customer_lifetime_summary(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per buyer: first and last sale, orders, units, spend, distinct products, active
    months, and days from joining to the first sale."""
    per_buyer = facts.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total_price").alias("spent"),
        # Sets no longer than the catalogue and the calendar; distinct counts would copy every sale twice.
        F.size(F.collect_set("product_id")).cast("bigint").alias("distinct_products"),
        F.size(F.collect_set(month_text(F.col("sale_date")))).cast("bigint").alias("active_months"),
    )
    return per_buyer.join(customers.select("customer_id", "joined_date"), "customer_id", "left").select(
        "customer_id", "first_sale", "last_sale", "orders", "units", "spent",
        "distinct_products", "active_months",
        F.datediff("first_sale", "joined_date").cast("int").alias("days_to_first_sale"),
    )


def repriced_revenue_impact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: revenue, the part from products with an imputed price, the part from sales
    with imputed units, and the share touched by either imputation.

    ``sales`` are accepted sales carrying ``price_imputed`` and ``units_imputed``.
    """
    price_flag = F.col("price_imputed")
    units_flag = F.col("units_imputed")
    zero = F.lit(0).cast("decimal(18,4)")
    per_product = sales.groupBy("product_id").agg(
        F.sum("total_price").alias("revenue"),
        F.sum(F.when(price_flag, F.col("total_price")).otherwise(zero)).alias("price_part"),
        F.sum(F.when(units_flag, F.col("total_price")).otherwise(zero)).alias("units_part"),
        F.sum(F.when(price_flag | units_flag, F.col("total_price")).otherwise(zero)).alias("either_part"),
    )
    per_category = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("price_part").cast(MONEY_TOTAL).alias("imputed_price_revenue"),
            F.sum("units_part").cast(MONEY_TOTAL).alias("imputed_units_revenue"),
            F.sum("either_part").alias("either"),
        )
    )
    return per_category.select(
        "category", "revenue", "imputed_price_revenue", "imputed_units_revenue",
        ratio_half_up(F.col("either"), F.col("revenue"), 2, factor=100).alias("imputed_share_percentage"),
    ).orderBy(F.desc("revenue"), "category")


def customer_spend(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Every customer with its segment and total spend (0 for non-buyers)."""
    per_customer = facts.groupBy("customer_id").agg(F.sum("total_price").alias("spend"))
    return customers.select("customer_id", "segment").join(per_customer, "customer_id", "left").select(
        "customer_id", "segment", F.coalesce(F.col("spend"), F.lit(0).cast("decimal(28,4)")).alias("spend")
    )


def pareto_share(customers: DataFrame, facts: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Revenue share of the top ``fraction`` of customers by spend, split by persona.

    The top tier is the first floor(fraction x customers) customers by spend descending, ties by
    customer id ascending.  Membership is exact and found without ranking every customer.
    """
    from salesmart.operators.ranking import flag_top

    checkpoint_root(facts.sparkSession)
    spend = customer_spend(customers, facts).checkpoint()
    keep = int(fraction * spend.count())
    tiered = flag_top(spend, "spend", "customer_id", keep)
    per_tier = tiered.groupBy(
        F.when(F.col("is_top"), F.lit("top")).otherwise(F.lit("rest")).alias("tier"), "segment"
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").cast(MONEY_TOTAL).alias("revenue"))
    return per_tier.withColumn("_all", _total_revenue(facts)).select(
        "tier", "segment", "customers", "revenue",
        ratio_half_up(F.col("revenue"), F.col("_all"), 2, factor=100).alias("revenue_share_percentage"),
    ).orderBy(F.when(F.col("tier") == "top", 0).otherwise(1), F.desc("revenue"), "segment")
