from pyspark.sql import functions as F

from salesmart.operators import approx as A
from salesmart.operators import reports as R
from salesmart.operators.cleaning import dedupe_transactions
from salesmart.operators.features import rfm_features
from salesmart.plans import queries as Q
from salesmart.sources.feeds import read_feed


def test_approximations_stay_within_bounds(spark, medium):
    star = Q._star(spark, medium)
    facts = Q._stored_facts(star)
    exact = {r["sales_month"]: r["active_customers"] for r in R.monthly_active_customers(facts).collect()}
    approx = {r["sales_month"]: r["active_customers_approx"] for r in A.approx_monthly_active_customers(facts).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    buyers = {r["product_id"]: r["n"] for r in facts.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r["product_id"]: r["buyers_approx"] for r in A.approx_product_buyers(facts).collect()}
    assert set(est) == set(buyers) and all(abs(est[p] - buyers[p]) <= 0.05 * buyers[p] for p in buyers)

    spend = sorted(float(r[0]) for r in rfm_features(facts).select("monetary").collect())
    n = len(spend)
    bounds = [(r["decile"], float(r["boundary"])) for r in A.approx_spend_deciles(rfm_features(facts)).orderBy("decile").collect()]
    assert [d for d, _ in bounds] == list(range(1, 10))
    assert [b for _, b in bounds] == sorted(b for _, b in bounds)
    for decile, value in bounds:
        assert value in spend
        ranks = [i + 1 for i, v in enumerate(spend) if v == value]
        assert min(abs(r - decile * n / 10) for r in ranks) <= 0.01 * n + 1


def test_approx_median_and_pareto(spark, medium):
    current = dedupe_transactions(read_feed(spark, medium, "transaction_feed"), with_versions=False)
    units = sorted(r[0] for r in current.where(F.col("units_sold").isNotNull()).select("units_sold").collect())
    value = A.approx_median_units(current).first()[0]
    ranks = [i + 1 for i, v in enumerate(units) if v == value]
    assert ranks and min(abs(r - len(units) / 2) for r in ranks) <= 0.01 * len(units)

    approx = Q.approx_pareto_share(spark, medium).first()[0]
    exact = Q.pareto_share(spark, medium).where(F.col("tier") == "top").agg(
        F.sum("revenue").alias("r")).first()["r"]
    total = Q.kpi_summary(spark, medium).first()["total_revenue"]
    assert abs(approx - 100 * float(exact) / float(total)) <= 0.5
