import csv
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans import queries as Q
from salesmart.plans.export import dashboard_datasets, export_csv_extracts
from salesmart.plans.load import LOAD_TABLES, LoadInterrupted, load_star_schema
from salesmart.plans.segment import SegmentationError, write_back
from salesmart.sources.models import ModelBundle, load_model, save_model
from salesmart.sources.store import RepeatedKeys, StarStore, StoreError, check_complete


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def loaded(spark, small, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("store"))
    return load_star_schema(spark, small, location).store


def test_missing_store_is_a_clear_error(spark, scratch):
    with pytest.raises(StoreError, match="does not exist"):
        StarStore(spark, os.path.join(scratch, "nowhere")).read("fact_sales")


@pytest.mark.parametrize("stop_after", LOAD_TABLES)
def test_restart_after_any_write_ends_like_a_clean_load(spark, small, loaded, scratch, stop_after):
    with pytest.raises(LoadInterrupted):
        load_star_schema(spark, small, scratch, stop_after=stop_after)
    store = load_star_schema(spark, small, scratch).store
    for table in ("dim_customers", "dim_products", "fact_sales"):
        assert _rows(store.read(table)) == _rows(loaded.read(table))


def test_rerun_leaves_tables_unchanged(spark, small, loaded):
    before = _rows(loaded.read("fact_sales"))
    load_star_schema(spark, small, loaded.location)
    assert _rows(loaded.read("fact_sales")) == before


def test_append_rejects_repeats_and_keeps_table(spark, loaded, scratch):
    store = StarStore(spark, scratch)
    store.create_star_schema()
    facts = loaded.read("fact_sales")
    store.append("fact_sales", facts)
    with pytest.raises(StoreError, match="would repeat"):
        store.append("fact_sales", facts.limit(3))
    assert store.read("fact_sales").count() == facts.count()
    incomplete = facts.limit(2).withColumn("units_sold", F.lit(None).cast("int"))
    with pytest.raises(StoreError, match="missing values"):
        store.append("fact_sales", incomplete)
    twice = facts.limit(1).union(facts.limit(1)).withColumn("sale_id", F.lit(-1).cast("long"))
    with pytest.raises(StoreError, match="would repeat"):
        store.append("fact_sales", twice)
    assert store.read("fact_sales").count() == facts.count()


def test_append_keeps_added_columns_and_ignores_unfinished_ones(spark, loaded, scratch):
    store = StarStore(spark, scratch)
    customers = loaded.read("dim_customers").orderBy("customer_id")
    first, second = customers.limit(5).checkpoint(), customers.offset(5).limit(4).checkpoint()
    store.overwrite("dim_customers", first.withColumn("pca_1", F.lit(1.5)))
    store.add_missing_columns("dim_customers", {"pca_2": T.DoubleType()})
    store.append("dim_customers", second)
    stored = store.read("dim_customers")
    assert stored.columns == [*first.columns, "pca_1", "pca_2"]
    assert stored.where("pca_1 = 1.5 and pca_2 is null").count() == 5 and stored.where("pca_1 is null").count() == 4
    # Rows of a write that was stopped stay where Spark gathers them.
    stored.write.parquet(f"{store.current_path('dim_customers')}/.spark-staging-1/batch=stopped")
    assert store.read("dim_customers").count() == 9


def test_checks_name_missing_values_and_empty_tables(spark):
    tables = {"full": spark.createDataFrame([(1,)], "a int"), "empty": spark.createDataFrame([], "a int")}
    check_complete(tables)
    with pytest.raises(StoreError, match="no rows for empty"):
        check_complete(tables, allow_empty=False)
    with pytest.raises(StoreError, match="gaps.a=1"):
        check_complete({"gaps": spark.createDataFrame([(None,), (2,)], "a int")})


def test_batch_written_again_replaces_itself(spark, scratch):
    store = StarStore(spark, scratch)
    assert store.last_batch("log") is None
    store.overwrite("log", spark.createDataFrame([], "sale_id long"))
    for batch, ids in (("0", [1, 2]), ("10", [3]), ("9", [4]), ("0", [1, 2])):
        store.write_batch("log", spark.createDataFrame([(i,) for i in ids], "sale_id long"), batch)
    assert _rows(store.read("log")) == [(1,), (2,), (3,), (4,)] and store.last_batch("log") == 10


def test_customers_without_a_segment_get_the_default(spark, loaded, scratch):
    store = StarStore(spark, scratch)
    store.append("dim_customers", loaded.read("dim_customers").limit(3).drop("segment"))
    assert [r.segment for r in store.read("dim_customers").collect()] == ["Unsegmented"] * 3


def test_rejected_append_keeps_every_repeated_key(spark, loaded, scratch):
    store = StarStore(spark, scratch)
    facts = loaded.read("fact_sales").orderBy("sale_id").limit(30).checkpoint()
    store.append("fact_sales", facts)
    with pytest.raises(RepeatedKeys, match="fact_sales_repeated_sale_id"):
        store.append("fact_sales", facts)
    assert _rows(store.read("fact_sales_repeated_sale_id")) == _rows(facts.select("sale_id"))


def test_add_columns_checks_each_column(spark, loaded, scratch):
    store = StarStore(spark, scratch)
    store.overwrite("dim_customers", loaded.read("dim_customers").withColumn("pca_1", F.lit(1.5)))
    columns = {"pca_1": T.DoubleType(), "pca_2": T.DoubleType()}
    first = store.add_missing_columns("dim_customers", columns)
    second = store.add_missing_columns("dim_customers", columns)
    assert first.columns[-2:] == ["pca_1", "pca_2"]
    assert _rows(first) == _rows(second)
    assert first.where(F.col("pca_1") != 1.5).count() == 0 and first.where(F.col("pca_2").isNotNull()).count() == 0


def test_write_back_updates_buyers_only(spark, loaded, scratch):
    store = StarStore(spark, scratch)
    dim = loaded.read("dim_customers")
    store.overwrite("dim_customers", dim)
    ids = [r[0] for r in dim.select("customer_id").orderBy("customer_id").limit(2).collect()]
    scored = spark.createDataFrame([(ids[0], "VIP Champions", 1.0, 2.0)], "customer_id long, segment string, pca_1 double, pca_2 double")
    first = {r["customer_id"]: r for r in write_back(store, scored).collect()}
    again = {r["customer_id"]: r for r in write_back(store, scored).collect()}
    assert first == again and len(first) == dim.count()
    assert first[ids[0]]["segment"] == "VIP Champions" and first[ids[0]]["pca_2"] == 2.0
    other = dim.where(F.col("customer_id") == ids[1]).first()
    assert first[ids[1]]["segment"] == other["segment"] and first[ids[1]]["pca_1"] is None


def test_model_bundle_round_trip(spark, scratch):
    bundle = ModelBundle(
        means={"recency": 1.0, "frequency": 2.0, "monetary": 3.0},
        deviations={"recency": 0.5, "frequency": 1.5, "monetary": 2.5},
        centres={0: (0.1, 0.2, 0.3), 1: (1.1, 1.2, 1.3)},
        axes=((0.6, 0.8, 0.0), (0.0, 0.0, 1.0)),
        explained=(0.7, 0.2),
        personas={0: "New Customers", 1: "VIP Champions"},
    )
    save_model(spark, bundle, os.path.join(scratch, "model"))
    assert load_model(spark, os.path.join(scratch, "model")) == bundle


def test_saved_model_scores_like_label_customers(spark, small):
    assert _rows(Q.score_with_saved_model(spark, small)) == _rows(Q.label_customers(spark, small))


def test_csv_extracts_quote_and_count(spark, scratch):
    # Made-up rows with a comma, a quote and a NULL to exercise CSV quoting.
    cust = spark.createDataFrame(
        [(1, 'Ann "Red" Lee', "a@x.test", "Unsegmented", None), (2, "Lee, Bo", "b@x.test", "VIP Champions", None)],
        "customer_id long, customer_name string, email string, segment string, joined_date date",
    )
    tables = {"dim_customers": cust, "dim_products": cust.limit(0), "fact_sales": cust.limit(1)}
    report = {r["table_name"]: r for r in export_csv_extracts(spark, tables, scratch).collect()}
    assert report["dim_customers"]["rows"] == 2 and report["dim_customers"]["columns"] == 5
    assert report["dim_products"]["rows"] == 0
    lines = []
    for part in sorted(glob.glob(os.path.join(scratch, "dim_customers", "part-*.csv"))):
        with open(part, newline="") as handle:
            lines += list(csv.reader(handle))
    data = [row for row in lines if row[0] != "customer_id"]
    assert sorted(data) == [["1", 'Ann "Red" Lee', "a@x.test", "Unsegmented", ""], ["2", "Lee, Bo", "b@x.test", "VIP Champions", ""]]


def test_segmentation_writes_back_and_reruns(spark, small, scratch):
    from salesmart.plans.segment import segment_customers

    store = load_star_schema(spark, small, scratch).store
    first = segment_customers(spark, store, restarts=3)
    second = segment_customers(spark, store, restarts=3)
    customers = store.read("dim_customers")
    buyers = customers.join(store.read("fact_sales").select("customer_id").distinct(), "customer_id", "left_semi")
    assert buyers.select("segment").distinct().count() == 4
    assert buyers.where(F.col("pca_1").isNull()).count() == 0
    assert first.buyers.count() == second.buyers.count() == buyers.count()
    nearest = first.buyers.groupBy("segment").agg(F.count_distinct("cluster_id").alias("n")).collect()
    assert all(r["n"] == 1 for r in nearest)
    model = load_model(spark, store.current_path("segmentation_model"))
    assert sorted(model.personas.values()) == sorted(["VIP Champions", "Loyal Customers", "New Customers", "At Risk / Hibernating"])


def test_segmentation_needs_enough_buyers(spark, loaded, scratch):
    from salesmart.plans.segment import segment_customers

    store = StarStore(spark, scratch)
    for table in ("dim_customers", "dim_products"):
        store.overwrite(table, loaded.read(table))
    store.overwrite("fact_sales", loaded.read("fact_sales").where(F.col("customer_id").isin(
        [r[0] for r in loaded.read("fact_sales").select("customer_id").distinct().limit(3).collect()])))
    before = _rows(store.read("dim_customers"))
    with pytest.raises(SegmentationError, match="cannot form 4 clusters"):
        segment_customers(spark, store, restarts=2)
    assert _rows(store.read("dim_customers")) == before


def test_segmentation_needs_a_store_with_facts(spark, loaded, scratch):
    from salesmart.plans.segment import segment_customers

    with pytest.raises(StoreError, match="run the load first"):
        segment_customers(spark, StarStore(spark, os.path.join(scratch, "missing")))
    store = StarStore(spark, scratch)
    for table in ("dim_customers", "dim_products"):
        store.overwrite(table, loaded.read(table))
    store.overwrite("fact_sales", loaded.read("fact_sales").limit(0))
    with pytest.raises(StoreError, match="fact_sales is empty"):
        segment_customers(spark, store)


def test_dashboard_adds_up_the_months_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    facts = spark.range(60).selectExpr(
        "id % 7 as customer_id", "id as product_id", "date_add(date'2025-01-01', int(id)) as sale_date", "1 as units_sold", "cast(id as decimal(18,4)) as total_price"
    )
    products = spark.range(60).selectExpr("id as product_id", "'Books' as category")
    customers = spark.range(7).selectExpr("id as customer_id", "'' as customer_name", "'' as segment", "0D as pca_1", "0D as pca_2")
    found = dashboard_datasets(customers, products, facts.mapInPandas(counted, facts.schema))
    assert found["monthly_trend"].count() == 3 and found["peak_and_latest_month"].count() == 2
    assert read.value == 60
