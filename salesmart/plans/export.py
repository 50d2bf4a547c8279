"""Dashboard datasets and BI extracts.

The five dashboard datasets are written as Parquet and the three star-schema tables as CSV
folders (header line, every column, quotes doubled inside quoted values, NULL as an empty
field, dates as yyyy-MM-dd).  Row counts are read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import reports as R
from salesmart.session import saved
from salesmart.sources.store import StarStore, StoreError

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "nullValue": ""}
EXTRACTS = ["dim_customers", "dim_products", "fact_sales"]
DASHBOARD = ["kpi_summary", "segment_scatter", "monthly_trend", "category_revenue", "peak_and_latest_month"]


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV folder for ``df``; part files are written in parallel."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_back_csv(spark: SparkSession, path: str) -> tuple[int, int]:
    """(data rows, header fields) of a CSV folder written by :func:`write_csv`."""
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return back.count(), len(back.columns)


def export_csv_extracts(spark: SparkSession, tables: dict[str, DataFrame], directory: str) -> DataFrame:
    """Write each table as CSV under ``directory``; report rows and columns read back."""
    rows = []
    for name in EXTRACTS:
        path = f"{directory.rstrip('/')}/{name}"
        write_csv(tables[name], path)
        count, columns = read_back_csv(spark, path)
        rows.append((name, count, columns))
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns int")


def dashboard_datasets(customers: DataFrame, products: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's five datasets over a star schema.  Two of them share the months, which are added up once."""
    trend = saved(R.monthly_trend(facts))
    return {
        "kpi_summary": R.kpi_summary(facts, customers),
        "segment_scatter": R.segment_scatter(customers),
        "monthly_trend": trend,
        "category_revenue": R.category_revenue(facts, products),
        "peak_and_latest_month": R.peak_and_latest_month(trend),
    }


def export_dashboard(spark: SparkSession, store: StarStore, directory: str) -> DataFrame:
    """Write the dashboard datasets and the CSV extracts of the stored star schema.

    Returns one row per written dataset with the rows read back.  Fails if the store is missing.
    """
    if not store.store_exists() or not all(store.exists(t) for t in EXTRACTS):
        raise StoreError(f"no complete star schema at {store.location}")
    tables = {t: store.read(t) for t in EXTRACTS}
    customers = tables["dim_customers"]
    if "pca_1" not in customers.columns:
        customers = customers.withColumns({c: F.lit(None).cast("double") for c in ("pca_1", "pca_2")})
    rows = []
    for name, df in dashboard_datasets(customers, tables["dim_products"], tables["fact_sales"]).items():
        path = f"{directory.rstrip('/')}/dashboard/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    extracts = export_csv_extracts(spark, tables, f"{directory.rstrip('/')}/extracts")
    rows += [(r["table_name"], r["rows"]) for r in extracts.collect()]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def run_full_refresh(spark: SparkSession, source_dir: str, location: str, directory: str,
                     restarts: int = 10, seed: int = 42) -> DataFrame:
    """Load, segment and export in order, stopping at the first failure."""
    from salesmart.plans.load import load_star_schema
    from salesmart.plans.segment import segment_customers

    result = load_star_schema(spark, source_dir, location)
    segment_customers(spark, result.store, restarts=restarts, seed=seed)
    return export_dashboard(spark, result.store, directory)
