"""Data-quality audits.  Each returns a small report DataFrame; load jobs raise when a report
shows a violation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import date_text_shape, month_text, parse_date_text, was_padded
from salesmart.operators.cleaning import shared_emails, tidy_customers


def _missing(field: T.StructField):
    value = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and missing values (NULL, or NaN in a floating column) of every column of every table.

    One aggregation per table; the per-column counts are unpivoted into rows.
    """
    reports = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)],
        )
        pairs = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, f in enumerate(fields)
        ])
        reports.append(counts.select(
            F.lit(name).alias("table_name"), "rows", F.inline(pairs)
        ).select("table_name", "column_name", "rows", "missing"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def _repeated_keys(df: DataFrame, table: str, key: str, distinct_by: str | None) -> DataFrame:
    """Keys held by more than one distinct row.

    ``distinct_by`` names a column that, with the key, identifies a row (rows equal in both are
    copies), so distinct rows per key are counted without de-duplicating whole rows; without it
    whole rows are de-duplicated first.
    """
    if distinct_by is not None:
        counted = df.groupBy(key).agg(F.count_distinct(distinct_by).alias("records"))
    else:
        counted = df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    return counted.where(F.col("records") > 1).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"),
        "records",
    )


def key_audit(transactions: DataFrame, customer_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Keys identifying more than one distinct record in the raw feeds, and shared e-mail
    addresses among customers with a name and a readable join date."""
    emails = shared_emails(tidy_customers(customer_feed)).select(
        F.lit("customer_feed").alias("table_name"),
        F.lit("email").alias("key_column"),
        F.col("email").alias("key_value"),
        F.col("holders").alias("records"),
    )
    return (
        _repeated_keys(transactions, "transaction_feed", "sale_id", "ingested_at")
        .unionByName(_repeated_keys(customer_feed, "customer_feed", "customer_id", "updated_at"))
        .unionByName(_repeated_keys(product_feed, "product_feed", "product_id", None))
        .unionByName(emails)
    )


def orphan_audit(current: DataFrame, customer_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Current sales naming a customer or product that no master row knows."""
    known_customers = customer_feed.select("customer_id").distinct().withColumn("has_customer", F.lit(True))
    known_products = product_feed.select("product_id").distinct().withColumn("has_product", F.lit(True))
    joined = (
        current.select("sale_id", "customer_id", "product_id")
        .join(known_customers, "customer_id", "left")
        .join(known_products, "product_id", "left")
    )
    no_customer = F.col("has_customer").isNull()
    no_product = F.col("has_product").isNull()
    return joined.where(no_customer | no_product).select(
        "sale_id", "customer_id", "product_id",
        F.when(no_customer & no_product, F.lit("both"))
        .when(no_customer, F.lit("customer"))
        .otherwise(F.lit("product")).alias("missing"),
    )


def row_count_audit(tables: dict[str, DataFrame], minimums: dict[str, int] | None = None) -> DataFrame:
    """Rows per table against a minimum (1 unless given)."""
    minimums = minimums or {}
    reports = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(int(minimums.get(name, 1))).cast("bigint").alias("minimum")
        )
        for name, df in tables.items()
    ]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out.withColumn("ok", F.col("rows") >= F.col("minimum"))


def segment_coverage(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Buyers, distinct personas among them, and buyers without a persona."""
    buyers = customers.join(facts.select("customer_id").distinct(), "customer_id", "left_semi")
    segment = F.col("segment")
    return buyers.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_distinct(segment).alias("personas"),
        F.count_if(segment.isNull() | (segment == "")).alias("unlabelled"),
    )


def late_arrival_audit(transactions: DataFrame) -> DataFrame:
    """Per arrival month: readable sale records, those arriving more than 7 days after the sale,
    and the largest delay in days.  Copies (equal sale_id and ingested_at) count once."""
    records = transactions.select(
        "sale_id", "ingested_at", parse_date_text(F.col("sale_date")).alias("sale_day")
    ).where(F.col("sale_day").isNotNull()).distinct()
    delay = F.datediff(F.to_date("ingested_at"), F.col("sale_day"))
    return (
        records.select(month_text(F.col("ingested_at")).alias("arrival_month"), delay.alias("delay"))
        .groupBy("arrival_month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("delay") > 7).alias("late_records"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
        .orderBy("arrival_month")
    )


def date_format_audit(transactions: DataFrame) -> DataFrame:
    """Shapes of the raw sale-date text: records and unreadable records per (shape, padded)."""
    records = transactions.select("sale_id", "ingested_at", "sale_date").distinct()
    text = F.col("sale_date")
    return (
        records.groupBy(date_text_shape(text).alias("shape"), was_padded(text).alias("padded"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(parse_date_text(text).isNull()).alias("unparseable"),
        )
        .orderBy("shape", "padded")
    )
