"""How reported months change after they close, through late records and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.cleaning import StarSchema, accepted_sales, check_sales, impute_median_units, nan_to_null


def sale_versions(transactions: DataFrame, star: StarSchema) -> DataFrame:
    """Every accepted version of every sale with ``ingested_at`` and ``replaced_at``, when the next one came.

    Priced and dated like the current facts of ``star``: same customers, prices and fill for missing units.
    The current version was never replaced.  Of a version delivered twice, the first copy is replaced at once.
    """
    following = F.lead("ingested_at").over(Window.partitionBy("sale_id").orderBy("ingested_at"))
    versions = transactions.withColumn("units_sold", nan_to_null(F.col("units_sold"))).withColumn("replaced_at", following)
    checked = check_sales(versions, star.customers, star.products)
    # The current sales are among the versions, so they need not be looked for in the feed again.
    median = impute_median_units(versions.where("replaced_at is null"))
    return accepted_sales(checked, median.select("fill_units").scalar(), keep=("ingested_at", "replaced_at"))


def revenue_restatement(versions: DataFrame) -> DataFrame:
    """Per month: revenue as reported at its close, as known now, and the part of it that came late.

    A month closes when the next one begins.  Its report holds every sale in the version that was the latest by
    then, if that version is dated in the month.  So one pass over the versions decides both figures: each
    version knows its own month and the time for which it was valid.
    """
    month = F.trunc("sale_date", "month").alias("month")
    close = F.add_months("month", 1).cast("timestamp_ntz")
    reported = (F.col("ingested_at") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))
    sum_of = lambda rows, value="total_price": F.sum(F.when(rows, F.col(value)))
    # A sale's versions may be dated in several months; each of those sees its own part.
    sales = versions.select("sale_id", month, "total_price", "ingested_at", "replaced_at").groupBy("sale_id", "month").agg(
        sum_of(reported).alias("reported"), sum_of(F.col("replaced_at").isNull()).alias("current")
    )
    money = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(28,4)")
    months = sales.where("reported is not null or current is not null").groupBy("month").agg(
        money(F.sum("reported")).alias("reported_revenue"), money(F.sum("current")).alias("current_revenue"),
        money(sum_of(F.col("reported").isNull(), "current")).alias("late_revenue"),
    )
    revision = (F.col("current_revenue") - F.col("reported_revenue")).cast("decimal(28,4)")
    percentage = 100 * F.col("revision").cast("double") / F.nullif(F.col("reported_revenue").cast("double"), F.lit(0.0))
    return months.withColumn("revision", revision).withColumn("revision_percentage", percentage).orderBy("month")
