"""Predicts which buyers will buy again soon, from a model that learned on what was known by then."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved

WITHIN_DAYS = 90
FEATURES = ["log_recency", "log_purchase_days", "log_rate", "log_recent_days", "log_spend"]


def buying_habits(facts: DataFrame, as_of: dt.date, within_days: int = WITHIN_DAYS) -> DataFrame:
    """What is known of every buyer at the end of ``as_of``: recency, days with purchases (all and lately), their rate, and spend."""
    day = F.lit(as_of).cast("date")
    age = F.datediff(day, "sale_date")
    known = facts.where(F.col("sale_date") <= day).groupBy("customer_id").agg(
        F.min(age).alias("recency"), F.max(age).alias("since"), F.count_distinct("sale_date").alias("days"),
        F.count_distinct(F.when(age < within_days, F.col("sale_date"))).alias("recent_days"), F.sum("total_price").cast("double").alias("spend"),
    )
    return known.select(
        "customer_id", F.log1p("recency").alias("log_recency"), F.log1p("days").alias("log_purchase_days"),
        # A first day says little about the rate, so all start as if watched for some time already.
        F.log(F.col("days") / (F.col("since") + within_days)).alias("log_rate"), F.log1p("recent_days").alias("log_recent_days"), F.log1p("spend").alias("log_spend"),
    )


def train_return_model(facts: DataFrame, as_of: dt.date, path: str, within_days: int = WITHIN_DAYS) -> None:
    """Learn from who came back in the last ``within_days`` days up to ``as_of``, and save the model at ``path``.

    Features are those known before these days began, so later facts play no part.  Fails without any buyer then.
    """
    start = as_of - dt.timedelta(days=within_days)
    came_back = facts.where(F.col("sale_date").between(start + dt.timedelta(days=1), as_of)).select("customer_id").distinct().withColumn("label", F.lit(1.0))
    known = buying_habits(facts, start, within_days).join(came_back, "customer_id", "left").fillna(0.0, "label").transform(saved)
    if known.isEmpty():
        raise ValueError(f"nobody had bought by {start}, so there is nothing to learn from")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=100)]
    Pipeline(stages=steps).fit(known).write().save(path)


def predict_returning_buyers(facts: DataFrame, as_of: dt.date, path: str, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Chance that each buyer known on ``as_of`` buys within the next ``within_days`` days, by the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(buying_habits(facts, as_of, within_days))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"))
