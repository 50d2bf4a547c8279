"""Recency, frequency and monetary (RFM) features of buyers, and their z-scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import FEATURES, PRICE


def sales_totals(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Sales added up per customer and ``by``: their number (``orders``), units, price and last day.

    Has the columns that customer reports and RFM scores read from the facts, so they give the same results from
    far fewer rows.
    """
    return sales.groupBy("customer_id", *by).agg(
        F.count("*").alias("orders"), F.sum("units_sold").alias("units_sold"),
        F.sum("total_price").cast(PRICE).alias("total_price"), F.max("sale_date").alias("sale_date"),
    )


def order_count(sales: DataFrame) -> Column:
    """Number of sales in a group of facts, or of facts added up by ``sales_totals``."""
    return F.sum("orders") if "orders" in sales.columns else F.count("*")


def buyer_sales(facts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Last sale day, number of sales and spend of every buyer, up to the day ``as_of`` if given."""
    sales = facts
    if as_of is not None:
        sales = facts.where(F.col("sale_date") <= F.lit(as_of).cast("date"))
    return sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        order_count(sales).alias("frequency"),
        F.sum("total_price").alias("monetary"),
    )


def rfm_features(facts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per buyer: ``recency``, ``frequency`` and ``monetary``.

    Recency counts days from the buyer's latest sale to the day after the reference day, so it
    is at least 1.  The reference day is ``as_of`` (only sales on or before it count) or, by
    default, the latest sale day of all facts, so the score comes from the data, not the clock.
    Frequency counts fact rows; monetary sums ``total_price`` exactly.
    """
    return rfm_of_buyers(buyer_sales(facts, as_of), as_of)


def rfm_of_buyers(per_buyer: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The features of :func:`rfm_features` from the rows of :func:`buyer_sales`.

    The latest sale day takes a pass of its own over ``per_buyer``, so store it first if it is costly.
    """
    if as_of is None:
        reference = per_buyer.agg(F.max("last_sale")).scalar()
    else:
        reference = F.lit(as_of).cast("date")
    return per_buyer.select(
        "customer_id",
        F.datediff(F.date_add(reference, 1), F.col("last_sale")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def feature_moments(rfm: DataFrame) -> DataFrame:
    """One row: mean and population standard deviation of each feature over buyers."""
    aggs = []
    for name in FEATURES:
        value = F.col(name).cast("double")
        aggs += [F.avg(value).alias(f"{name}_mean"), F.stddev_pop(value).alias(f"{name}_std")]
    return rfm.agg(*aggs)


def standardize(rfm: DataFrame, moments: dict[str, float] | None = None) -> DataFrame:
    """``rfm`` with the z-score of each feature: (value - mean) / population deviation; 0 for a constant feature.

    ``moments`` (``<feature>_mean`` and ``<feature>_std``) may come from a saved model;
    otherwise they are computed over ``rfm`` as one scalar subquery (projected once as a
    column), with no cross join.
    """
    if moments is None:
        stats = feature_moments(rfm)
        rfm = rfm.withColumn("_moments", stats.select(F.struct(*stats.columns)).scalar())
        moment = {c: F.col("_moments").getField(c) for c in stats.columns}
    else:
        moment = {c: F.lit(float(v)) for c, v in moments.items()}
    names, cols = rfm.drop("_moments").columns, []
    for name in FEATURES:
        mean, std = moment[f"{name}_mean"], moment[f"{name}_std"]
        z = F.when(std > 0, (F.col(name).cast("double") - mean) / std).otherwise(F.lit(0.0))
        cols.append(z.alias(f"{name}_z"))
    return rfm.select(*names, *cols)


Z_COLUMNS = [f"{name}_z" for name in FEATURES]
