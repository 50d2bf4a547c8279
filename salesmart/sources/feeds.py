"""Readers of the raw feeds with declared schemas (no inference, no full-file scans for types)."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart import schema as S


def feed_path(source_dir: str, name: str) -> str:
    """Location of one feed: ``<source_dir>/<name>.parquet``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw feed, read with its declared schema."""
    return spark.read.schema(S.FEEDS[name]).parquet(feed_path(source_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The raw inputs of a load: transactions, customer versions, the catalogue and, when present,
    the saved cluster centres."""

    transactions: DataFrame
    customers: DataFrame
    products: DataFrame
    centres: DataFrame | None = None


def read_feeds(spark: SparkSession, source_dir: str, with_centres: bool = False) -> Feeds:
    """All raw feeds of ``source_dir``."""
    return Feeds(
        transactions=read_feed(spark, source_dir, "transaction_feed"),
        customers=read_feed(spark, source_dir, "customer_feed"),
        products=read_feed(spark, source_dir, "product_feed"),
        centres=read_feed(spark, source_dir, "rfm_centres") if with_centres else None,
    )
