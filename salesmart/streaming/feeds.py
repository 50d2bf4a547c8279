"""Streaming sources over feed folders.

A feed arrives as Parquet files named ``<feed>*.parquet`` in a folder; the file source reads new
files in arrival order, a bounded number per micro-batch.  That number follows the number of
files waiting, so that a long backlog takes a few large batches rather than one per file.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart import schema as S


# Batches that a whole feed folder is split into, if it has as many files.
BACKLOG_BATCHES = 4


def backlog_share(spark: SparkSession, pattern: str) -> int:
    """Files per micro-batch with which all files at ``pattern`` take ``BACKLOG_BATCHES`` batches; at least one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sum(fs.getContentSummary(found.getPath()).getFileCount() for found in fs.globStatus(path) or [])
    return max(1, math.ceil(files / BACKLOG_BATCHES))


def feed_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame over the files ``<source_dir>/<name>*.parquet``.

    Without ``files_per_batch`` a batch takes a fixed share of the files there are now: work that each batch
    repeats, such as rewriting a table, then grows with the feed and not with its square.
    """
    pattern = f"{source_dir.rstrip('/')}/{name}*.parquet"
    return (
        spark.readStream.schema(S.FEEDS[name])
        .option("maxFilesPerTrigger", files_per_batch or backlog_share(spark, pattern))
        .option("basePath", source_dir)
        .parquet(pattern)
    )


def run_stream(
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
):
    """Run ``handle`` on every micro-batch with progress checkpointed at ``checkpoint``.

    With ``available_now`` the query processes what has arrived, in bounded batches, and stops;
    a later start with the same checkpoint continues after the last committed batch.
    """
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
