"""Session settings the jobs rely on, and the shared working folder for staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC clock, ANSI arithmetic, adaptive execution with skew splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int | str = 8, shuffle_partitions: int = 8, app: str = "salesmart") -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(JOB_CONF)
    conf.update({
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.driver.memory": "8g",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh private folder, which ``DataFrame.checkpoint``
    then uses as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="salesmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def saved(df: DataFrame) -> DataFrame:
    """``df`` cut off from its lineage by a copy in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run's staged tables."""
    path = os.path.join(checkpoint_root(spark), "salesmart", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
