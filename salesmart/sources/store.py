"""The Parquet star-schema store.

A table is a folder of snapshots ``<location>/<table>/<n>``, each a Parquet table partitioned by
``batch``.  Overwrites and keyed updates write snapshot ``n + 1`` (a plan may read snapshot ``n``
while it writes), which counts once the job's ``_SUCCESS`` marker is there, so a stopped job never
exposes a half-written table and a rerun simply commits again.  A batch of further rows is one more
partition of the current snapshot, which Spark's dynamic partition overwrite puts in place as a
whole; the same batch written again replaces itself.  Columns are added through Parquet's schema
merging.  Paths go through the Hadoop file-system API, so the store works on any file system the
cluster mounts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schema as S
from salesmart.operators.quality import null_audit

SNAPSHOT_DIGITS = 6
# The partition that a snapshot starts with.
FIRST_BATCH = "batch=first"
# Packs tables tighter than Spark's default, snappy.
COMPRESSION = "zstd"
# Only these tables gain columns: merging schemas reads every file's footer, which the facts are spared.
DIMENSIONS = ("dim_customers", "dim_products")


class StoreError(RuntimeError):
    """The store is missing, or a write would break a table's constraints."""


class RepeatedKeys(StoreError):
    """A batch would repeat keys or unique values."""


class StarStore:
    """Tables of one star schema under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.location)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------------ layout

    def _table_dir(self, table: str) -> str:
        return f"{self.location}/{table}"

    def _snapshots(self, table: str) -> list[int]:
        path = self._Path(self._table_dir(table))
        if not self._fs.exists(path):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(path) if s.isDirectory())

    def current_path(self, table: str) -> str | None:
        """Folder of the table's current committed snapshot, or None."""
        for number in reversed(self._snapshots(table)):
            path = f"{self._table_dir(table)}/{number:0{SNAPSHOT_DIGITS}d}"
            if self._fs.exists(self._Path(f"{path}/{FIRST_BATCH}/_SUCCESS")):
                return path
        return None

    def _next_path(self, table: str) -> str:
        numbers = self._snapshots(table)
        following = (numbers[-1] + 1) if numbers else 1
        return f"{self._table_dir(table)}/{following:0{SNAPSHOT_DIGITS}d}"

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def store_exists(self) -> bool:
        return bool(self._fs.exists(self._Path(self.location)))

    # ------------------------------------------------------------------ reads

    def read(self, table: str, columns: list[str] | None = None) -> DataFrame:
        """Full or projected scan of a table; a clear error when it is missing."""
        path = self.current_path(table)
        if path is None:
            raise StoreError(f"table {table} does not exist in the store at {self.location}")
        df = self.spark.read.option("mergeSchema", table in DIMENSIONS).parquet(path).drop("batch")
        return df.select(*columns) if columns else df

    # ------------------------------------------------------------------ writes

    def create_star_schema(self) -> None:
        """Create the three star-schema tables, empty, unless they exist.  Idempotent."""
        for table, schema in S.STAR_TABLES.items():
            if not self.exists(table):
                self.overwrite(table, self.spark.createDataFrame([], schema))

    def overwrite(self, table: str, df: DataFrame) -> str:
        """Commit ``df`` as the table's new snapshot; returns its folder."""
        path = f"{self._next_path(table)}/{FIRST_BATCH}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return path

    def write_batch(self, table: str, rows: DataFrame, batch: str) -> None:
        """Add ``rows`` to a stored table as its partition ``batch``, replacing that partition if it exists."""
        parts = rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").partitionBy("batch")
        parts.option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).parquet(self.current_path(table))

    def last_batch(self, table: str) -> int | None:
        """The highest number among the batches with rows, or None."""
        if not self.exists(table):
            return None
        return self.spark.read.parquet(self.current_path(table)).agg(F.max(F.col("batch").try_cast("long"))).first()[0]

    def add_missing_columns(self, table: str, columns: dict[str, T.DataType]) -> DataFrame:
        """Add each nullable column that a dimension lacks (checked one by one).  A newly added
        column is NULL in every row; stored rows are not rewritten."""
        if table not in DIMENSIONS:
            raise StoreError(f"columns can be added to {DIMENSIONS} only, not to {table}")
        current = self.read(table)
        added = [T.StructField(c, t) for c, t in columns.items() if c not in current.columns]
        if added:
            # A file without rows is enough to carry the wider schema.
            wider = self.spark.createDataFrame([], T.StructType([*current.schema.fields, *added]))
            wider.write.mode("append").parquet(f"{self.current_path(table)}/{FIRST_BATCH}")
        return self.read(table)

    def append(self, table: str, batch: DataFrame) -> None:
        """Append ``batch`` only if it is complete and adds no duplicate key (or duplicate unique
        value); otherwise reject it whole and leave the table unchanged.

        A batch without ``segment`` gets the default, ``Unsegmented``.  Columns added to the table
        later are NULL in the new rows.  The keys that led to a rejection are stored as the table
        ``<table>_repeated_<key>``.
        """
        keys = S.TABLE_KEYS[table]
        schema = S.STAR_TABLES[table]
        left_out = {c: F.lit(v) for c, v in S.COLUMN_DEFAULTS.items() if c not in batch.columns}
        batch = batch.withColumns(left_out).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        check_complete({table: batch})
        if not self.exists(table):
            self.create_star_schema()
        stored = self.read(table)
        for columns in [keys] + [[c] for c in S.TABLE_UNIQUE.get(table, [])]:
            inside = batch.groupBy(*columns).count().where(F.col("count") > 1)
            clashes = inside.select(*columns).unionByName(
                batch.select(*columns).join(stored.select(*columns), columns, "left_semi")
            ).distinct()
            examples = clashes.limit(10).collect()
            if examples:
                rejected = f"{table}_repeated_{'_'.join(columns)}"
                self.overwrite(rejected, clashes)
                shown = ", ".join(str(tuple(r)) for r in examples)
                raise RepeatedKeys(f"batch rejected: {table} would repeat {columns}, such as {shown}; all are in {rejected}")
        self.write_batch(table, batch, uuid.uuid4().hex)


def check_complete(tables: dict[str, DataFrame], allow_empty: bool = True) -> None:
    """Fail when a stored column of any table would hold NULL (or NaN), or, unless allowed, when a
    table has no rows.  Each table is read once."""
    report = null_audit(tables).collect()  # a row per column
    missing = [f"{r['table_name']}.{r['column_name']}={r['missing']}" for r in report if r["missing"]]
    if missing:
        raise StoreError(f"missing values would be stored: {', '.join(missing)}")
    empty = sorted({r["table_name"] for r in report if not r["rows"]})
    if empty and not allow_empty:
        raise StoreError(f"load too small: no rows for {', '.join(empty)}")


def check_unique(tables: dict[str, DataFrame]) -> None:
    """Fail when a key (or unique column) would repeat inside a table."""
    for table, df in tables.items():
        for columns in [S.TABLE_KEYS[table]] + [[c] for c in S.TABLE_UNIQUE.get(table, [])]:
            repeated = df.groupBy(*columns).count().where(F.col("count") > 1).limit(10).collect()
            if repeated:
                raise StoreError(f"{table} would repeat {columns}: {[tuple(r)[:-1] for r in repeated]}")
