"""Tables that are replaced by writing a new snapshot, never by deleting the old one.

A table folder holds ``snapshot=<n>-<id>/`` data folders and a ``_snapshots`` log with
one row per committed snapshot. Writing a snapshot first writes its data, then appends
its row to the log; readers take the highest committed number. A rerun therefore
replaces what readers see without removing anything, and a write that stops midway is
never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _log(spark: SparkSession, table_dir: str):
    try:
        return spark.read.parquet(f"{table_dir}/_snapshots")
    except AnalysisException:
        return None


def latest_snapshot_path(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    log = _log(spark, table_dir)
    if log is None:
        return 0, None
    row = log.orderBy(log["snapshot"].desc()).select("snapshot", "path").first()
    return (0, None) if row is None else (int(row.snapshot), row.path)


def write_snapshot(df: DataFrame, table_dir: str, *, partition_by: str | None = None) -> str:
    """Write ``df`` as the table's next snapshot and commit it; returns its data folder."""
    spark = df.sparkSession
    number, _ = latest_snapshot_path(spark, table_dir)
    path = f"{table_dir}/snapshot={number + 1:06d}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    spark.createDataFrame([(number + 1, path)], "snapshot bigint, path string").write.mode("append").parquet(
        f"{table_dir}/_snapshots"
    )
    return path


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The table's committed snapshot, or None before the first one."""
    _, path = latest_snapshot_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
