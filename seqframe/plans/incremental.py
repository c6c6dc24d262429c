"""Incremental landing ingest: repeated runs, each taking only files not yet in the ledger.

State lives under ``state_dir``::

    runs/run-<n>-<uuid>/...   one ingest (see ``seqframe.plans.ingest``) per run
    _commits/                 one row per committed run: run_no, run_dir

A run writes all of its tables and its ledger into a fresh folder, and only then appends
its row to ``_commits``. Readers see committed runs only, so a run that stops midway is
simply invisible: the next run takes the same files again into a new folder. Nothing is
ever overwritten or deleted, and no file is counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seqframe.operators.joins import filter_by_keys
from seqframe.plans.ingest import ingest_files, table


def committed_runs(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """(run_no, run_dir) of the committed runs, in order (a handful of rows per job)."""
    try:
        commits = spark.read.parquet(f"{state_dir}/_commits")
    except AnalysisException:
        return []
    return sorted((int(r.run_no), r.run_dir) for r in commits.select("run_no", "run_dir").distinct().collect())


def _union(frames: list[DataFrame]) -> DataFrame | None:
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def committed_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """A table over all committed runs (``ledger``, ``reads``, ``sequences``, ``features`` ...)."""
    return _union([table(spark, run_dir, name) for _, run_dir in committed_runs(spark, state_dir)])


def ingest_run(spark: SparkSession, files: DataFrame, state_dir: str, *, commit: bool = True) -> DataFrame | None:
    """One incremental run over ``files``: ingest those not in the ledger, then commit.

    Returns this run's ledger, or None when every file is already in the ledger. With
    ``commit`` False the run is written but not committed, which is what a run stopped
    before its commit leaves behind.
    """
    runs = committed_runs(spark, state_dir)
    ledger = committed_table(spark, state_dir, "ledger")
    copies = committed_table(spark, state_dir, "copies")
    new_files = files if ledger is None else filter_by_keys(files, ledger, "file_id", "left_anti")
    if new_files.select("file_id").limit(1).count() == 0:
        return None
    run_no = (runs[-1][0] + 1) if runs else 1
    run_dir = f"{state_dir}/runs/run-{run_no:06d}-{uuid.uuid4().hex}"
    run_ledger = ingest_files(spark, new_files, run_dir, earlier_copies=copies)
    if commit:
        spark.createDataFrame([(run_no, run_dir)], "run_no bigint, run_dir string").write.mode("append").parquet(
            f"{state_dir}/_commits"
        )
    return run_ledger


def incremental_ingest(
    spark: SparkSession, files: DataFrame, state_dir: str, cutoffs: Iterable, *, time_column: str = "landed_at"
) -> DataFrame:
    """Run the ingest once per cutoff over the files landed up to it; return the ledger."""
    for cutoff in cutoffs:
        ingest_run(spark, files.filter(F.col(time_column) <= F.lit(cutoff)), state_dir)
    return committed_table(spark, state_dir, "ledger")
