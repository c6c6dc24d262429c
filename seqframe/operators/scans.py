"""Running (prefix) aggregates per key that stay balanced when one key is huge.

A window partitioned by key sends every row of a key to one task. Here rows are instead
range-partitioned on (key, order), so a key with a very large share of the rows is cut
into several balanced chunks. Each chunk computes its running values with a window
over (chunk, key); what a key carries into a chunk from its earlier chunks comes from
a per-(chunk, key) totals table. Only the first key of a chunk can continue from an
earlier chunk, so the carry table has at most one row per chunk, which bounds what is
broadcast by the number of partitions.

Chunk numbers come from the partition a row lands in, so the chunked rows are written
once as a table under the session's shared checkpoint folder and read back; every later
step sees the same assignment, the lineage is cut, and a lost executor cannot change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.session import scratch_dir

CHUNK = "_chunk"


def chunked(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows range-partitioned on keys + order, tagged with their chunk, written and read back."""
    ranged = df.repartitionByRange(*keys, *order).withColumn(CHUNK, F.spark_partition_id())
    path = scratch_dir(df.sparkSession, "chunks")
    ranged.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def _scan(rows: DataFrame, keys: list[str], order: list[str], value: Column, out: str, fn, carry_fn, combine, inclusive: bool) -> DataFrame:
    end = Window.currentRow if inclusive else -1
    local = fn(value).over(Window.partitionBy(CHUNK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end))
    totals = rows.groupBy(CHUNK, *keys).agg(fn(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        totals.withColumn("_carry", carry_fn("_total").over(before))
        .filter(F.col("_carry").isNotNull())
        .select(CHUNK, *keys, "_carry")
    )
    joined = rows.withColumn("_local", local).join(F.broadcast(carry), [CHUNK, *keys], "left")
    return joined.withColumn(out, combine(F.col("_local"), F.col("_carry"))).drop("_local", "_carry")


def running_max(rows: DataFrame, keys: list[str], order: list[str], value: Column, out: str, *, inclusive: bool = False) -> DataFrame:
    """Add ``out``: max of ``value`` over the key's rows before (or up to) each row."""
    return _scan(rows, keys, order, value, out, F.max, F.max, lambda a, b: F.greatest(a, b), inclusive)


def running_count(rows: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``: 1-based position of each row among its key's rows in ``order``."""
    return _scan(
        rows, keys, order, F.lit(1), out, F.count, F.sum,
        lambda a, b: (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast("int"), True,
    )


def running_sum(rows: DataFrame, keys: list[str], order: list[str], value: Column, out: str, *, inclusive: bool = True) -> DataFrame:
    """Add ``out``: sum of ``value`` over the key's rows up to (or before) each row."""
    return _scan(
        rows, keys, order, value, out, F.sum, F.sum,
        lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), inclusive,
    )
