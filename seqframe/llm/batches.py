"""Add columns computed from whole texts, one small Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqframe.functions.shipping import ship_with_tasks
from seqframe.session import scratch_dir

ship_with_tasks(__name__)

BATCH_BYTES = 4 << 20


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one holds about ``size`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back; the lineage ends there."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the columns of these names, in whatever case they are written."""
    clash = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in clash])


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_apart(df: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with the columns ``names`` and all others in a single one, and what brings these back.

    Columns added meanwhile can't clash with the others; they are gone afterwards.
    """
    others, packed = [c for c in df.columns if c not in names], spare_name(df, "_others")
    narrow = df.select(*names, *([F.struct(*others).alias(packed)] if others else []))
    return narrow, lambda after: after.select(*[F.col(c) if c in names else F.col(packed)[c].alias(c) for c in df.columns])


def with_text_columns(df: DataFrame, text: str, ddl: str, start: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``df`` with the columns named in ``ddl``, computed from the column ``text``.

    ``start`` is called once per task and returns the function that turns an array of texts
    into one array per new column. Input columns of the same names are replaced. No row is
    moved between tasks, and a task holds a few megabytes of text at a time.
    """
    added = StructType.fromDDL(ddl)
    kept = without(df, added.fieldNames())
    schema = StructType([*kept.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in small_batches(batches, text):
            new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.fieldNames())

    return kept.mapInArrow(run, schema)
