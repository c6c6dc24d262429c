"""Validation stringency for conversion jobs.

Every conversion job computes a ``reason`` column: null for a row that converts, else
why it does not. The stringency then decides what happens:

* ``strict``  - the job fails on the first such row (a filter that raises, so Catalyst
  cannot prune the check away even under ``count()``),
* ``lenient`` - the row is dropped (or kept as tolerated) and can be audited with
  ``rejects`` / ``count_rejects``,
* ``silent``  - like lenient, without the audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT = "strict"
LENIENT = "lenient"
SILENT = "silent"
STRINGENCIES = (STRICT, LENIENT, SILENT)


def check_stringency(stringency: str) -> str:
    if stringency not in STRINGENCIES:
        raise ValueError(f"stringency must be one of {STRINGENCIES}, got {stringency!r}")
    return stringency


def strict_guard(reason: Column, job: str, context: Column | None = None) -> Column:
    """Filter predicate that raises on a row with a reason, and is true otherwise."""
    message = F.concat(F.lit(f"{job}: cannot convert row: "), reason)
    if context is not None:
        message = F.concat(message, F.lit(" ("), F.coalesce(context, F.lit("")), F.lit(")"))
    return F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))


def enforce(
    df: DataFrame, reason: Column, stringency: str, job: str, *, drop: bool = True, context: Column | None = None
) -> DataFrame:
    """Apply ``stringency`` to rows whose ``reason`` is set (see module doc).

    ``drop`` False keeps tolerated rows when not strict, as for non-contiguous features;
    ``context`` is added to the strict failure message.
    """
    check_stringency(stringency)
    if stringency == STRICT:
        return df.filter(strict_guard(reason, job, context))
    if drop:
        return df.filter(reason.isNull())
    return df


def rejects(df: DataFrame, reason: Column, job: str, columns: list[str] | None = None) -> DataFrame:
    """Rows a job would reject: ``job``, ``reason`` and the row (``columns``) as JSON text."""
    cols = columns if columns is not None else df.columns
    return df.filter(reason.isNotNull()).select(
        F.lit(job).alias("job"),
        reason.alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"),
    )


def count_rejects(rejected: DataFrame) -> DataFrame:
    """Counts of rejected rows per (job, reason)."""
    return rejected.groupBy("job", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
