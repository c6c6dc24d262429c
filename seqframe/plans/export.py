"""Sinks: sharded FASTQ and FASTA text files, with counts of the rows left out.

Files are written with ``DataFrameWriter.text``: one file per partition (the shards),
optionally compressed. Drop counts are gathered with an ``Observation`` on the same
pass that writes, so the input is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seqframe.operators import reads as R
from seqframe.operators import sequences as S
from seqframe.plans.summaries import fasta_unwritable


def _observed(df: DataFrame, reasons: tuple[str, ...], name: str):
    obs = Observation(name)
    metrics = [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in reasons]
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics), obs


def write_fastq(reads: DataFrame, path: str, *, lossless: bool = False, compression: str | None = None) -> dict:
    """Write reads as Sanger FASTQ text under ``path``; returns dropped-read counts by reason."""
    staged = R.reads_with_export_reason(reads, lossless=lossless)
    observed, obs = _observed(staged, R.EXPORT_REASONS, "fastq_export")
    records = observed.filter(F.col("reason").isNull()).select(
        F.col("header").alias("description"), "sequence", F.col("quality_scores").alias("quality")
    )
    writer = records.select(R.fastq_text(records).alias("value")).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return {k: v for k, v in obs.get.items() if k != "rows"} | {"rows": obs.get.get("rows", 0)}


def write_fasta(sequences: DataFrame, path: str, *, compression: str | None = None) -> dict:
    """Validate sequences and write the valid ones as FASTA text; returns dropped counts.

    Rows whose name or description holds a line break are counted under 'line break in
    header' and not written.
    """
    staged = S.sequences_with_reason(sequences)
    bad_header = fasta_unwritable(F.col("name"), F.col("description"))
    staged = staged.withColumn("reason", F.coalesce(F.col("reason"), bad_header))
    reasons = S.VALIDATE_REASONS + ("no name", "line break in header")
    observed, obs = _observed(staged, reasons, "fasta_export")
    valid = S.validated_sequences(observed.filter(F.col("reason").isNull()).drop("reason"))
    text = S.fasta_text(F.col("name"), F.col("description"), F.col("sequence"))
    writer = valid.select(F.regexp_replace(text, r"\n$", "").alias("value"), "alphabet").write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy("alphabet").text(path)
    return {k: v for k, v in obs.get.items() if k != "rows"} | {"rows": obs.get.get("rows", 0)}


def write_fasta_text(fasta_rows: DataFrame, path: str) -> None:
    """Write rows holding ready FASTA text (column ``fasta``) as sharded files, in a folder for each alphabet."""
    rows = fasta_rows.select(F.regexp_replace("fasta", r"\n$", "").alias("value"), "alphabet")
    rows.write.mode("errorifexists").partitionBy("alphabet").text(path)
