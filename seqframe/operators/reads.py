"""Reads: staging, conversion to and from FASTQ records, and per-run read statistics.

The per-run statistics count files staged twice once. Each first reduces a read to what it
measures (a length, a digest, quality sums), then removes copies of these narrow rows, so
bases and headers stay out of the shuffle. The rows are spread by their near-unique
(source_file, record_no), and the per-run aggregations that follow are partial per task, so
a run holding a large share of all reads costs one partial row per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.operators.stringency import LENIENT, enforce

READ_COLUMNS = ("name", "description", "alphabet", "sequence", "length", "quality_scores")
RECORD = ("run_id", "source_file", "record_no")
EXPORT_REASONS = ("null header", "null sequence", "null quality", "length mismatch", "line break in header")


def _all_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def read_name(header: Column) -> Column:
    """Read name: the header up to its first space (a tab does not split)."""
    return F.substring_index(header, " ", 1)


def fastq_to_reads(records: DataFrame, *, keep: tuple[str, ...] = (), stringency: str = LENIENT) -> DataFrame:
    """Staged FASTQ records (description, sequence, quality) to reads.

    A record whose three fields are all null cannot convert ('null record').
    """
    reason = F.when(_all_null("description", "sequence", "quality"), F.lit("null record"))
    checked = enforce(records, reason, stringency, "fastq_to_reads")
    return checked.select(
        *keep,
        read_name(F.col("description")).alias("name"),
        F.col("description"),
        F.lit("DNA").alias("alphabet"),
        F.col("sequence"),
        F.length("sequence").cast("bigint").alias("length"),
        F.col("quality").alias("quality_scores"),
    )


def reads_with_copies(fastq_records: DataFrame) -> DataFrame:
    """Reads of all staged records, as often as they were staged; all-null rows dropped."""
    return fastq_to_reads(fastq_records, keep=RECORD)


def staged_reads(fastq_records: DataFrame) -> DataFrame:
    """Reads of the staged records, one per (source_file, record_no), all-null rows dropped."""
    return reads_with_copies(fastq_records).dropDuplicates(["source_file", "record_no"])


def _once(reads: DataFrame, *measures: Column) -> DataFrame:
    """The measures of each staged record, once: copies of a record agree in all of them."""
    return reads.select(*RECORD, *measures).distinct()


def write_staged_reads(fastq_records: DataFrame, table_dir: str) -> DataFrame:
    """Write the staged reads as a new snapshot of ``table_dir``, partitioned by run_id.

    A rerun commits a new snapshot that replaces the previous one for readers, so rows
    are never appended twice and nothing is deleted.
    """
    from seqframe.plans.snapshots import read_latest, write_snapshot

    # Few files per run: rows of a run go together, and a large run is split by size.
    staged = staged_reads(fastq_records).hint("rebalance", F.col("run_id"))
    write_snapshot(staged, table_dir, partition_by="run_id")
    return read_latest(staged.sparkSession, table_dir, staged.schema)


def fastq_header(name: Column, description: Column, *, lossless: bool = False) -> Column:
    """Export header: name, a space and description; whichever is set; null when neither.

    ``lossless`` writes the description alone when it already starts with the name.
    """
    joined = (
        F.when(name.isNotNull() & description.isNotNull(), F.concat(name, F.lit(" "), description))
        .when(name.isNotNull(), name)
        .otherwise(description)
    )
    if not lossless:
        return joined
    repeats = description.isNotNull() & name.isNotNull() & (
        (description == name) | description.startswith(F.concat(name, F.lit(" ")))
    )
    return F.when(repeats, description).otherwise(joined)


def export_reason(header: Column, sequence: Column, quality: Column) -> Column:
    """Why a read cannot form a valid Sanger FASTQ record (first reason), else null."""
    return (
        F.when(header.isNull(), F.lit("null header"))
        .when(sequence.isNull(), F.lit("null sequence"))
        .when(quality.isNull(), F.lit("null quality"))
        .when(F.length(sequence) != F.length(quality), F.lit("length mismatch"))
        .when(header.rlike(r"[\r\n]"), F.lit("line break in header"))
    )


def reads_with_export_reason(reads: DataFrame, *, lossless: bool = False) -> DataFrame:
    header = fastq_header(F.col("name"), F.col("description"), lossless=lossless)
    staged = reads.withColumn("header", header)
    return staged.withColumn("reason", export_reason(F.col("header"), F.col("sequence"), F.col("quality_scores")))


def reads_to_fastq(reads: DataFrame, *, lossless: bool = False, stringency: str = LENIENT) -> DataFrame:
    """Reads to FASTQ records (description = header, sequence, quality); bad reads dropped."""
    checked = enforce(reads_with_export_reason(reads, lossless=lossless), F.col("reason"), stringency, "reads_to_fastq")
    return checked.select(
        F.col("header").alias("description"), F.col("sequence"), F.col("quality_scores").alias("quality")
    )


def fastq_text(records: DataFrame) -> Column:
    """Four-line FASTQ text of a record row, without the final newline."""
    return F.concat(F.lit("@"), F.col("description"), F.lit("\n"), F.col("sequence"), F.lit("\n+\n"), F.col("quality"))


# ---------------------------------------------------------------- statistics


def read_stats_by_run(reads: DataFrame) -> DataFrame:
    length = F.col("length")
    return _once(reads, length).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count_distinct("source_file").alias("n_files"),
        F.sum(length).cast("bigint").alias("n_bases"),
        F.min(length).cast("bigint").alias("min_length"),
        F.max(length).cast("bigint").alias("max_length"),
        F.avg(length).alias("mean_length"),
    )


def _bases_digest(sequence: Column) -> Column:
    """SHA-256 of the upper-cased bases."""
    return F.unhex(F.sha2(F.upper(sequence), 256))


def _quality_codes(quality: Column) -> Column:
    return F.transform(F.split(quality, ""), lambda c: F.ascii(c) - F.lit(33))


def base_quality_by_run(reads: DataFrame) -> DataFrame:
    """Mean Sanger quality and Q30 share per run, over every quality character."""
    q = F.col("quality_scores")
    codes = reads.filter(q.isNotNull() & (F.length(q) > 0)).select(*RECORD, _quality_codes(q).alias("codes"))
    per_read = _once(
        codes,
        F.size("codes").cast("bigint").alias("n"),
        F.aggregate("codes", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("total"),
        F.size(F.filter("codes", lambda x: x >= 30)).cast("bigint").alias("n30"),
        F.array_min("codes").alias("lo"),
        F.array_max("codes").alias("hi"),
    )
    return per_read.groupBy("run_id").agg(
        F.sum("n").cast("bigint").alias("n_calls"),
        (F.sum("total") / F.sum("n")).alias("mean_quality"),
        (F.sum("n30") / F.sum("n")).alias("q30_fraction"),
        F.min("lo").cast("int").alias("min_quality"),
        F.max("hi").cast("int").alias("max_quality"),
    )


def quality_by_position(reads: DataFrame) -> DataFrame:
    """Per-cycle quality profile: mean quality per (run, 1-based position)."""
    q = F.col("quality_scores")
    calls = _once(reads.filter(q.isNotNull() & (F.length(q) > 0)), q).select(
        "run_id", F.posexplode(F.split(q, "")).alias("pos", "ch")
    )
    return calls.groupBy("run_id", (F.col("pos") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg(F.ascii("ch") - F.lit(33)).alias("mean_quality"),
    )


def duplicate_reads_by_run(reads: DataFrame) -> DataFrame:
    """Library duplication per run: reads whose upper-cased bases repeat another read's.

    Reads are grouped on the SHA-256 digest and length of their upper-cased bases, so the
    shuffle moves 40 bytes per distinct read instead of the bases themselves.
    """
    s = F.col("sequence")
    digests = _once(reads.filter(s.isNotNull() & (F.length(s) > 0)), _bases_digest(s).alias("digest"), F.length(s).alias("n"))
    copies = digests.groupBy("run_id", "digest", "n").agg(F.count(F.lit(1)).alias("copies"))
    per_run = copies.groupBy("run_id").agg(
        F.sum("copies").cast("bigint").alias("n_reads"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("copies").cast("bigint").alias("max_copies"),
    )
    return per_run.select(
        "run_id",
        "n_reads",
        "n_distinct",
        (F.col("n_reads") - F.col("n_distinct")).alias("n_duplicates"),
        ((F.col("n_reads") - F.col("n_distinct")) / F.col("n_reads")).alias("duplicate_fraction"),
        "max_copies",
    )


def duplicate_read_names(reads: DataFrame) -> DataFrame:
    """Read names used by two or more distinct (sequence, quality) pairs within a run.

    Pairs are compared through the SHA-256 digests of both strings (null stays null, so
    nulls compare equal), keeping the bases out of the shuffle.
    """
    named = reads.filter(F.col("name").isNotNull() & (F.col("name") != F.lit("")))
    variants = named.groupBy(
        "run_id", "name", F.sha2("sequence", 256).alias("s"), F.sha2("quality_scores", 256).alias("q")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_name = variants.groupBy("run_id", "name").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
    )
    return per_name.filter(F.col("n_variants") >= 2)


def approx_distinct_reads(reads: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HLL estimate of distinct upper-cased sequences per run and over all runs.

    A ``rollup`` on run_id computes the per-run rows and the all-runs row (run_id null)
    in one pass; sketches use lgConfigK 16, about 0.4% relative standard error.
    """
    s = F.col("sequence")
    digests = _once(reads.filter(s.isNotNull() & (F.length(s) > 0)), _bases_digest(s).alias("digest"))
    rolled = digests.rollup("run_id").agg(
        F.count(F.lit(1)).alias("n_reads"), F.hll_sketch_estimate(F.hll_sketch_agg("digest", lg_config_k)).alias("est")
    )
    return rolled.select("run_id", "n_reads", F.col("est").cast("double").alias("approx_distinct"))


def read_length_quantiles(reads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 read length per run (rank error 1/accuracy of n)."""
    length = F.col("length")
    q = _once(reads.filter(F.col("sequence").isNotNull()), length).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.percentile_approx(length, [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("run_id", "n_reads", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def fastq_record_checks(reads: DataFrame) -> DataFrame:
    """Staged records that cannot be written back as Sanger FASTQ, with the first reason."""
    s, q = F.col("sequence"), F.col("quality_scores")
    reason = (
        F.when(s.isNull(), F.lit("null sequence"))
        .when(q.isNull(), F.lit("null quality"))
        .when(F.length(s) == 0, F.lit("empty read"))
        .when(F.length(s) != F.length(q), F.lit("length mismatch"))
        .when(q.rlike(r"[^!-~]"), F.lit("quality out of range"))
        .when(F.col("description").isNull(), F.lit("null header"))
    )
    bad = reads.select("source_file", "record_no", "run_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return bad.distinct()


def _good_lengths(window: int, threshold: int):
    """Bases before the first window whose mean quality is too low."""

    def kept(quality: str) -> int:
        scores = np.frombuffer(quality.encode("utf-32-le"), np.uint32).astype(np.int64) - 33
        size = min(window, len(scores))
        sums = np.append(0, np.cumsum(scores))
        low = np.flatnonzero(sums[size:] - sums[: len(sums) - size] < threshold * size) if size else []
        return int(low[0]) if len(low) else len(scores)

    def run(quality: pd.Series) -> pd.Series:
        return pd.Series([None if q is None else kept(q) for q in quality], dtype="Int64")

    return F.pandas_udf(run, "long").asNondeterministic()  # so that it isn't run once per use


def trim_by_quality(reads: DataFrame, window: int = 4, threshold: int = 20) -> DataFrame:
    """Cut each read where the first ``window`` bases with a mean Sanger quality below ``threshold`` start.

    A shorter read is one window. ``usable`` tells whether sequence and quality are there and equally
    long; other reads stay as they are. ``length_before`` is the length of a usable read before.
    """
    usable = F.coalesce(F.length("sequence") == F.length("quality_scores"), F.lit(False))
    cut = reads.withColumn("usable", usable).withColumn("length_before", F.when(F.col("usable"), F.length("sequence").cast("long")))
    cut = cut.withColumn("kept", _good_lengths(window, threshold)(F.when(F.col("usable"), F.col("quality_scores"))))
    shortened = {c: F.when(F.col("usable"), F.substring(F.col(c), F.lit(1), F.col("kept").cast("int"))).otherwise(F.col(c)) for c in ("sequence", "quality_scores")}
    return cut.withColumns(shortened | {"length": F.coalesce("kept", F.length("sequence").cast("long"))}).drop("kept")


def trimmed_lengths_by_run(trimmed: DataFrame) -> DataFrame:
    """Per run, how ``trim_by_quality`` changed the number and length of its reads."""
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    after = F.when(F.col("usable"), F.col("length"))
    before = F.col("length_before")
    sizes = [x for name, f in (("min", F.min), ("mean", F.avg), ("max", F.max)) for x in (f(before).alias(f"{name}_before"), f(after).alias(f"{name}_after"))]
    return trimmed.groupBy("run_id").agg(
        count(F.col("usable")).alias("n_reads"), count(~F.col("usable")).alias("n_unusable"), count(after < before).alias("n_trimmed"),
        count(after == 0).alias("n_emptied"), F.coalesce(F.sum(before), F.lit(0)).alias("bases_before"), F.coalesce(F.sum(after), F.lit(0)).alias("bases_after"), *sizes)
