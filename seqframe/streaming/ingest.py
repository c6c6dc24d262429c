"""Continuous ingest of landed files with Structured Streaming.

The landed-files table is read as a file stream. Parsing a landed file is stateless, so
the reads and features streams are plain ``append`` queries into Parquet file sinks,
which Spark commits exactly once per micro-batch through their ``_spark_metadata`` logs:
a query restarted from its checkpoint neither loses nor repeats rows.

Re-landed copies are resolved when the sink is read, not in the stream: a side stream
records each file's copy key (name, byte length, SHA-256), and the result keeps the rows
of the earliest landing of each copy group. That stays exact when an earlier copy
arrives after a later one, which state-based de-duplication in arrival order would get
wrong.

Landing volume is aggregated per micro-batch inside ``foreachBatch`` and the partial
counts are summed when read, so a file landing any time later still counts in its own
day, with no watermark and no state to keep.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqframe.operators.files import COPY_GROUP
from seqframe.operators.joins import filter_by_keys
from seqframe.plans.ingest import COPY_COLUMNS, copy_keys, fastq_file_rows, ingest_flatfile_features
from seqframe.sources.landing import LANDED_SCHEMA, format_is

FASTQ_RESULT_COLUMNS = ("file_id", "name", "description", "alphabet", "sequence", "length", "quality_scores")
FEATURE_RESULT_COLUMNS = (
    "reference_name", "source", "feature_type", "start", "end", "strand", "name", "alphabet", "file_id",
)


def landed_stream(spark: SparkSession, source_dir: str, *, glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The landed-files table under ``source_dir`` as a stream of new Parquet files."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.outputMode("append").trigger(availableNow=True).start()


def _run(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def _first_copies(spark: SparkSession, copies_dir: str) -> DataFrame:
    copies = spark.read.parquet(copies_dir).select(*COPY_COLUMNS).distinct()
    first = copies.groupBy(*COPY_GROUP).agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    return first.select(F.col("first.file_id").alias("file_id"))


def stream_ingest_fastq(spark: SparkSession, landed: DataFrame, out_dir: str) -> DataFrame:
    """Ingest FASTQ landings from the ``landed`` stream into ``out_dir``; returns the result.

    Sinks: ``reads`` (partitioned by disposition: kept / rejected / empty) and ``copies``;
    checkpoints under ``_checkpoints``. Call again with the same ``out_dir`` to resume.
    """
    fq = landed.filter(format_is("fastq"))
    q1 = _sink(fastq_file_rows(fq), f"{out_dir}/reads", f"{out_dir}/_checkpoints/reads", "disposition")
    q2 = _sink(copy_keys(fq), f"{out_dir}/copies", f"{out_dir}/_checkpoints/copies")
    _run(q1, q2)
    return fastq_stream_result(spark, out_dir)


def fastq_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    reads = spark.read.parquet(f"{out_dir}/reads").filter(F.col("disposition") == F.lit("kept"))
    return filter_by_keys(reads, _first_copies(spark, f"{out_dir}/copies"), "file_id", "left_semi").select(*FASTQ_RESULT_COLUMNS)


def stream_ingest_flatfile_features(spark: SparkSession, landed: DataFrame, out_dir: str) -> DataFrame:
    """Ingest GenBank/EMBL feature tables from the ``landed`` stream, leniently.

    Sinks: ``features`` (partitioned by ``flagged``: true for non-contiguous or remote
    features, which are the rejects) and ``copies``.
    """
    flat = landed.filter(format_is("genbank") | format_is("embl"))
    feats = ingest_flatfile_features(flat).withColumn("flagged", F.col("reason").isNotNull())
    q1 = _sink(feats, f"{out_dir}/features", f"{out_dir}/_checkpoints/features", "flagged")
    q2 = _sink(copy_keys(flat), f"{out_dir}/copies", f"{out_dir}/_checkpoints/copies")
    _run(q1, q2)
    return flatfile_stream_result(spark, out_dir)


def flatfile_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    feats = spark.read.parquet(f"{out_dir}/features")
    return filter_by_keys(feats, _first_copies(spark, f"{out_dir}/copies"), "file_id", "left_semi").select(*FEATURE_RESULT_COLUMNS)


def feature_stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    feats = spark.read.parquet(f"{out_dir}/features").filter(F.col("flagged"))
    return filter_by_keys(feats, _first_copies(spark, f"{out_dir}/copies"), "file_id", "left_semi")


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def landing_volume_by_day(spark: SparkSession, landed: DataFrame, out_dir: str) -> DataFrame:
    """Files and bytes per UTC day and declared format, from the ``landed`` stream.

    Each micro-batch appends its partial counts tagged with the batch id and a write
    attempt id; the result keeps one attempt per batch and sums, so a re-executed batch
    is not counted twice.
    """
    partial_dir = f"{out_dir}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_day(F.col("landed_at")).alias("day"), F.lower("format").alias("format")).agg(F.count(F.lit(1)).alias("n_files"), F.sum("byte_size").cast("bigint").alias("total_bytes"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(
            "attempt", F.lit(uuid.uuid4().hex)
        ).write.mode("append").parquet(partial_dir)

    query = (
        landed.select("landed_at", "format", "byte_size")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/volume")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return landing_volume_result(spark, out_dir)


def landing_volume_result(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = spark.read.parquet(f"{out_dir}/partials")
    chosen = partials.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    once = partials.join(chosen, ["batch_id", "attempt"], "left_semi")
    return once.groupBy("day", "format").agg(
        F.sum("n_files").cast("bigint").alias("n_files"), F.sum("total_bytes").cast("bigint").alias("total_bytes")
    )
