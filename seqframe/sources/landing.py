"""Landed files: the table of raw file bytes every loader starts from.

A landed-files DataFrame has one row per file: ``file_id``, ``file_name``, ``format``,
``alphabet``, ``run_id``, ``landed_at``, ``byte_size`` and ``content`` (the bytes,
compressed as the suffix says). It can come from a Parquet table or straight from a
file system through Spark's ``binaryFile`` source (``landed_files_from_paths``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions.codecs import decode_landed

LANDED_SCHEMA = (
    "file_id bigint, file_name string, format string, alphabet string, run_id bigint, "
    "landed_at timestamp, byte_size bigint, content binary"
)


def landed_files_from_paths(
    spark: SparkSession, paths, fmt: str, alphabet: str | None = None, *, path_glob: str | None = None
) -> DataFrame:
    """Read files from any Hadoop file system as landed-file rows of a declared format.

    Bytes are read as they are (``binaryFile`` does not decompress); the loaders decode
    them by suffix. ``file_id`` is a 64-bit hash of the path and modification time.
    """
    reader = spark.read.format("binaryFile")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.load(paths)
    return raw.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("file_name"),
        F.lit(fmt).alias("format"),
        F.lit(alphabet).cast("string").alias("alphabet"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("byte_size"),
        F.col("content"),
    )


def format_is(fmt: str) -> Column:
    return F.lower(F.col("format")) == F.lit(fmt.lower())


def alphabet_is(alphabet: str) -> Column:
    return F.lower(F.col("alphabet")) == F.lit(alphabet.lower())


def select_files(files: DataFrame, fmt: str, alphabet: str | None = None) -> DataFrame:
    """Landed files of one declared format (and alphabet), compared ignoring case."""
    cond = format_is(fmt)
    if alphabet is not None:
        cond = cond & alphabet_is(alphabet)
    return files.filter(cond)


def decoded(files: DataFrame) -> DataFrame:
    """Project the file metadata needed downstream and decode the bytes."""
    keep = [c for c in ("file_id", "file_name", "format", "alphabet", "landed_at", "content") if c in files.columns]
    return decode_landed(files.select(*keep))


def no_files(spark: SparkSession) -> DataFrame:
    """An empty landed-files DataFrame, to derive the schema of what is built from it."""
    return spark.createDataFrame([], LANDED_SCHEMA)
