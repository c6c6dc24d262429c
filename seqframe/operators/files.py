"""Landed-file bookkeeping: repeated landings of the same file.

Two landed files are copies when their names are equal and their bytes are equal. The
bytes are compared through their SHA-256 digest and length, computed on the scan side,
so only 40 bytes per file are shuffled however large the files are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.operators.scans import chunked, running_count


def content_key(content: Column) -> Column:
    return F.sha2(content, 256)


def with_copy_key(files: DataFrame) -> DataFrame:
    return files.withColumn("content_sha256", content_key(F.col("content"))).withColumn(
        "content_length", F.octet_length("content")
    )


COPY_GROUP = ("file_name", "content_length", "content_sha256")


def mark_duplicates(files: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: a copy of an earlier file (by landed_at, then file_id).

    The earliest copy per group is found with a partial-aggregated ``groupBy`` and joined
    back, so a file landed very many times never gathers its group in one task.
    """
    keyed = with_copy_key(files)
    first = keyed.groupBy(*COPY_GROUP).agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    joined = keyed.join(first, list(COPY_GROUP), "left")
    return joined.withColumn("is_duplicate", F.col("first.file_id") != F.col("file_id")).drop("first")


def relanded_files(files: DataFrame) -> DataFrame:
    """Every member of a group of two or more identical landings, numbered by landing order.

    Group size and earliest member come from a partially aggregated ``groupBy``; the copy
    number is a skew-safe running count (``seqframe.operators.scans``), so a file landed a
    very large number of times is not numbered in a single task.
    """
    keyed = with_copy_key(files.select("file_id", "file_name", "landed_at", "content")).drop("content")
    groups = keyed.groupBy(*COPY_GROUP).agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("landed_at", "file_id")).alias("first")
    ).filter(F.col("n_copies") >= 2)
    members = keyed.join(groups, list(COPY_GROUP))
    order = ["landed_at", "file_id"]
    numbered = running_count(chunked(members, list(COPY_GROUP), order), list(COPY_GROUP), order, "copy_no")
    return numbered.select(
        "file_id", F.col("first.file_id").alias("first_file_id"), F.col("copy_no").cast("int").alias("copy_no"), "landed_at"
    )
