"""Sequence catalog: the newest version of each entry name, merged idempotently.

The winner per name is the greatest (version, loaded_at, sequence, ...) tuple. Taking a
maximum is associative, commutative and idempotent, so merging batches in any order, or
the same batch twice, gives the same catalog. The aggregation is a ``groupBy`` with
map-side partial aggregation: a name repeated across a large share of the rows
collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import alphabets as A
from seqframe.plans.snapshots import read_latest, write_snapshot

ENTRY_COLUMNS = ("name", "version", "loaded_at", "sequence", "description", "alphabet", "features")


def latest_entries(entries: DataFrame, key: tuple[str, ...] = ("name",)) -> DataFrame:
    """One full entry per ``key``: the one with the greatest (version, loaded_at, sequence, ...)."""
    rank = [c for c in ENTRY_COLUMNS if c not in key]
    best = entries.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in rank])).alias("best"))
    return best.select(*key, *[F.col(f"best.{c}").alias(c) for c in rank]).select(*ENTRY_COLUMNS)


def catalog_view(entries: DataFrame) -> DataFrame:
    """Catalog columns of full entries: canonical alphabet, length and feature count."""
    return entries.select(
        "name",
        "version",
        "description",
        A.canonical_alphabet(F.col("alphabet")).alias("alphabet"),
        F.length("sequence").cast("bigint").alias("length"),
        F.when(F.col("features").isNull(), F.lit(0)).otherwise(F.size("features")).cast("bigint").alias("n_features"),
        "loaded_at",
    )


def sequence_catalog(annotated: DataFrame) -> DataFrame:
    """The catalog of one batch: newest version of each entry name."""
    return catalog_view(latest_entries(annotated.select(*ENTRY_COLUMNS)))


def upsert_catalog(spark: SparkSession, batch: DataFrame, catalog_dir: str) -> DataFrame:
    """Merge a batch of annotated entries into the catalog kept under ``catalog_dir``.

    The merged catalog is committed as a new snapshot (see ``seqframe.plans.snapshots``),
    so a merge that stops midway leaves the previous catalog in force. Returns the merged
    catalog in the catalog layout.
    """
    current = read_catalog_entries(spark, catalog_dir)
    incoming = batch.select(*ENTRY_COLUMNS)
    merged = incoming if current is None else current.select(*ENTRY_COLUMNS).unionByName(incoming)
    write_snapshot(latest_entries(merged), catalog_dir)
    return catalog_view(read_catalog_entries(spark, catalog_dir))


def read_catalog_entries(spark: SparkSession, catalog_dir: str) -> DataFrame | None:
    """Full entries of the committed catalog under ``catalog_dir`` (None when empty)."""
    return read_latest(spark, catalog_dir)
