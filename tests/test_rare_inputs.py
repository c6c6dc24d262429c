"""Rare shapes of input files: blank tails, nested locations, odd line separators, re-read exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seqframe.functions import locations
from seqframe.plans import export
from seqframe.sources import fasta
from seqframe.sources.landing import landed_files_from_paths


def landed(spark, text: str, fmt: str):
    row = [(1, f"a.{fmt}", fmt, "dna", bytearray(text.encode()))]
    files = spark.createDataFrame(row, "file_id long, file_name string, format string, alphabet string, content binary")
    return files.withColumns({"run_id": F.lit(1).cast("long"), "landed_at": F.current_timestamp(), "byte_size": F.length("content").cast("long")})


@pytest.mark.parametrize("location, flags", [
    ("join(complement(join(1..4,5..6)),7..9)", [True, True, False]),
    ("join(complement(order(1..4,5..6)))", [True, True]),
    ("complement(join(1..4,complement(5..6)))", [True, False]),
    ("join(1..4,complement(J1.1:5..6),complement(7))", [False, True]),
    ("<1..>9", [False]),
])
def test_nested_complements(spark, location, flags):
    found = spark.createDataFrame([(location,)], "loc string").select(locations.parse_location(F.col("loc")).alias("p")).first().p
    assert [s.comp for s in found.spans] == flags


def test_header_with_a_unicode_line_separator(spark):
    row = fasta.read_rich_fasta(landed(spark, ">n1 left right\u0085end\nACGT\n", "fasta"), "dna").first()
    assert (row.name, row.description, row.sequence) == ("n1", "left right\u0085end", "acgt")


def test_exported_fasta_reads_back_by_alphabet(spark, scratch):
    rows = [("d", "DNA", "ACGT"), ("r", "RNA", "ACGU"), ("p", "PROTEIN", "MKLV")]
    ready = spark.createDataFrame(rows, "name string, alphabet string, sequence string").withColumn("fasta", F.format_string(">%s\n%s\n", "name", "sequence"))
    export.write_fasta_text(ready, f"{scratch}/out")
    for name, alphabet, sequence in rows:
        files = landed_files_from_paths(spark, [f"{scratch}/out/alphabet={alphabet}/*.txt"], "fasta", alphabet.lower())
        assert [(r.name, r.sequence.upper()) for r in fasta.read_rich_fasta(files, alphabet.lower()).collect()] == [(name, sequence)]
