"""FASTA loaders: landed FASTA files to ``sequences`` rows.

Each file is cut at lines starting with ``>``; a record's first line is its header and
the remaining lines, white space removed, are its residues. Text before the first ``>``
is malformed unless blank; so is a record with an illegal residue or an invalid UTF-8
byte. The plain reader keeps the whole header as description; the rich reader splits it
into name and description.

Plan: Scan -> Project (decode, split, parse) -> Generate. No shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions import alphabets as A
from seqframe.functions.codecs import holds_invalid_utf8
from seqframe.sources.landing import decoded, select_files
from seqframe.sources.units import STOP, apply_policy, is_blank, unreadable

SEQUENCE_COLUMNS = ("name", "description", "alphabet", "sequence", "length")


def fasta_units(text: Column) -> Column:
    """Record units: texts starting at a '>' line, plus non-blank text before the first."""
    units = F.split(F.coalesce(text, F.lit("")), r"(?dm)^(?=>)")
    first = F.element_at(units, 1)
    lead_blank = ~first.startswith(">") & is_blank(first)
    return (
        F.when(unreadable(), F.array(F.lit("")))
        .when(lead_blank, F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))))
        .otherwise(units)
    )


def parse_fasta_units(units: Column, alphabet: Column) -> Column:
    """Parse FASTA units into structs (record_no, bad, header, residues).

    Two chained ``transform`` stages: the first cuts each unit once, the second judges
    it from the first's fields, so no regex runs twice on the same text (expressions
    inside lambdas get no common-subexpression elimination). ``alphabet`` is a
    canonical-label column or literal.
    """
    cut = F.transform(
        units,
        lambda u, i: F.struct(
            (i + 1).cast("bigint").alias("record_no"),
            u.startswith(">").alias("is_record"),
            holds_invalid_utf8(u).alias("bad_utf8"),
            F.regexp_extract(u, r"^>([^\n]*)", 1).alias("header"),
            F.regexp_replace(F.regexp_replace(u, r"^[^\n]*", ""), r"\s+", "").alias("residues"),
        ),
    )
    return F.transform(
        cut,
        lambda x: F.struct(
            x["record_no"].alias("record_no"),
            (unreadable() | ~x["is_record"] | x["bad_utf8"] | A.has_illegal_symbol_by(x["residues"], alphabet)).alias("bad"),
            x["header"].alias("header"),
            x["residues"].alias("residues"),
        ),
    )


def parsed_fasta_files(files: DataFrame, alphabet: str) -> DataFrame:
    """One row per landed FASTA file of ``alphabet`` with its parsed ``units`` array."""
    key = A.normalize_key(alphabet)
    chosen = decoded(select_files(files, "fasta", key))
    return chosen.select(
        "file_id",
        "file_name",
        "landed_at",
        "status",
        parse_fasta_units(fasta_units(F.col("text")), F.lit(key)).alias("units"),
    )


def fasta_records(files: DataFrame, alphabet: str, *, rich: bool = False, on_malformed: str = STOP) -> DataFrame:
    """Kept FASTA records with ``file_id`` and ``record_no``, in the sequences layout."""
    key = A.normalize_key(alphabet)
    parsed = parsed_fasta_files(files, key)
    kept = parsed.select("file_id", F.inline(apply_policy(F.col("units"), on_malformed, "FASTA")))
    header = F.col("header")
    name = F.regexp_extract(header, r"^(\S*)", 1)
    if rich:
        description = F.nullif(F.regexp_extract(header, r"(?s)^\S*\s+(.*)$", 1), F.lit(""))
    else:
        description = header
    return kept.select(
        "file_id",
        "record_no",
        name.alias("name"),
        description.alias("description"),
        F.lit(key).alias("alphabet"),
        A.residue_case(F.col("residues"), key).alias("sequence"),
        F.length("residues").cast("bigint").alias("length"),
    )


def read_fasta(files: DataFrame, alphabet: str, *, on_malformed: str = STOP) -> DataFrame:
    """Plain FASTA reader: description is the whole header."""
    return fasta_records(files, alphabet, rich=False, on_malformed=on_malformed).select(*SEQUENCE_COLUMNS)


def read_rich_fasta(files: DataFrame, alphabet: str, *, on_malformed: str = STOP) -> DataFrame:
    """Rich FASTA reader: description is the header after the name, else null."""
    return fasta_records(files, alphabet, rich=True, on_malformed=on_malformed).select(*SEQUENCE_COLUMNS)
