"""Summaries over the loaded collections: features per type and strand, sequence sizes,
GenBank/EMBL agreement, and flat-file entries converted to FASTA text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.operators.sequences import fasta_text
from seqframe.plans.ingest import sequence_unit_rows
from seqframe.sources import flatfile


def feature_type_strand_summary(files: DataFrame) -> DataFrame:
    """GenBank DNA features per (type, strand): count and total length, leniently."""
    feats = flatfile.flatfile_features(files, flatfile.GENBANK, "dna", stringency="lenient")
    both = F.col("start").isNotNull() & F.col("end").isNotNull()
    return feats.groupBy("feature_type", "strand").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.coalesce(F.sum(F.when(both, F.col("end") - F.col("start"))), F.lit(0)).cast("bigint").alias("total_length"),
    )


def loaded_sequences(files: DataFrame, formats: tuple[str, ...] = ("fasta", flatfile.GENBANK, flatfile.EMBL)) -> DataFrame:
    """Kept rows of the sequence loaders of ``formats`` (all alphabets), one scan, tagged
    with ``format`` and ``file_id``."""
    rows = sequence_unit_rows(files, formats).filter(F.col("disposition") == F.lit("kept"))
    return rows.select("format", "file_id", *flatfile.SEQUENCE_COLUMNS)


def sequence_length_by_alphabet(files: DataFrame) -> DataFrame:
    seqs = loaded_sequences(files)
    return seqs.groupBy("format", "alphabet").agg(
        F.count(F.lit(1)).alias("n_sequences"),
        F.sum("length").cast("bigint").alias("total_length"),
        F.max("length").cast("bigint").alias("max_length"),
    )


def flatfile_sequences(files: DataFrame) -> DataFrame:
    """Rows of the six GenBank and EMBL sequence loaders, tagged with ``format``."""
    return loaded_sequences(files, (flatfile.GENBANK, flatfile.EMBL))


def genbank_embl_agreement(files: DataFrame) -> DataFrame:
    """Entries named in both the GenBank and the EMBL loads of an alphabet, compared.

    Sets of distinct values are compared by counting, never collected: for each name,
    the sets agree when each load's distinct count equals the count of values present
    in both. Sequences are keyed by their SHA-256 digest and length, so multi-megabase
    residues are not shuffled. Every row has a non-null digest, so the grouping-set rows
    of the sequence set are the ones with a digest and grouping id 3 (description
    columns rolled up).
    """
    rows = flatfile_sequences(files).filter(F.col("name").isNotNull())
    is_gb = (F.col("format") == F.lit(flatfile.GENBANK)).cast("int")
    is_em = (F.col("format") == F.lit(flatfile.EMBL)).cast("int")
    tagged = rows.select(
        "alphabet", "name", is_gb.alias("gb"), is_em.alias("em"),
        F.sha2("sequence", 256).alias("seq_key"), F.length("sequence").alias("seq_len"),
        F.col("description").isNull().alias("desc_null"), F.coalesce("description", F.lit("")).alias("desc"),
    )
    # One pass: grouping sets give the per-sequence and per-description presence flags
    # together, and one roll-up per (alphabet, name) compares the sets by counting.
    seq_set = ["alphabet", "name", "seq_key", "seq_len"]
    desc_set = ["alphabet", "name", "desc_null", "desc"]
    per_value = tagged.groupingSets([seq_set, desc_set], "alphabet", "name", "seq_key", "seq_len", "desc_null", "desc").agg(
        F.grouping_id().alias("gid"), F.sum("gb").alias("n_gb"), F.sum("em").alias("n_em")
    )
    is_seq = F.col("seq_key").isNotNull() & (F.col("gid") == F.lit(3))
    in_gb, in_em = F.col("n_gb") > 0, F.col("n_em") > 0

    def cnt(cond):
        return F.count_if(cond)

    per_name = per_value.groupBy("alphabet", "name").agg(
        F.sum(F.when(is_seq, F.col("n_gb"))).cast("bigint").alias("n_genbank"),
        F.sum(F.when(is_seq, F.col("n_em"))).cast("bigint").alias("n_embl"),
        cnt(is_seq & in_gb).alias("sa"), cnt(is_seq & in_em).alias("sb"), cnt(is_seq & in_gb & in_em).alias("sab"),
        cnt(~is_seq & in_gb).alias("da"), cnt(~is_seq & in_em).alias("db"), cnt(~is_seq & in_gb & in_em).alias("dab"),
    )
    both = (F.col("n_genbank") > 0) & (F.col("n_embl") > 0)
    return per_name.filter(both).select(
        "alphabet", "name", "n_genbank", "n_embl",
        ((F.col("sa") == F.col("sab")) & (F.col("sb") == F.col("sab"))).alias("same_sequence"),
        ((F.col("da") == F.col("dab")) & (F.col("db") == F.col("dab"))).alias("same_description"),
    )


def fasta_unwritable(name, description):
    """Why a sequence cannot be written as a FASTA record, else null."""
    return (
        F.when(name.isNull() | (name == F.lit("")), F.lit("no name"))
        .when(name.rlike(r"[\r\n]") | F.coalesce(description.rlike(r"[\r\n]"), F.lit(False)), F.lit("line break in header"))
    )


def flatfile_to_fasta(files: DataFrame) -> DataFrame:
    """Kept GenBank and EMBL entries of every alphabet as FASTA text (60 residues a line)."""
    rows = flatfile_sequences(files)
    ok = rows.filter(fasta_unwritable(F.col("name"), F.col("description")).isNull())
    return ok.select("name", "alphabet", fasta_text(F.col("name"), F.col("description"), F.col("sequence")).alias("fasta"))

