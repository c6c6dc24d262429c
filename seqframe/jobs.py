"""Runnable jobs over an intake folder of Parquet tables.

Every function here takes a Spark session and ``tables_dir``, a folder holding the
intake tables as ``<table>.parquet`` (``seq_files``, ``fastq_records``, ``reads``,
``plain_records``, ``annotated_records``, ``sequences``), and returns a DataFrame. Jobs
that write tables or files put them in a fresh folder under the session's
``spark.checkpoint.dir`` (see ``seqframe.session.scratch_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import alphabets as A
from seqframe.operators import catalog as C
from seqframe.operators import contigs as CT
from seqframe.operators import features as FT
from seqframe.operators import files as FL
from seqframe.operators import kmers as K
from seqframe.operators import reads as R
from seqframe.operators import references as RF
from seqframe.operators import sequences as S
from seqframe.operators.stringency import count_rejects, rejects
from seqframe.plans import export, incremental, ingest
from seqframe.plans import summaries as SM
from seqframe.session import scratch_dir
from seqframe.sources import fasta, fastq, flatfile, inspect
from seqframe.streaming import ingest as ST


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One intake table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _files(spark, d):
    return table(spark, d, "seq_files")


def _staged(spark, d):
    return R.staged_reads(table(spark, d, "fastq_records"))


def _reads_with_copies(spark, d):
    return R.reads_with_copies(table(spark, d, "fastq_records"))


# ------------------------------------------------------------------ loaders

def read_fastq(spark, d):
    """Reads of every landed FASTQ file; the job fails on any malformed record."""
    return fastq.read_fastq(_files(spark, d))


def read_fastq_lenient(spark, d):
    """Reads of every landed FASTQ file without a malformed record; malformed files are left out."""
    return fastq.fastq_reads(_files(spark, d), strict=False).select(*fastq.READ_COLUMNS)


def read_fasta_dna(spark, d):
    """DNA sequences from landed FASTA files, whole header as description; each file stops at its first bad record."""
    return fasta.read_fasta(_files(spark, d), "dna")


def read_fasta_rna(spark, d):
    """RNA sequences from landed FASTA files, whole header as description; each file stops at its first bad record."""
    return fasta.read_fasta(_files(spark, d), "rna")


def read_fasta_protein(spark, d):
    """Protein sequences from landed FASTA files, whole header as description; each file stops at its first bad record."""
    return fasta.read_fasta(_files(spark, d), "protein")


def read_rich_fasta_dna(spark, d):
    """DNA sequences from landed FASTA files, header split into name and description."""
    return fasta.read_rich_fasta(_files(spark, d), "dna")


def read_rich_fasta_rna(spark, d):
    """RNA sequences from landed FASTA files, header split into name and description."""
    return fasta.read_rich_fasta(_files(spark, d), "rna")


def read_rich_fasta_protein(spark, d):
    """Protein sequences from landed FASTA files, header split into name and description."""
    return fasta.read_rich_fasta(_files(spark, d), "protein")


def read_genbank_dna(spark, d):
    """DNA sequences of landed GenBank entries, features dropped."""
    return flatfile.read_flatfile(_files(spark, d), flatfile.GENBANK, "dna")


def read_genbank_rna(spark, d):
    """RNA sequences of landed GenBank entries (t read as u), features dropped."""
    return flatfile.read_flatfile(_files(spark, d), flatfile.GENBANK, "rna")


def read_genbank_protein(spark, d):
    """Protein sequences of landed GenBank entries, features dropped."""
    return flatfile.read_flatfile(_files(spark, d), flatfile.GENBANK, "protein")


def read_embl_dna(spark, d):
    """DNA sequences of landed EMBL entries, features dropped."""
    return flatfile.read_flatfile(_files(spark, d), flatfile.EMBL, "dna")


def read_embl_rna(spark, d):
    """RNA sequences of landed EMBL entries (t read as u), features dropped."""
    return flatfile.read_flatfile(_files(spark, d), flatfile.EMBL, "rna")


def read_embl_protein(spark, d):
    """Protein sequences of landed EMBL entries, features dropped."""
    return flatfile.read_flatfile(_files(spark, d), flatfile.EMBL, "protein")


def read_genbank_dna_features(spark, d):
    """Features of landed GenBank DNA entries; a spliced or remote location fails the job."""
    return flatfile.read_flatfile_features(_files(spark, d), flatfile.GENBANK, "dna")


def read_genbank_rna_features(spark, d):
    """Features of landed GenBank RNA entries; a spliced or remote location fails the job."""
    return flatfile.read_flatfile_features(_files(spark, d), flatfile.GENBANK, "rna")


def read_genbank_protein_features(spark, d):
    """Features of landed GenBank protein entries; a spliced or remote location fails the job."""
    return flatfile.read_flatfile_features(_files(spark, d), flatfile.GENBANK, "protein")


def read_embl_dna_features(spark, d):
    """Features of landed EMBL DNA entries; a spliced or remote location fails the job."""
    return flatfile.read_flatfile_features(_files(spark, d), flatfile.EMBL, "dna")


def read_embl_rna_features(spark, d):
    """Features of landed EMBL RNA entries; a spliced or remote location fails the job."""
    return flatfile.read_flatfile_features(_files(spark, d), flatfile.EMBL, "rna")


def read_embl_protein_features(spark, d):
    """Features of landed EMBL protein entries; a spliced or remote location fails the job."""
    return flatfile.read_flatfile_features(_files(spark, d), flatfile.EMBL, "protein")


def read_compressed(spark, d):
    """Codec, decode status, decoded size and line count of every landed file."""
    return inspect.read_compressed(_files(spark, d))


def read_valid_prefix(spark, d):
    """Per sequence file: record units, how many are kept before the first bad one, and where it is."""
    return inspect.read_valid_prefix(_files(spark, d))


def sniff_file_formats(spark, d):
    """Declared format of each landed file against the one its first non-blank line shows."""
    return inspect.sniff_file_formats(_files(spark, d))


def truncated_flatfile_records(spark, d):
    """GenBank and EMBL records that are unended or whose residue count differs from the declared length."""
    return inspect.truncated_flatfile_records(_files(spark, d))


# ------------------------------------------------------------------ conversions

def fastq_to_reads(spark, d):
    """Staged FASTQ records as reads (name cut from the header, alphabet DNA)."""
    return R.fastq_to_reads(table(spark, d, "fastq_records"))


def reads_to_fastq(spark, d):
    """Reads as FASTQ records, also written as sharded FASTQ files; unwritable reads dropped."""
    reads = table(spark, d, "reads")
    export.write_fastq(reads, scratch_dir(spark, "reads_fastq"))
    return R.reads_to_fastq(reads)


def reads_to_fastq_lossless(spark, d):
    """As reads_to_fastq, without repeating a name the description already starts with."""
    reads = table(spark, d, "reads")
    export.write_fastq(reads, scratch_dir(spark, "reads_fastq_lossless"), lossless=True)
    return R.reads_to_fastq(reads, lossless=True)


def plain_to_sequences(spark, d):
    """Parsed plain FASTA records as sequences, description from the description-line property."""
    return S.plain_to_sequences(table(spark, d, "plain_records"))


def annotated_to_sequences(spark, d):
    """Parsed GenBank/EMBL entries as sequences, features dropped."""
    return S.annotated_to_sequences(table(spark, d, "annotated_records"))


def annotated_to_features(spark, d):
    """Parsed entries unnested into features with 0-based half-open coordinates."""
    return FT.annotated_to_features(table(spark, d, "annotated_records"))


def validate_sequences(spark, d):
    """Sequences valid for their alphabet as plain records, also written as sharded FASTA files."""
    seqs = table(spark, d, "sequences")
    export.write_fasta(seqs, scratch_dir(spark, "validated_fasta"))
    return S.validate_sequences(seqs)


def normalize_alphabets(spark, d):
    """How each raw alphabet label of the parsed records maps to DNA, RNA or PROTEIN."""
    return S.normalize_alphabets(table(spark, d, "plain_records"), table(spark, d, "annotated_records"))


def attach_alphabet_symbols(spark, d):
    """Each sequence with its alphabet's legal symbols."""
    return S.attach_alphabet_symbols(table(spark, d, "sequences"))


def apply_stringency(spark, d):
    """Audit every row the conversion jobs would reject; writes the rejects table."""
    fq = table(spark, d, "fastq_records")
    fq_reason = F.when(
        F.col("description").isNull() & F.col("sequence").isNull() & F.col("quality").isNull(), F.lit("null record")
    )
    reads = R.reads_with_export_reason(table(spark, d, "reads"))
    seqs = S.sequences_with_reason(table(spark, d, "sequences"))
    feats = FT.exploded_features(table(spark, d, "annotated_records"))
    reason = F.col("reason")
    rejected = (
        rejects(fq, fq_reason, "fastq_to_reads")
        .unionByName(rejects(reads, reason, "reads_to_fastq", [c for c in reads.columns if c not in ("reason", "header")]))
        .unionByName(rejects(seqs, reason, "validate_sequences", [c for c in seqs.columns if c != "reason"]))
        .unionByName(rejects(feats, reason, "annotated_to_features", [c for c in feats.columns if c != "reason"]))
    )
    out = scratch_dir(spark, "rejects")
    rejected.write.mode("errorifexists").parquet(out)
    return count_rejects(spark.read.parquet(out))


# ------------------------------------------------------------------ read statistics

def load_staged_reads(spark, d):
    """Staged FASTQ records, each once, written as a reads table partitioned by run."""
    out = scratch_dir(spark, "staged_reads")
    written = R.write_staged_reads(table(spark, d, "fastq_records"), out)
    return written.select("run_id", "source_file", "record_no", *R.READ_COLUMNS)


def read_stats_by_run(spark, d):
    """Per run: reads, files, bases and read-length range."""
    return R.read_stats_by_run(_reads_with_copies(spark, d))


def base_quality_by_run(spark, d):
    """Per run: mean Sanger quality, Q30 share and quality range over every call."""
    return R.base_quality_by_run(_reads_with_copies(spark, d))


def quality_by_position(spark, d):
    """Per run and read position: calls and mean quality (the per-cycle profile)."""
    return R.quality_by_position(_reads_with_copies(spark, d))


def duplicate_reads_by_run(spark, d):
    """Per run: reads repeating another read's bases, and the largest copy count."""
    return R.duplicate_reads_by_run(_reads_with_copies(spark, d))


def duplicate_read_names(spark, d):
    """Read names used by two or more distinct reads within a run."""
    return R.duplicate_read_names(table(spark, d, "reads"))


def kmer_counts(spark, d):
    """Canonical 21-mer counts over all staged reads."""
    return K.kmer_counts(_staged(spark, d), 21)


def approx_distinct_reads(spark, d):
    """Estimated distinct read sequences per run and over all runs."""
    return R.approx_distinct_reads(_reads_with_copies(spark, d))


def read_length_quantiles(spark, d):
    """Approximate median and 90th-percentile read length per run."""
    return R.read_length_quantiles(_reads_with_copies(spark, d))


def fastq_record_checks(spark, d):
    """Staged FASTQ records that could not be written back as Sanger FASTQ, with the reason."""
    return R.fastq_record_checks(_reads_with_copies(spark, d))


def reads_by_quality_window(spark, d):
    """Cut staged reads where their quality drops, write them, and compare lengths before and after per run."""
    out = scratch_dir(spark, "trimmed_reads")
    R.trim_by_quality(_staged(spark, d)).write.parquet(out)
    return R.trimmed_lengths_by_run(spark.read.parquet(out))


# ------------------------------------------------------------------ genomes

def _run_reads(spark, d):
    """Reads of the sequencer's own files, each with its run; malformed files give none."""
    files = table(spark, d, "run_files").withColumns({"format": F.lit("fastq"), "landed_at": F.lit(None).cast("timestamp")})
    return fastq.fastq_reads(files, strict=False).join(files.select("file_id", "run_id"), "file_id")


def assemble_contigs(spark, d):
    """Unbranched contigs of the sequencer's reads, from 31-mers seen at least three times."""
    return CT.assemble_contigs(_run_reads(spark, d))


def screen_reads_against_references(spark, d):
    """Per run, the reference sequences that its reads come from."""
    return RF.screen_reads(_run_reads(spark, d), table(spark, d, "reference_sequences"))


def cluster_reference_strains(spark, d):
    """Groups of near-identical reference sequences, each with its longest member."""
    return RF.cluster_references(table(spark, d, "reference_sequences"))


# ------------------------------------------------------------------ sequence statistics

def base_composition(spark, d):
    """Residue composition and GC share of DNA and RNA sequences."""
    return S.base_composition(table(spark, d, "sequences"))


def duplicate_sequences(spark, d):
    """Residue strings stored under two or more names."""
    return S.duplicate_sequences(table(spark, d, "sequences"))


def illegal_residue_report(spark, d):
    """Sequences breaking their alphabet, with the first illegal symbol and its position."""
    return S.illegal_residue_report(table(spark, d, "sequences"))


# ------------------------------------------------------------------ catalog and features

def sequence_catalog_upsert(spark, d):
    """Merge the parsed entries into a catalog holding the newest version per name."""
    return C.upsert_catalog(spark, table(spark, d, "annotated_records"), scratch_dir(spark, "catalog"))


def features_per_record(spark, d):
    """Features of each catalog entry by type, with total length and reverse-strand count."""
    return FT.features_per_record(table(spark, d, "annotated_records"))


def overlapping_features(spark, d):
    """Pairs of non-source features of a catalog entry whose intervals overlap."""
    return FT.overlapping_features(table(spark, d, "annotated_records"))


def feature_loci(spark, d):
    """Overlapping or touching features of each catalog entry merged into loci."""
    return FT.feature_loci(table(spark, d, "annotated_records"))


def feature_sequences(spark, d):
    """Residues under each in-bounds feature of the DNA catalog entries, reverse-complemented on the reverse strand."""
    return FT.feature_sequences(table(spark, d, "annotated_records"))


def feature_coverage_by_record(spark, d):
    """Residues of each entry version under at least one non-source feature."""
    return FT.feature_coverage_by_record(table(spark, d, "annotated_records"))


def translate_coding_features(spark, d):
    """Proteins of the coding features of the nucleotide catalog, spliced parts joined."""
    return FT.coding_proteins(table(spark, d, "annotated_records"))


def gc_content_by_record(spark, d):
    """GC share along the catalog entries and reference sequences, flagging windows that stand out."""
    catalog = C.latest_entries(table(spark, d, "annotated_records")).withColumn("source", F.lit("catalog"))
    references = table(spark, d, "reference_sequences").withColumn("source", F.lit("reference"))
    columns = ["source", "name", "alphabet", "sequence"]
    rows = catalog.select(columns).unionByName(references.select(columns))
    return S.gc_windows(rows.filter(A.canonical_alphabet(F.col("alphabet")).isin(A.DNA, A.RNA)).drop("alphabet"))


# ------------------------------------------------------------------ landed collections

def flatfile_feature_qualifiers(spark, d):
    """Qualifiers (gene, note, translation, ...) of every GenBank and EMBL feature."""
    records = ingest.sequence_unit_rows(_files(spark, d), (flatfile.GENBANK, flatfile.EMBL)).filter("disposition = 'kept'")
    return flatfile.feature_qualifiers(records.withColumnRenamed("feature_table", "table"))


def feature_type_strand_summary(spark, d):
    """GenBank DNA features per type and strand, with total length, tolerating spliced locations."""
    return SM.feature_type_strand_summary(_files(spark, d))


def sequence_length_by_alphabet(spark, d):
    """Count and size of the loaded sequences per source format and alphabet."""
    return SM.sequence_length_by_alphabet(_files(spark, d))


def genbank_embl_agreement(spark, d):
    """Entries loaded from both GenBank and EMBL, compared per alphabet."""
    return SM.genbank_embl_agreement(_files(spark, d))


def flatfile_to_fasta(spark, d):
    """Kept GenBank and EMBL entries as FASTA text, also written as sharded FASTA files."""
    rows = SM.flatfile_to_fasta(_files(spark, d))
    export.write_fasta_text(rows, scratch_dir(spark, "flatfile_fasta"))
    return rows


def relanded_files(spark, d):
    """Files landed more than once with the same name and bytes, numbered by landing order."""
    return FL.relanded_files(_files(spark, d))


def ingest_landed_files(spark, d):
    """Route every landed file to its loader, write the tables, and return the per-file ledger."""
    return ingest.ingest_files(spark, _files(spark, d), scratch_dir(spark, "ingest"))


def ingest_flatfile_features(spark, d):
    """Features of every GenBank and EMBL file, leniently, with rejects and per-file counts written."""
    return ingest.ingest_flatfiles(spark, _files(spark, d), scratch_dir(spark, "flatfile_ingest"))


def incremental_ingest_new_files(spark, d, n_runs: int = 4):
    """Ingest in ``n_runs`` runs over growing landed_at prefixes, one run stopped and redone."""
    files = _files(spark, d)
    fractions = [i / n_runs for i in range(1, n_runs)]
    cut = files.agg(F.percentile_approx("landed_at", fractions, 10000).alias("q")).first()["q"] or []
    bounds = list(cut) + [files.agg(F.max("landed_at")).first()[0]]
    state = scratch_dir(spark, "incremental")
    for i, bound in enumerate(bounds):
        prefix = files.filter(F.col("landed_at") <= F.lit(bound))
        if i == 1:
            incremental.ingest_run(spark, prefix, state, commit=False)
        incremental.ingest_run(spark, prefix, state)
    return incremental.committed_table(spark, state, "ledger")


# ------------------------------------------------------------------ streams

def _landed_stream(spark, d):
    # A pattern, as Spark streams a path only if it is a folder; the table may also be one file.
    return ST.landed_stream(spark, f"{d.rstrip('/')}/seq_files.parque[t]")


def stream_ingest_fastq(spark, d):
    """Stream the landed files and ingest FASTQ reads with their file id, exactly once."""
    return ST.stream_ingest_fastq(spark, _landed_stream(spark, d), scratch_dir(spark, "stream_fastq"))


def stream_ingest_flatfile_features(spark, d):
    """Stream the landed files and ingest GenBank/EMBL features leniently, exactly once."""
    return ST.stream_ingest_flatfile_features(spark, _landed_stream(spark, d), scratch_dir(spark, "stream_features"))


def landing_volume_by_day(spark, d):
    """Files and bytes per UTC landing day and declared format, from the landed-files stream."""
    return ST.landing_volume_by_day(spark, _landed_stream(spark, d), scratch_dir(spark, "landing_volume"))
