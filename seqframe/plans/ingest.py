"""Landing ingest: route every landed file to its loader and write the tables.

Output layout under ``out_dir``::

    copies/                                            copy keys of every landed file
    tables/target=reads/disposition=kept|rejected|empty/     FASTQ reads (rejected: one row
                                                             per malformed file, with reason)
    tables/target=sequences/disposition=kept|dropped/        FASTA/GenBank/EMBL records
                                                             (dropped: with reason)
    features/                                          features of the kept GenBank/EMBL records (lenient)
    feature_rejects/                                   non-contiguous or remote features, with reason
    ledger/                                            one row per landed file

The landed bytes are read twice: once to hash them for copy detection, once to parse
every non-duplicate file with the parser of its format. That parse writes the reads and
sequences tables in one job, kept and quarantined rows together, partitioned by target
and disposition. Features are cut from the written records, and the ledger is computed
from the written tables' ``file_id``/``disposition`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import locations as L
from seqframe.functions.codecs import UNREADABLE
from seqframe.operators.files import COPY_GROUP, with_copy_key
from seqframe.operators.joins import filter_by_keys
from seqframe.sources import fastq, flatfile
from seqframe.sources.flatfile import FEATURE_SOURCE, feature_chunks, parse_feature_chunk
from seqframe.sources.landing import decoded, no_files
from seqframe.sources.sequence_files import canonical_label, cased_residues, parsed_sequence_files, sequence_units
from seqframe.sources.units import first_bad

FORMATS = ("fasta", flatfile.GENBANK, flatfile.EMBL)
ALPHABETS = ("dna", "rna", "protein")
LEDGER_COLUMNS = ("file_id", "format", "alphabet", "target", "status", "records_kept", "records_dropped")
INGEST_FEATURE_COLUMNS = flatfile.FEATURE_COLUMNS + ("alphabet", "file_id")
COPY_COLUMNS = ("file_id", "landed_at") + COPY_GROUP


def routed(files: DataFrame) -> DataFrame:
    """File metadata with lower-cased ``format``/``alphabet`` and the ``target`` table."""
    fmt = F.lower("format")
    alpha = F.lower("alphabet")
    target = (
        F.when(fmt == F.lit("fastq"), F.lit("reads"))
        .when(fmt.isin(*FORMATS) & alpha.isin(*ALPHABETS), F.lit("sequences"))
    )
    return files.select("file_id", fmt.alias("format"), alpha.alias("alphabet"), target.alias("target"))


def copy_keys(files: DataFrame) -> DataFrame:
    """The columns that identify a landing as a copy of another (no file bytes)."""
    return with_copy_key(files.select("file_id", "file_name", "landed_at", "content")).select(*COPY_COLUMNS)


def duplicate_ids(current: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """file_ids of ``current`` copy keys that repeat an earlier landing here, or any file of ``earlier``."""
    first = current.groupBy(*COPY_GROUP).agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    repeated = current.join(first, list(COPY_GROUP)).filter(F.col("first.file_id") != F.col("file_id")).select("file_id")
    if earlier is None:
        return repeated
    known = current.join(earlier.select(*COPY_GROUP).distinct(), list(COPY_GROUP), "left_semi").select("file_id")
    return repeated.union(known).distinct()


def sequence_unit_rows(files: DataFrame, formats: tuple[str, ...] = FORMATS) -> DataFrame:
    """Every record unit of the sequence files with its disposition, from one scan.

    FASTA records take the rich reader's fields (name, then description after it).
    """
    parsed = parsed_sequence_files(files, formats)
    staged = parsed.select(
        "file_id", "status", "format", "alphabet", first_bad(F.col("units")).alias("bad_at"), F.explode("units").alias("u")
    )
    u = F.col("u")
    record_no = u["record_no"]
    kept = (F.col("bad_at") == 0) | (record_no < F.col("bad_at"))
    reason = (
        F.when(kept, F.lit(None).cast("string"))
        .when(F.col("status") == F.lit(UNREADABLE), F.lit("file cannot be decompressed"))
        .when(record_no == F.col("bad_at"), F.lit("malformed record"))
        .otherwise(F.lit("after the first malformed record"))
    )
    return staged.select(
        "file_id",
        record_no.alias("record_no"),
        "format",
        canonical_label(F.col("alphabet")).alias("alphabet"),
        u["name"].alias("name"),
        u["description"].alias("description"),
        cased_residues(u["residues"], F.col("alphabet")).alias("sequence"),
        F.length(u["residues"]).cast("bigint").alias("length"),
        u["table"].alias("feature_table"),
        F.when(kept, F.lit("kept")).otherwise(F.lit("dropped")).alias("disposition"),
        reason.alias("reason"),
    )


def fastq_file_rows(files: DataFrame) -> DataFrame:
    """FASTQ reads with ``file_id``; a malformed file gives one 'rejected' row with its error."""
    parsed = fastq.parsed_fastq_files(files)
    rows = parsed.select(
        "file_id", "error", "bad_record", F.posexplode_outer("records").alias("pos", "rec")
    )
    disposition = (
        F.when(F.col("error").isNotNull(), F.lit("rejected"))
        .when(F.col("rec").isNull(), F.lit("empty"))
        .otherwise(F.lit("kept"))
    )
    rows = rows.filter(F.col("error").isNull() | (F.col("pos").isNull() | (F.col("pos") == 0)))
    rec = F.col("rec")
    keep_rec = F.col("error").isNull()
    return rows.select(
        "file_id",
        F.when(keep_rec, F.col("pos") + 1).cast("bigint").alias("record_no"),
        F.when(keep_rec, fastq.read_name_of(rec["header"])).alias("name"),
        F.when(keep_rec, rec["header"]).alias("description"),
        F.when(keep_rec & rec.isNotNull(), F.lit("DNA")).alias("alphabet"),
        F.when(keep_rec, rec["sequence"]).alias("sequence"),
        F.when(keep_rec, F.length(rec["sequence"])).cast("bigint").alias("length"),
        F.when(keep_rec, rec["quality"]).alias("quality_scores"),
        disposition.alias("disposition"),
        F.when(~keep_rec, F.concat(F.lit("record "), F.col("bad_record").cast("string"), F.lit(": "), F.col("error"))).alias("reason"),
    )


RECORD_FIELDS = (
    ("record_no", "bigint"), ("name", "string"), ("description", "string"), ("alphabet", "string"),
    ("sequence", "string"), ("length", "bigint"), ("quality_scores", "string"), ("feature_table", "string"),
    ("disposition", "string"), ("reason", "string"),
)


def _record(**values) -> Column:
    return F.struct(*[F.lit(None).cast(t).alias(n) if values.get(n) is None else values[n].cast(t).alias(n) for n, t in RECORD_FIELDS])


def landed_record_rows(files: DataFrame) -> DataFrame:
    """Reads of FASTQ files and records of sequence files, from one scan of the bytes.

    Each file is decoded once and parsed by the parser of its format; the result has a
    ``target`` column ('reads' or 'sequences') next to the record columns, with
    ``disposition`` kept / dropped (sequence records after a file's first malformed one)
    / rejected (a malformed FASTQ file, one row) / empty (a FASTQ file without records).
    FASTA records take the rich reader's fields.
    """
    fmt, alpha = F.lower("format"), F.lower("alphabet")
    is_fastq = fmt == F.lit("fastq")
    is_seq = fmt.isin(*FORMATS) & alpha.isin(*ALPHABETS)
    d = decoded(files.filter(is_fastq | is_seq)).select(
        "file_id", "status", "utf8_ok", "raw", "text", fmt.alias("format"), alpha.alias("alphabet")
    )
    fq = F.col("format") == F.lit("fastq")
    parsed = fastq.with_fast_records(d, only=fq).select(
        "file_id", "status", "raw", "format", "alphabet", "fast",
        F.when(~fq, sequence_units(F.col("text"), F.col("format"), F.col("alphabet"))).alias("units"),
    )
    needs_exact = fq & F.col("fast").isNull() & (F.col("status") != F.lit(UNREADABLE))
    staged = parsed.select(
        "file_id", "status", "format", "alphabet", "fast", "units",
        fastq.exact_parse(F.when(needs_exact, F.col("raw"))).alias("exact"),
        first_bad(F.col("units")).alias("bad_at"),
    )
    unreadable = F.col("status") == F.lit(UNREADABLE)
    fq_error = F.when(unreadable, F.lit("file cannot be decompressed")).otherwise(F.col("exact.error"))
    fq_bad = F.when(unreadable, F.lit(1).cast("bigint")).otherwise(F.col("exact.bad_record"))
    fq_recs = F.coalesce(F.col("fast"), F.col("exact.records"))
    rejected = F.array(_record(
        disposition=F.lit("rejected"), reason=F.concat(F.lit("record "), fq_bad.cast("string"), F.lit(": "), fq_error)
    ))
    reads = F.transform(fq_recs, lambda r, i: _record(
        record_no=i + 1, name=fastq.read_name_of(r["header"]), description=r["header"], alphabet=F.lit("DNA"),
        sequence=r["sequence"], length=F.length(r["sequence"]), quality_scores=r["quality"], disposition=F.lit("kept"),
    ))
    fastq_rows = (
        F.when(fq_error.isNotNull(), rejected)
        .when(F.size(fq_recs) == 0, F.array(_record(disposition=F.lit("empty"))))
        .otherwise(reads)
    )

    def seq_row(u):
        kept = (F.col("bad_at") == 0) | (u["record_no"] < F.col("bad_at"))
        reason = (
            F.when(kept, F.lit(None).cast("string"))
            .when(unreadable, F.lit("file cannot be decompressed"))
            .when(u["record_no"] == F.col("bad_at"), F.lit("malformed record"))
            .otherwise(F.lit("after the first malformed record"))
        )
        return _record(
            record_no=u["record_no"], name=u["name"], description=u["description"],
            alphabet=canonical_label(F.col("alphabet")), sequence=cased_residues(u["residues"], F.col("alphabet")),
            length=F.length(u["residues"]), feature_table=u["table"],
            disposition=F.when(kept, F.lit("kept")).otherwise(F.lit("dropped")), reason=reason,
        )

    rows = F.when(fq, fastq_rows).otherwise(F.transform(F.col("units"), seq_row))
    target = F.when(fq, F.lit("reads")).otherwise(F.lit("sequences"))
    return staged.select("file_id", F.col("format"), target.alias("target"), F.inline(rows))


def features_from_records(records: DataFrame) -> DataFrame:
    """Lenient features of kept GenBank/EMBL record rows (``feature_table`` text)."""
    kept = records.filter((F.col("disposition") == F.lit("kept")) & F.col("format").isin(flatfile.GENBANK, flatfile.EMBL))
    exploded = kept.select(
        "file_id", "alphabet", "format", F.col("name").alias("reference_name"),
        F.explode(feature_chunks(F.col("feature_table"))).alias("chunk"),
    )
    parts = parse_feature_chunk(F.col("chunk"))
    located = exploded.select(
        "file_id", "alphabet", "format", "reference_name",
        parts["feature_type"].alias("feature_type"),
        L.parse_location(parts["location"]).alias("parsed"),
    )
    spans = F.col("parsed.spans")
    source = F.when(F.col("format") == F.lit(flatfile.GENBANK), F.lit(FEATURE_SOURCE[flatfile.GENBANK])).otherwise(
        F.lit(FEATURE_SOURCE[flatfile.EMBL])
    )
    return located.select(
        "reference_name",
        source.alias("source"),
        "feature_type",
        L.span_start(spans).alias("start"),
        L.span_end(spans).alias("end"),
        L.span_strand(spans).alias("strand"),
        F.lit(None).cast("string").alias("name"),
        "alphabet",
        "file_id",
        F.when(F.col("parsed.remote"), F.lit("remote location"))
        .when(L.has_gap(spans), F.lit("non-contiguous location"))
        .alias("reason"),
    )


def _counts(table: DataFrame, dispositions: dict[str, str]) -> DataFrame:
    aggs = [F.count_if(F.col("disposition") == F.lit(d)).alias(alias) for d, alias in dispositions.items()]
    return table.groupBy("file_id").agg(*aggs)


def ledger_from_tables(meta: DataFrame, dup_ids: DataFrame, reads: DataFrame, records: DataFrame) -> DataFrame:
    """One ledger row per landed file from the written tables' counts."""
    read_counts = _counts(reads, {"kept": "reads_kept", "rejected": "reads_rejected"})
    record_counts = _counts(records, {"kept": "recs_kept", "dropped": "recs_dropped"})
    dup = dup_ids.select("file_id", F.lit(True).alias("is_duplicate"))
    joined = meta.join(dup, "file_id", "left").join(read_counts, "file_id", "left").join(record_counts, "file_id", "left")
    is_dup = F.coalesce(F.col("is_duplicate"), F.lit(False))
    target = F.col("target")
    rk = F.coalesce(F.col("reads_kept"), F.lit(0)).cast("bigint")
    rejected = F.coalesce(F.col("reads_rejected"), F.lit(0)) > 0
    sk = F.coalesce(F.col("recs_kept"), F.lit(0)).cast("bigint")
    sd = F.coalesce(F.col("recs_dropped"), F.lit(0)).cast("bigint")
    status = (
        F.when(target.isNull(), F.lit("unroutable"))
        .when(is_dup, F.lit("duplicate"))
        .when(target == F.lit("reads"), F.when(rejected, F.lit("rejected")).otherwise(F.lit("loaded")))
        .when(sd == 0, F.lit("loaded"))
        .when(sk > 0, F.lit("partial"))
        .otherwise(F.lit("rejected"))
    )
    counted = target.isNotNull() & ~is_dup
    kept = F.when(counted, F.when(target == F.lit("reads"), F.when(rejected, F.lit(0)).otherwise(rk)).otherwise(sk))
    dropped = F.when(counted, F.when(target == F.lit("reads"), F.when(rejected, F.lit(None)).otherwise(F.lit(0))).otherwise(sd))
    out = joined.select(
        "file_id", "format", "alphabet", "target", status.alias("status"),
        kept.cast("bigint").alias("records_kept"), dropped.cast("bigint").alias("records_dropped"),
    )
    return out.select(*LEDGER_COLUMNS)


_SCHEMAS: dict = {}


def _schemas(spark: SparkSession) -> dict:
    if _SCHEMAS:
        return _SCHEMAS
    _SCHEMAS.update(_derive_schemas(spark))
    return _SCHEMAS


def _derive_schemas(spark: SparkSession) -> dict:
    empty = no_files(spark)
    tables = landed_record_rows(empty)
    meta = routed(empty)
    tables_schema = tables.select(*[c for c in tables.columns if c not in ("target", "disposition")], "target", "disposition").schema
    return {
        "copies": copy_keys(empty).schema,
        "tables": tables_schema,
        "features": features_from_records(tables).schema,
        "ledger": ledger_from_tables(meta, meta.select("file_id"), tables, tables).schema,
    }


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> DataFrame:
    """Write a table once (never over an existing one) and read it back with its schema."""
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if parts:
        df = df.select(*[c for c in df.columns if c not in parts], *parts)
        df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table written by an ingest, read with its known schema (empty tables included)."""
    schema = _schemas(spark).get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{out_dir}/{name}")


def ingest_files(spark: SparkSession, files: DataFrame, out_dir: str, *, earlier_copies: DataFrame | None = None) -> DataFrame:
    """Ingest ``files`` into ``out_dir`` (layout in the module doc); returns the ledger.

    ``earlier_copies`` holds the copy keys of files ingested before, so a copy of one of
    them is a duplicate here too.
    """
    meta = routed(files)
    keys = write_table(copy_keys(files), f"{out_dir}/copies")
    dups = duplicate_ids(keys, earlier_copies)
    loadable = filter_by_keys(files, dups, "file_id", "left_anti")

    tables = write_table(landed_record_rows(loadable), f"{out_dir}/tables", ["target", "disposition"])
    reads = tables.filter(F.col("target") == F.lit("reads"))
    records = tables.filter(F.col("target") == F.lit("sequences"))
    features = write_table(features_from_records(records), f"{out_dir}/features")
    write_table(features.filter(F.col("reason").isNotNull()), f"{out_dir}/feature_rejects")
    return write_table(ledger_from_tables(meta, dups, reads, records), f"{out_dir}/ledger")


READ_TABLE_COLUMNS = ("file_id", "record_no", "name", "description", "alphabet", "sequence", "length", "quality_scores")
SEQUENCE_TABLE_COLUMNS = ("file_id", "record_no", "format", "alphabet", "name", "description", "sequence", "length")


def table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A written table's rows as users see them (kept rows only, internal columns dropped).

    ``name`` is ``reads``, ``sequences``, ``quarantine`` (malformed FASTQ files and dropped
    sequence records, with reasons), ``features``, ``feature_rejects``, ``ledger`` or
    ``copies``.
    """
    if name == "quarantine":
        rows = read_table(spark, out_dir, "tables").filter(F.col("disposition").isin("rejected", "dropped"))
        return rows.select("file_id", "target", "disposition", "record_no", "name", "reason")
    if name in ("reads", "sequences"):
        rows = read_table(spark, out_dir, "tables").filter(
            (F.col("target") == F.lit(name)) & (F.col("disposition") == F.lit("kept"))
        )
        return rows.select(*(READ_TABLE_COLUMNS if name == "reads" else SEQUENCE_TABLE_COLUMNS))
    df = read_table(spark, out_dir, name)
    if name == "features":
        return df.drop("reason")
    return df


def ingest_flatfile_features(files: DataFrame) -> DataFrame:
    """Features of every landed GenBank and EMBL file of any alphabet, leniently.

    Records after a file's first malformed record contribute nothing; a feature with a
    gap or remote parts is kept with coordinates over its local parts (``reason`` says
    why it would be rejected). One scan of the landed bytes.
    """
    return features_from_records(sequence_unit_rows(files, (flatfile.GENBANK, flatfile.EMBL)))


def ingest_flatfiles(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Ingest every GenBank and EMBL file (copies included) into ``out_dir``.

    Writes ``sequences`` (partitioned by disposition), ``features`` with their alphabet and
    file_id, ``feature_rejects`` (non-contiguous or remote features with the reason) and
    ``file_counts`` (records kept and dropped per file). Returns the features.
    """
    units = sequence_unit_rows(files, (flatfile.GENBANK, flatfile.EMBL))
    records = write_table(units, f"{out_dir}/sequences", "disposition")
    features = write_table(features_from_records(records), f"{out_dir}/features")
    write_table(
        features.filter(F.col("reason").isNotNull()).select("file_id", "reference_name", "feature_type", "reason"),
        f"{out_dir}/feature_rejects",
    )
    write_table(_counts(records, {"kept": "records_kept", "dropped": "records_dropped"}), f"{out_dir}/file_counts")
    return features.select(*INGEST_FEATURE_COLUMNS)
