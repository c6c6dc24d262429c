"""GenBank and EMBL loaders: landed flat files to ``sequences`` and ``features`` rows.

A file is cut at its ``//`` lines. Each ended text, plus a non-blank unended tail, is a
record unit; text before the ``LOCUS`` (GenBank) or ``ID`` (EMBL) line is skipped. A unit
is malformed when it is unended, has no header line, holds an invalid UTF-8 byte or an
illegal residue, or its residue count differs from the declared length (``CONTIG`` /
``CO`` records, which carry no residues, excepted). Files keep their records before the
first malformed one.

The feature table (GenBank lines from ``FEATURES`` to ``ORIGIN``/``CONTIG``; EMBL ``FT``
lines with the code blanked) is split at lines whose key starts in column 6. A feature's
location runs up to its first qualifier line and is parsed by
``seqframe.functions.locations``. ``feature_qualifiers`` reads what follows.

Plan: Scan -> Project (decode, split, parse per unit) -> Generate [-> Generate]. No shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions import alphabets as A
from seqframe.functions import locations as L
from seqframe.functions.codecs import holds_invalid_utf8
from seqframe.operators.stringency import LENIENT, STRICT, enforce
from seqframe.sources.landing import decoded, select_files
from seqframe.sources.units import STOP, apply_policy, is_blank, unreadable

GENBANK = "genbank"
EMBL = "embl"
FEATURE_SOURCE = {GENBANK: "GenBank", EMBL: "EMBL"}
SEQUENCE_COLUMNS = ("name", "description", "alphabet", "sequence", "length")
FEATURE_COLUMNS = ("reference_name", "source", "feature_type", "start", "end", "strand", "name")


def flatfile_units(text: Column) -> Column:
    """Array of ``struct(text, ended)``: texts closed by a '//' line, plus a non-blank tail.

    The split is referenced only outside the lambdas: an outer expression used inside a
    lambda is evaluated once per element, which would re-split the file for every record.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), r"(?dm)^//[ \t]*$\n?")
    closed = F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1), lambda u: F.struct(u.alias("text"), F.lit(True).alias("ended"))
    )
    tail = F.filter(
        F.array(F.struct(F.element_at(pieces, -1).alias("text"), F.lit(False).alias("ended"))),
        lambda x: ~is_blank(x["text"]),
    )
    lost = F.array(F.struct(F.lit("").alias("text"), F.lit(False).alias("ended")))
    return F.when(unreadable(), lost).otherwise(F.concat(closed, tail))


def _joined_lines(lines: Column) -> Column:
    """Trim each line, drop empty ones, join by one space; null when nothing is left."""
    trimmed = F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != F.lit(""))
    return F.nullif(F.array_join(trimmed, " "), F.lit(""))


def _either(is_genbank: Column, genbank: Column, embl: Column) -> Column:
    return F.when(is_genbank, genbank).otherwise(embl)


def parse_flatfile_units(units: Column, fmt: Column, alphabet: Column | None) -> Column:
    """Parse ``struct(text, ended)`` units of GenBank or EMBL text into record structs.

    ``fmt`` ('genbank' / 'embl') and ``alphabet`` (canonical label) are columns or
    literals; with literals Catalyst folds the format choice away. With ``alphabet`` None
    there is no alphabet check and no t-to-u mapping (used by the truncation report).
    The parse is a chain of ``transform`` stages, each computing every field once from
    the previous stage's struct (lambdas get no common-subexpression elimination).
    """
    gb = fmt == F.lit(GENBANK)
    located = F.transform(
        units,
        lambda u, i: F.struct(
            (i + 1).cast("bigint").alias("record_no"),
            u["ended"].alias("ended"),
            u["text"].alias("text"),
            _either(gb, F.regexp_instr(u["text"], F.lit(r"(?dm)^LOCUS")), F.regexp_instr(u["text"], F.lit(r"(?dm)^ID[ \t]"))).alias("at"),
        ),
    )
    cut = F.transform(
        located,
        lambda x: F.struct(
            x["record_no"].alias("record_no"),
            x["ended"].alias("ended"),
            (x["at"] > 0).alias("has_header"),
            holds_invalid_utf8(x["text"]).alias("bad_utf8"),
            F.when(x["at"] > 0, F.substring(x["text"], x["at"], 2147483647)).otherwise(F.lit("")).alias("rec"),
        ),
    )

    def ft_lines(rec):
        return F.regexp_extract_all(rec, F.lit(r"(?dm)^FT([^\n]*)"), 1)

    sections = F.transform(
        cut,
        lambda x: F.struct(
            x["record_no"].alias("record_no"),
            x["ended"].alias("ended"),
            x["has_header"].alias("has_header"),
            x["bad_utf8"].alias("bad_utf8"),
            _either(gb, F.regexp_extract(x["rec"], r"^LOCUS([^\n]*)", 1), F.regexp_extract(x["rec"], r"^ID([^\n]*)", 1)).alias("head"),
            _either(
                gb,
                F.split(F.regexp_extract(x["rec"], r"(?dm)^DEFINITION([^\n]*(?:\n[ \t]+[^\n]*)*)", 1), "\n"),
                F.regexp_extract_all(x["rec"], F.lit(r"(?dm)^DE(?![^ \t\n])([^\n]*)"), 1),
            ).alias("desc_lines"),
            _either(gb, x["rec"].rlike(r"(?dm)^CONTIG"), x["rec"].rlike(r"(?dm)^CO[ \t]")).alias("no_residues"),
            _either(gb, F.regexp_extract(x["rec"], r"(?dms)^ORIGIN[^\n]*(.*)", 1), F.regexp_extract(x["rec"], r"(?dms)^SQ[^\n]*(.*)", 1)).alias("block"),
            _either(
                gb,
                F.regexp_extract(x["rec"], r"(?dms)^FEATURES[^\n]*\n(.*?)(?:^\S|\z)", 1),
                F.array_join(F.transform(ft_lines(x["rec"]), lambda line: F.concat(F.lit("  "), line)), "\n"),
            ).alias("table"),
        ),
    )

    def residues_of(x):
        stripped = F.regexp_replace(x["block"], r"[\d\s]+", "")
        if alphabet is not None:
            stripped = F.when(alphabet == F.lit(A.RNA), F.translate(stripped, "tT", "uU")).otherwise(stripped)
        return F.when(x["no_residues"], F.lit("")).otherwise(stripped)

    fields = F.transform(
        sections,
        lambda x: F.struct(
            x["record_no"].alias("record_no"),
            x["ended"].alias("ended"),
            x["has_header"].alias("has_header"),
            x["bad_utf8"].alias("bad_utf8"),
            x["no_residues"].alias("no_residues"),
            _either(
                gb,
                F.nullif(F.regexp_extract(x["head"], r"^\s*(\S+)", 1), F.lit("")),
                F.nullif(F.replace(F.regexp_extract(x["head"], r"^\s*(\S+)", 1), F.lit(";"), F.lit("")), F.lit("")),
            ).alias("name"),
            F.nullif(
                _either(gb, F.regexp_extract(x["head"], r"(\d+)\s+(?:bp|aa)\b", 1), F.regexp_extract(x["head"], r"(\d+)\s+(?:BP|AA)\.", 1)),
                F.lit(""),
            ).try_cast("bigint").alias("declared"),
            _joined_lines(x["desc_lines"]).alias("description"),
            residues_of(x).alias("residues"),
            x["table"].alias("table"),
        ),
    )

    def judged(x):
        count = F.length(x["residues"]).cast("bigint")
        length_wrong = ~x["no_residues"] & (x["declared"].isNull() | (count != x["declared"]))
        bad = unreadable() | ~x["ended"] | ~x["has_header"] | x["bad_utf8"] | length_wrong
        if alphabet is not None:
            bad = bad | A.has_illegal_symbol_by(x["residues"], alphabet)
        return F.struct(
            x["record_no"].alias("record_no"),
            bad.alias("bad"),
            x["ended"].alias("ended"),
            x["has_header"].alias("has_header"),
            x["no_residues"].alias("no_residues"),
            x["name"].alias("name"),
            x["declared"].alias("declared"),
            x["description"].alias("description"),
            x["residues"].alias("residues"),
            count.alias("residue_count"),
            x["table"].alias("table"),
        )

    return F.transform(fields, judged)


def parsed_flatfiles(files: DataFrame, fmt: str, alphabet: str | None) -> DataFrame:
    """One row per landed file of ``fmt`` (and ``alphabet``) with its parsed ``units``."""
    key = None if alphabet is None else A.normalize_key(alphabet)
    chosen = decoded(select_files(files, fmt, key))
    units = parse_flatfile_units(flatfile_units(F.col("text")), F.lit(fmt), None if key is None else F.lit(key))
    return chosen.select("file_id", "file_name", "landed_at", "status", units.alias("units"))


def flatfile_records(files: DataFrame, fmt: str, alphabet: str, *, on_malformed: str = STOP) -> DataFrame:
    """Kept records with ``file_id``, ``record_no`` and the raw feature ``table`` text."""
    key = A.normalize_key(alphabet)
    parsed = parsed_flatfiles(files, fmt, key)
    kept = parsed.select("file_id", F.inline(apply_policy(F.col("units"), on_malformed, fmt)))
    return kept.select(
        "file_id",
        "record_no",
        "name",
        "description",
        F.lit(key).alias("alphabet"),
        A.residue_case(F.col("residues"), key).alias("sequence"),
        F.col("residue_count").alias("length"),
        "table",
    )


def read_flatfile(files: DataFrame, fmt: str, alphabet: str, *, on_malformed: str = STOP) -> DataFrame:
    """Sequences of the kept records of ``fmt`` files, features dropped."""
    return flatfile_records(files, fmt, alphabet, on_malformed=on_malformed).select(*SEQUENCE_COLUMNS)


def feature_chunks(table: Column) -> Column:
    """Split a GenBank-layout feature table into one text per feature."""
    chunks = F.split(table, r"\n(?= {5}\S)")
    return F.filter(chunks, lambda c: c.rlike(r"^ {5}\S"))


def parse_feature_chunk(chunk: Column) -> dict[str, Column]:
    key = F.regexp_extract(chunk, r"^ {5}(\S+)", 1)
    location = F.regexp_replace(F.regexp_extract(chunk, r"^ {5}\S+([^/]*)", 1), r"\s+", "")
    return {"feature_type": key, "location": location}


def flatfile_features(
    files: DataFrame, fmt: str, alphabet: str, *, stringency: str = STRICT, on_malformed: str = STOP
) -> DataFrame:
    """Features of the kept records, one row per feature, with ``file_id`` and flags.

    Columns: the feature layout plus ``file_id``, ``record_no``, ``feature_no`` (0-based),
    ``location`` and ``reason`` ('remote location' or 'non-contiguous location', else null).
    ``stringency`` applies to ``reason``: strict fails the job, lenient and silent keep the
    feature with coordinates over its local parts.
    """
    records = flatfile_records(files, fmt, alphabet, on_malformed=on_malformed)
    exploded = records.select(
        "file_id",
        "record_no",
        F.col("name").alias("reference_name"),
        F.posexplode(feature_chunks(F.col("table"))).alias("feature_no", "chunk"),
    )
    parts = parse_feature_chunk(F.col("chunk"))
    located = exploded.select(
        "file_id",
        "record_no",
        "feature_no",
        "reference_name",
        parts["feature_type"].alias("feature_type"),
        parts["location"].alias("location"),
    ).withColumn("parsed", L.parse_location(F.col("location")))
    spans = F.col("parsed.spans")
    reason = (
        F.when(F.col("parsed.remote"), F.lit("remote location"))
        .when(L.has_gap(spans), F.lit("non-contiguous location"))
    )
    features = located.select(
        "file_id",
        "record_no",
        "feature_no",
        "reference_name",
        F.lit(FEATURE_SOURCE[fmt]).alias("source"),
        "feature_type",
        L.span_start(spans).alias("start"),
        L.span_end(spans).alias("end"),
        L.span_strand(spans).alias("strand"),
        F.lit(None).cast("string").alias("name"),
        "location",
        reason.alias("reason"),
    )
    context = F.concat_ws(" ", F.lit("entry"), F.coalesce(F.col("reference_name"), F.lit("?")), F.lit("location"), F.col("location"))
    return enforce(features, F.col("reason"), stringency, f"{fmt} features", drop=False, context=context)


def read_flatfile_features(files: DataFrame, fmt: str, alphabet: str, *, stringency: str = STRICT) -> DataFrame:
    """Feature rows of ``fmt`` files in the features layout (strict by default)."""
    return flatfile_features(files, fmt, alphabet, stringency=stringency).select(*FEATURE_COLUMNS)


#: A qualifier: from a line that starts with '/' up to the next such line outside double quotes.
QUALIFIER = r'''\n[ \t]*+/((?:[^"\n]++|"[^"]*+(?:"|\z)|\n(?![ \t]*+/))*+)'''


def _qualifier(text: Column) -> Column:
    """Key and value of a qualifier's text after '/'."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t")))
    key = F.substring_index(lines[0], "=", 1)
    value = F.substring(F.array_join(lines, " "), F.length(key) + 2, F.length(text))
    value = F.regexp_replace(F.regexp_replace(F.btrim(value, F.lit(" \t")), r'^"', ""), r'"\z', "")
    value = F.replace(value, F.lit('""'), F.lit('"'))
    value = F.when(key == "translation", F.regexp_replace(value, r"\s+", "")).otherwise(value)
    return F.struct(key.alias("key"), F.when(lines[0].contains("="), value).alias("value"))


def feature_qualifiers(records: DataFrame) -> DataFrame:
    """The qualifiers of each feature, such as gene, note and translation, one row each, repeats kept.

    ``records`` has ``file_id``, ``record_no``, ``name`` and the raw feature ``table``. Features are
    numbered from 0 within their record, qualifiers from 1 within their feature. A value loses its
    outer quotes and its line breaks, a translation all white space; a key without '=' has none.
    """
    chunks = records.select("file_id", "record_no", F.col("name").alias("reference_name"), F.posexplode(feature_chunks(F.col("table"))).alias("feature_index", "chunk"))
    found = chunks.select(
        "file_id", "record_no", "feature_index", "reference_name", parse_feature_chunk(F.col("chunk"))["feature_type"].alias("feature_type"),
        F.posexplode(F.regexp_extract_all("chunk", F.lit(QUALIFIER), 1)).alias("qualifier_no", "text"))
    return found.select(
        "file_id", "record_no", "feature_index", (F.col("qualifier_no") + 1).alias("qualifier_no"), "reference_name", "feature_type",
        F.inline(F.array(_qualifier(F.col("text")))))


__all__ = [
    "GENBANK",
    "EMBL",
    "LENIENT",
    "STRICT",
    "flatfile_records",
    "flatfile_features",
    "read_flatfile",
    "read_flatfile_features",
    "parsed_flatfiles",
]
