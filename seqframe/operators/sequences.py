"""Sequences: conversions between record models, validation and residue statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions import alphabets as A
from seqframe.operators.stringency import LENIENT, enforce

SEQUENCE_COLUMNS = ("name", "description", "alphabet", "sequence", "length")
VALIDATE_REASONS = ("unknown alphabet", "null sequence", "illegal symbol")


def plain_to_sequences(plain: DataFrame, *, stringency: str = LENIENT) -> DataFrame:
    """Plain FASTA records (name, alphabet, sequence, annotation map) to sequences.

    The description comes from the ``description_line`` property; an unknown alphabet
    label becomes null and the row is kept (strict fails instead).
    """
    all_null = F.col("name").isNull() & F.col("alphabet").isNull() & F.col("sequence").isNull() & F.col("annotation").isNull()
    rows = plain.filter(~all_null)
    canonical = A.canonical_alphabet(F.col("alphabet"))
    rows = enforce(rows, F.when(canonical.isNull(), F.lit("unknown alphabet")), stringency, "plain_to_sequences", drop=False)
    return rows.select(
        F.col("name"),
        F.try_element_at(F.col("annotation"), F.lit("description_line")).alias("description"),
        canonical.alias("alphabet"),
        F.col("sequence"),
        F.length("sequence").cast("bigint").alias("length"),
    )


def annotated_to_sequences(annotated: DataFrame, *, stringency: str = LENIENT) -> DataFrame:
    """Annotated entries to sequences, features dropped; unknown alphabets become null."""
    canonical = A.canonical_alphabet(F.col("alphabet"))
    rows = enforce(annotated, F.when(canonical.isNull(), F.lit("unknown alphabet")), stringency, "annotated_to_sequences", drop=False)
    return rows.select(
        "name",
        "description",
        canonical.alias("alphabet"),
        "sequence",
        F.length("sequence").cast("bigint").alias("length"),
    )


def illegal_symbol(sequence: Column, alphabet: Column) -> Column:
    """True when the sequence holds a symbol outside its canonical alphabet's set."""
    return (
        F.when(alphabet == F.lit(A.DNA), sequence.rlike(A.ILLEGAL_DNA))
        .when(alphabet == F.lit(A.RNA), sequence.rlike(A.ILLEGAL_RNA))
        .when(alphabet == F.lit(A.PROTEIN), sequence.rlike(A.ILLEGAL_PROTEIN))
    )


def validation_reason(sequence: Column, alphabet: Column) -> Column:
    return (
        F.when(~F.coalesce(alphabet.isin(*A.CANONICAL), F.lit(False)), F.lit("unknown alphabet"))
        .when(sequence.isNull(), F.lit("null sequence"))
        .when(illegal_symbol(sequence, alphabet), F.lit("illegal symbol"))
    )


def sequences_with_reason(sequences: DataFrame) -> DataFrame:
    return sequences.withColumn("reason", validation_reason(F.col("sequence"), F.col("alphabet")))


def validated_sequences(sequences: DataFrame, *, stringency: str = LENIENT) -> DataFrame:
    """Sequences checked against their alphabet, as plain records (description kept).

    Protein gets the alphabet with the stop symbol ('PROTEIN-TERM'); nucleotides are
    lower-cased, proteins upper-cased; ``annotation`` maps 'description_line' to the
    description when there is one.
    """
    checked = enforce(sequences_with_reason(sequences), F.col("reason"), stringency, "validate_sequences")
    alphabet = F.col("alphabet")
    annotation = F.when(
        F.col("description").isNotNull(), F.create_map(F.lit("description_line"), F.col("description"))
    ).otherwise(F.create_map().cast("map<string,string>"))
    return checked.select(
        "name",
        F.when(alphabet == F.lit(A.PROTEIN), F.lit(A.PROTEIN_TERM)).otherwise(alphabet).alias("alphabet"),
        F.when(alphabet == F.lit(A.PROTEIN), F.upper("sequence")).otherwise(F.lower("sequence")).alias("sequence"),
        annotation.alias("annotation"),
        F.col("description"),
    )


def validate_sequences(sequences: DataFrame, *, stringency: str = LENIENT) -> DataFrame:
    """Valid sequences as plain records: name, alphabet, sequence, annotation."""
    return validated_sequences(sequences, stringency=stringency).select("name", "alphabet", "sequence", "annotation")


def fasta_header(name: Column, description: Column) -> Column:
    """FASTA header: the description alone if its first token is the name, else both."""
    first_token = F.regexp_extract(description, r"^\s*(\S*)", 1)
    return (
        F.when(description.isNull(), name)
        .when(first_token == name, description)
        .otherwise(F.concat(name, F.lit(" "), description))
    )


def wrap_residues(sequence: Column, width: int = 60) -> Column:
    """Residues in lines of ``width``, each ended by a newline; empty gives ''."""
    wrapped = F.regexp_replace(sequence, f"(.{{{width}}})", "$1\n")
    tail = F.when((F.length(sequence) % width) != 0, F.lit("\n")).otherwise(F.lit(""))
    return F.concat(wrapped, tail)


def fasta_text(name: Column, description: Column, sequence: Column) -> Column:
    return F.concat(F.lit(">"), fasta_header(name, description), F.lit("\n"), wrap_residues(sequence))


def normalize_alphabets(plain: DataFrame, annotated: DataFrame) -> DataFrame:
    """Each raw alphabet label (null included) with its canonical value and row counts."""
    labels = plain.select(F.col("alphabet").alias("label"), F.lit(1).alias("p"), F.lit(0).alias("a")).unionByName(
        annotated.select(F.col("alphabet").alias("label"), F.lit(0).alias("p"), F.lit(1).alias("a"))
    )
    counted = labels.groupBy("label").agg(
        F.sum("p").cast("bigint").alias("n_plain"), F.sum("a").cast("bigint").alias("n_annotated")
    )
    return counted.select("label", A.canonical_alphabet(F.col("label")).alias("canonical"), "n_plain", "n_annotated")


def attach_alphabet_symbols(sequences: DataFrame) -> DataFrame:
    """Add each row's legal symbols; PROTEIN resolves to the set without the stop symbol.

    The lookup is a three-way CASE expression rather than a join, so no exchange or
    broadcast is planned.
    """
    a = F.col("alphabet")
    symbols = (
        F.when(a == F.lit(A.DNA), F.lit(A.DNA_SYMBOLS))
        .when(a == F.lit(A.RNA), F.lit(A.RNA_SYMBOLS))
        .when(a == F.lit(A.PROTEIN), F.lit(A.PROTEIN_SYMBOLS))
    )
    return sequences.select(*SEQUENCE_COLUMNS, symbols.alias("symbols"))


def _count_of(s: Column, letter: str) -> Column:
    return (F.length(s) - F.length(F.replace(s, F.lit(letter), F.lit("")))).cast("bigint")


def base_composition(sequences: DataFrame) -> DataFrame:
    """Residue composition and GC share of DNA and RNA sequences, per alphabet."""
    rows = sequences.filter(F.col("alphabet").isin(A.DNA, A.RNA) & F.col("sequence").isNotNull())
    s = F.lower(F.col("sequence"))
    per_row = rows.select(
        "alphabet",
        F.length(s).cast("bigint").alias("n_residues"),
        *[_count_of(s, x).alias(f"n_{x}") for x in "acgtun"],
    )
    sums = per_row.groupBy("alphabet").agg(
        F.count(F.lit(1)).alias("n_sequences"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_residues", "n_a", "n_c", "n_g", "n_t", "n_u", "n_n")],
    )
    bases = F.col("n_a") + F.col("n_c") + F.col("n_g") + F.col("n_t") + F.col("n_u")
    return sums.select(
        "alphabet",
        "n_sequences",
        "n_residues",
        "n_a",
        "n_c",
        "n_g",
        "n_t",
        "n_u",
        "n_n",
        (F.col("n_residues") - bases - F.col("n_n")).alias("n_other"),
        F.when(bases > 0, (F.col("n_g") + F.col("n_c")) / bases).alias("gc_fraction"),
    )


def duplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Residue strings (case ignored) held under two or more distinct names.

    Residues are grouped on the SHA-256 digest and length of their lower-cased form, so
    multi-megabase sequences are not shuffled.
    """
    s = F.col("sequence")
    rows = sequences.filter(s.isNotNull() & (F.length(s) > 0)).select(
        F.sha2(F.lower(s), 256).alias("digest"), F.length(s).cast("bigint").alias("length"), "name"
    )
    per_name = rows.groupBy("digest", "length", "name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy("digest", "length").agg(
        F.min("name").alias("representative"),
        F.count("name").alias("n_names"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return grouped.filter(F.col("n_names") >= 2).select("representative", "n_names", "n_rows", "length")


def illegal_residue_report(sequences: DataFrame) -> DataFrame:
    """Sequences breaking their alphabet: first illegal symbol, its position, and the count."""
    rows = sequences.filter(F.col("alphabet").isin(*A.CANONICAL) & F.col("sequence").isNotNull())
    s, a = F.col("sequence"), F.col("alphabet")

    def by_alphabet(fn):
        return (
            F.when(a == F.lit(A.DNA), fn(A.ILLEGAL_DNA))
            .when(a == F.lit(A.RNA), fn(A.ILLEGAL_RNA))
            .otherwise(fn(A.ILLEGAL_PROTEIN))
        )

    position = by_alphabet(lambda p: F.regexp_instr(s, F.lit(p)))
    n_illegal = by_alphabet(lambda p: F.length(s) - F.length(F.regexp_replace(s, p, "")))
    found = rows.select("name", "alphabet", "sequence", position.cast("bigint").alias("position"), n_illegal.cast("bigint").alias("n_illegal"))
    return found.filter(F.col("position") > 0).select(
        "name", "alphabet", "position", F.substring(F.col("sequence"), F.col("position").cast("int"), F.lit(1)).alias("symbol"), "n_illegal"
    )


def gc_windows(sequences: DataFrame, window: int = 1000, step: int = 500, margin: float = 0.1) -> DataFrame:
    """GC share of sliding windows along each row's ``sequence``, after the row's other columns.

    A window starts at every ``step`` characters, of which ``window`` must be a multiple; the first to
    reach the end is the last. ``outlier`` tells whether its share differs from the whole sequence's by
    more than ``margin``. Each sequence is cut into steps once, and windows are sums over steps. A null
    sequence counts as empty, and an empty one has a single window; shares without a base are null.
    """
    if window % step:
        raise ValueError("window must be a multiple of step")
    blocks = F.regexp_extract_all(F.coalesce("sequence", F.lit("")), F.lit(f"(?s).{{1,{step}}}"), 0)
    without = lambda text, letters: F.length(text) - F.length(F.translate(text, letters, ""))
    counts = F.transform(blocks, lambda b: F.struct(
        F.length(b).cast("long").alias("size"), without(b, "gcGC").cast("long").alias("gc"), without(b, "acgtuACGTU").cast("long").alias("called")))
    total = lambda blocks, field: F.aggregate(blocks, F.lit(0).cast("long"), lambda sum_, b: sum_ + b[field])
    share = lambda gc, called: F.when(called > 0, gc / called)
    others = [c for c in sequences.columns if c != "sequence"]
    counted = sequences.select(*others, counts.alias("blocks"))
    whole = share(total(F.col("blocks"), "gc"), total(F.col("blocks"), "called")).alias("entry_gc_fraction")
    last = F.greatest(F.size("blocks") - window // step, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("blocks", i + 1, window // step))
    rows = counted.select(*others, whole, F.posexplode(windows).alias("at", "part"))
    start, part = F.col("at").cast("long") * step, F.col("part")
    rows = rows.select(
        *others, start.alias("window_start"), (start + total(part, "size")).alias("window_end"), total(part, "called").alias("n_called"),
        total(part, "gc").alias("gc"), "entry_gc_fraction")
    rows = rows.withColumn("gc_fraction", share(F.col("gc"), F.col("n_called")))
    return rows.select(
        *others, "window_start", "window_end", "n_called", "gc_fraction", "entry_gc_fraction",
        (F.abs(F.col("gc_fraction") - F.col("entry_gc_fraction")) > margin).alias("outlier"))
