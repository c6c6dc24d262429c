"""Features: unnesting annotated entries, and interval analytics on catalog entries.

Features are unnested with ``posexplode`` of the features array alone, so an entry's
residues are never copied per feature; where residues are needed (``feature_sequences``)
the substrings are cut inside the entry's row before the explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions import alphabets as A
from seqframe.functions import locations as L
from seqframe.operators.catalog import latest_entries
from seqframe.operators.scans import chunked, running_count, running_max, running_sum
from seqframe.operators.stringency import LENIENT, enforce

FEATURE_COLUMNS = ("reference_name", "source", "feature_type", "start", "end", "strand", "name")
STRAND_TOKENS = ("+", "-", ".", "?")


def _term_or_plain(term: Column, plain: Column) -> Column:
    return F.coalesce(F.nullif(term, F.lit("ANY")), plain)


def feature_reason(feature: Column) -> Column:
    """Why a feature element cannot convert: a gap between its spans, or a bad strand token."""
    spans = feature["spans"]
    lo_hi = F.transform(F.coalesce(spans, F.array().cast("array<struct<min:bigint,max:bigint>>")),
                        lambda s: F.struct(s["min"].alias("lo"), s["max"].alias("hi")))
    token = feature["strand_token"]
    return (
        F.when(L.has_gap(lo_hi), F.lit("non-contiguous location"))
        .when(token.isNotNull() & ~token.isin(*STRAND_TOKENS), F.lit("unknown strand token"))
    )


def exploded_features(entries: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per feature element with its 0-based ``feature_index`` and converted fields."""
    exploded = entries.select(
        *keep, F.col("name").alias("reference_name"), F.posexplode("features").alias("feature_index", "f")
    )
    f = F.col("f")
    spans = f["spans"]
    has_spans = spans.isNotNull() & (F.size(spans) > 0)
    return exploded.select(
        *keep,
        "reference_name",
        F.col("feature_index").cast("int").alias("feature_index"),
        _term_or_plain(f["source_term"], f["source"]).alias("source"),
        _term_or_plain(f["type_term"], f["type"]).alias("feature_type"),
        F.when(has_spans, F.array_min(spans["min"]) - F.lit(1)).cast("bigint").alias("start"),
        F.when(has_spans, F.array_max(spans["max"])).cast("bigint").alias("end"),
        L.strand_from_token(f["strand_token"]).alias("strand"),
        f["name"].alias("name"),
        feature_reason(f).alias("reason"),
    )


def annotated_to_features(annotated: DataFrame, *, stringency: str = LENIENT) -> DataFrame:
    """Unnest annotated entries into features (0-based half-open coordinates).

    Not strict, a non-contiguous feature keeps its envelope and an unknown strand token
    gives a null strand; strict fails on either.
    """
    rows = exploded_features(annotated)
    return enforce(rows, F.col("reason"), stringency, "annotated_to_features", drop=False).select(*FEATURE_COLUMNS)


def catalog_features(annotated: DataFrame) -> DataFrame:
    """Features of the newest entry per name, with ``feature_index``."""
    return exploded_features(latest_entries(annotated)).withColumnRenamed("reference_name", "entry")


def features_per_record(annotated: DataFrame) -> DataFrame:
    feats = catalog_features(annotated)
    both = F.col("start").isNotNull() & F.col("end").isNotNull()
    return feats.groupBy(F.col("entry").alias("name"), "feature_type").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.coalesce(F.sum(F.when(both, F.col("end") - F.col("start"))), F.lit(0)).cast("bigint").alias("total_length"),
        F.count_if(F.col("strand") == F.lit(L.REVERSE)).alias("n_reverse"),
    )


def _interval_features(annotated: DataFrame) -> DataFrame:
    feats = catalog_features(annotated)
    return feats.filter(
        ~F.coalesce(F.col("feature_type") == F.lit("source"), F.lit(False))
        & F.col("start").isNotNull()
        & F.col("end").isNotNull()
    ).select("entry", "feature_index", "start", "end")


def overlapping_features(annotated: DataFrame) -> DataFrame:
    """Every pair of non-source features of a catalog entry whose intervals overlap.

    Exact and output-sized, with no all-pairs step: features are ranked by (start,
    index) within their entry, and for each feature the number of features starting
    before its end is counted (a running sum over start and end events, ends first at
    equal positions). Its overlapping successors are exactly the ranks between its own
    rank and that count; that range is exploded and resolved with an equi-join on the
    unique (entry, rank). Both counts are skew-safe scans (``seqframe.operators.scans``).
    """
    feats = _interval_features(annotated).filter(F.col("end") > F.col("start"))
    order = ["start", "feature_index"]
    ranked = running_count(chunked(feats, ["entry"], order), ["entry"], order, "rank").select(
        "entry", "feature_index", "start", "end", "rank"
    )
    starts = ranked.select("entry", F.col("start").alias("pos"), F.lit(1).alias("kind"), "feature_index")
    ends = ranked.select("entry", F.col("end").alias("pos"), F.lit(0).alias("kind"), "feature_index")
    ev_order = ["pos", "kind", "feature_index"]
    events = chunked(starts.unionByName(ends), ["entry"], ev_order)
    counted = running_sum(events, ["entry"], ev_order, F.col("kind"), "n_started")
    reach = counted.filter(F.col("kind") == 0).select("entry", "feature_index", F.col("n_started").alias("last"))
    spans = ranked.join(reach, ["entry", "feature_index"]).filter(F.col("last") > F.col("rank"))
    partners = spans.select(
        "entry",
        F.col("feature_index").alias("i_index"),
        F.col("end").alias("i_end"),
        F.explode(F.sequence(F.col("rank") + 1, F.col("last"))).alias("rank"),
    )
    others = ranked.select(
        "entry", "rank", F.col("feature_index").alias("j_index"), F.col("start").alias("j_start"), F.col("end").alias("j_end")
    )
    pairs = partners.join(others, ["entry", "rank"])
    return pairs.select(
        F.col("entry").alias("name"),
        F.least("i_index", "j_index").cast("int").alias("feature_i"),
        F.greatest("i_index", "j_index").cast("int").alias("feature_j"),
        (F.least("i_end", "j_end") - F.col("j_start")).cast("bigint").alias("overlap_length"),
    )


def feature_loci(annotated: DataFrame) -> DataFrame:
    """Overlapping or touching non-source features of each entry merged into loci.

    In start order, a feature opens a new locus when its start exceeds the greatest end
    seen before it in its entry; each feature then belongs to the latest locus opened at
    or before it. Both steps are skew-safe running maxima (``seqframe.operators.scans``),
    so an entry with a very large share of the features is spread over many tasks.
    """
    order = ["start", "end", "feature_index"]
    rows = chunked(_interval_features(annotated), ["entry"], order)
    reached = running_max(rows, ["entry"], order, F.col("end"), "reach")
    opened = reached.withColumn(
        "opens", F.when(F.col("reach").isNull() | (F.col("start") > F.col("reach")), F.col("start"))
    )
    assigned = running_max(opened, ["entry"], order, F.col("opens"), "locus", inclusive=True)
    return assigned.groupBy(F.col("entry").alias("name"), "locus").agg(
        F.min("start").alias("locus_start"),
        F.max("end").alias("locus_end"),
        F.count(F.lit(1)).alias("n_features"),
    ).drop("locus")


def feature_coverage_by_record(annotated: DataFrame) -> DataFrame:
    """Residues under at least one non-source feature, per (name, version).

    The row per (name, version) is the latest loaded, ties broken by the greatest
    sequence. Spans (1-based, closed) are clipped to the sequence and their union is
    measured with a sweep in start order: each span adds the positions beyond the
    furthest end seen before it. The sweep is a skew-safe running maximum, and the sum
    of the gains is a partially aggregated ``groupBy``.
    """
    chosen = latest_entries(annotated, key=("name", "version"))
    non_source = F.filter("features", lambda f: ~F.coalesce(f["type"] == F.lit("source"), F.lit(False)))
    empty_spans = F.array().cast("array<struct<min:bigint,max:bigint>>")
    spans = chosen.select(
        "name",
        "version",
        F.length("sequence").cast("bigint").alias("length"),
        F.coalesce(F.size(non_source), F.lit(0)).cast("bigint").alias("n_features"),
        F.explode_outer(F.flatten(F.transform(non_source, lambda f: F.coalesce(f["spans"], empty_spans)))).alias("s"),
    )
    lo = F.greatest(F.col("s.min"), F.lit(1))
    hi = F.least(F.col("s.max"), F.col("length"))
    # greatest/least skip nulls, so test the raw bounds before clipping.
    valid = F.col("s.min").isNotNull() & F.col("s.max").isNotNull() & (lo <= hi)
    clipped = spans.select("name", "version", "length", "n_features", F.when(valid, lo).alias("lo"), F.when(valid, hi).alias("hi"))
    keys, order = ["name", "version"], ["lo", "hi"]
    reached = running_max(chunked(clipped, keys, order), keys, order, F.col("hi"), "reach")
    reach = F.coalesce(F.col("reach"), F.lit(0))
    gain = F.when(F.col("lo").isNotNull(), F.greatest(F.lit(0), F.col("hi") - F.greatest(F.col("lo") - 1, reach))).otherwise(0)
    per_entry = reached.withColumn("gain", gain).groupBy("name", "version").agg(
        F.first("length").alias("length"),
        F.first("n_features").alias("n_features"),
        F.sum("gain").cast("bigint").alias("covered"),
    )
    return per_entry.select(
        "name",
        "version",
        "length",
        "n_features",
        "covered",
        F.when(F.col("length") > 0, F.col("covered") / F.col("length")).alias("coverage"),
    )


# Complement of each nucleotide symbol (IUPAC): a-t, c-g, r-y, k-m, b-v, d-h; s, w, n and '-' map to themselves.
COMPLEMENT_FROM = "acgtrykmbvdh"
COMPLEMENT_TO = "tgcayrmkvbhd"


def reverse_complement(residues: Column) -> Column:
    return F.reverse(F.translate(residues, COMPLEMENT_FROM, COMPLEMENT_TO))


def feature_sequences(annotated: DataFrame) -> DataFrame:
    """Residues under each in-bounds feature of the DNA catalog entries.

    The substrings are cut inside each entry's row (a ``transform`` over its features),
    then exploded, so the entry's full sequence is never copied per feature.
    """
    chosen = latest_entries(annotated).filter(A.canonical_alphabet(F.col("alphabet")) == F.lit(A.DNA))
    # Lower-case and measure the sequence once per entry: expressions inside the lambda
    # below are evaluated per feature.
    entries = chosen.select("name", "features", F.lower("sequence").alias("lc"))
    entries = entries.select("name", "features", "lc", F.length("lc").alias("n"))
    seq = F.col("lc")
    n = F.col("n")

    def cut(f, i):
        spans = f["spans"]
        has = spans.isNotNull() & (F.size(spans) > 0)
        start = F.when(has, F.array_min(spans["min"]) - F.lit(1))
        end = F.when(has, F.array_max(spans["max"]))
        strand = L.strand_from_token(f["strand_token"])
        ok = has & (start >= 0) & (start < end) & (end <= n)
        piece = F.when(ok, F.substring(seq, (start + 1).cast("int"), (end - start).cast("int")))
        residues = F.when(strand == F.lit(L.REVERSE), reverse_complement(piece)).otherwise(piece)
        return F.struct(
            i.cast("int").alias("feature_index"),
            _term_or_plain(f["type_term"], f["type"]).alias("feature_type"),
            strand.alias("strand"),
            ok.alias("ok"),
            residues.alias("residues"),
        )

    cut_rows = entries.select("name", F.explode(F.transform("features", cut)).alias("c"))
    return cut_rows.filter(F.col("c.ok")).select(
        "name", "c.feature_index", "c.feature_type", "c.strand", "c.residues"
    )


# The standard genetic code: amino acids of all codons in the order t, c, a, g of each letter; '*' is a stop.
CODON_LETTERS = "tcag"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


CODONS = {a + b + c: AMINO_ACIDS[16 * i + 4 * j + k] for i, a in enumerate(CODON_LETTERS) for j, b in enumerate(CODON_LETTERS) for k, c in enumerate(CODON_LETTERS)}


def translated(coding: Column) -> Column:
    """The protein that lower-case DNA codes for, from its first letter on; 'X' for an unclear codon."""
    code = F.create_map(*[F.lit(x) for pair in CODONS.items() for x in pair])
    codons = F.regexp_extract_all(coding, F.lit("(?s)..."), 0)
    return F.array_join(F.transform(codons, lambda c: F.coalesce(F.try_element_at(code, c), F.lit("X"))), "")


def coding_proteins(annotated: DataFrame) -> DataFrame:
    """The protein of each coding feature (``CDS``) of the nucleotide catalog entries, stops included.

    Spliced parts are joined in the order of their places. Features without a direction, without
    spans, or with one outside the sequence are left out. ``n_stops`` counts the stops.
    """
    label = A.canonical_alphabet(F.col("alphabet"))
    chosen = latest_entries(annotated).filter(label.isin(A.DNA, A.RNA) & F.col("sequence").isNotNull())
    entries = chosen.select("name", "features", "sequence", F.length("sequence").alias("n"))
    seq, n = F.col("sequence"), F.col("n")

    def cut(f, i):
        spans = F.array_sort(F.transform(f["spans"], lambda s: F.struct(s["min"].alias("min"), s["max"].alias("max"))))
        inside = (F.size(f["spans"]) > 0) & F.forall(f["spans"], lambda s: F.coalesce((s["min"] >= 1) & (s["min"] <= s["max"]) & (s["max"] <= n), F.lit(False)))
        used = (_term_or_plain(f["type_term"], f["type"]) == "CDS") & inside
        parts = F.transform(spans, lambda s: F.substring(seq, s["min"].cast("int"), (s["max"] - s["min"] + 1).cast("int")))
        strand = L.strand_from_token(f["strand_token"])
        return F.struct(i.cast("int").alias("feature_index"), strand.alias("strand"), F.when(used, F.array_join(parts, "")).alias("coding"))

    rows = entries.select("name", F.inline(F.transform("features", cut))).filter(F.col("strand").isin(L.FORWARD, L.REVERSE) & F.col("coding").isNotNull())
    coding = F.translate(F.lower("coding"), "u", "t")
    rows = rows.withColumn("coding", coding).withColumn("coding", F.when(F.col("strand") == L.REVERSE, reverse_complement(F.col("coding"))).otherwise(F.col("coding")))
    proteins = rows.select("name", "feature_index", "strand", translated(F.col("coding")).alias("protein"))
    return proteins.withColumn("n_stops", (F.length("protein") - F.length(F.replace("protein", F.lit("*"), F.lit("")))).cast("long"))
