"""Feature locations of the GenBank / EMBL feature tables, parsed with column expressions.

A location string such as ``complement(join(<1..206,300^301,J00194.1:5..9))`` becomes an
array of local spans (1-based, closed), a remote flag, a gap flag and a strand. Remote
parts (an accession followed by ``:``) are kept out of the spans so their digits never
turn into coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FORWARD = "FORWARD"
REVERSE = "REVERSE"
INDEPENDENT = "INDEPENDENT"
UNKNOWN = "UNKNOWN"

# One location part: optional remote accession, then a position, a range a..b, a
# between-base site a^b or the old a.b form.
PART = r"([A-Za-z][A-Za-z0-9_.]*:)?[<>]?(\d+)(?:(?:\.\.|\^|\.)[<>]?(\d+))?"
# What decides which parts are complemented: brackets and the parts themselves.
TOKEN = r"complement\(|[()]|" + PART

SPAN_TYPE = "array<struct<lo:bigint,hi:bigint,comp:boolean>>"


def _complemented(loc: Column) -> Column:
    """For each part in order, whether an odd number of ``complement(`` groups enclose it."""
    start = F.struct(F.lit("").alias("open"), F.array().cast("array<boolean>").alias("flags"))

    def step(state, token):
        group = F.when(token == F.lit("complement("), F.lit("c")).when(token == F.lit("("), F.lit("o"))
        closed = F.substring(state["open"], F.lit(1), F.greatest(F.length(state["open"]) - 1, F.lit(0)))
        flag = F.length(F.translate(state["open"], "o", "")) % 2 == F.lit(1)
        return (
            F.when(group.isNotNull(), F.struct(F.concat(state["open"], group).alias("open"), state["flags"].alias("flags")))
            .when(token == F.lit(")"), F.struct(closed.alias("open"), state["flags"].alias("flags")))
            .otherwise(F.struct(state["open"].alias("open"), F.concat(state["flags"], F.array(flag)).alias("flags")))
        )

    return F.aggregate(F.regexp_extract_all(loc, F.lit(TOKEN), 0), start, step, lambda state: state["flags"])


def parse_location(loc: Column) -> Column:
    """Struct of ``spans`` (local parts, 1-based closed, ``comp`` per part) and ``remote``."""
    pattern = F.lit(PART)
    remote = F.regexp_extract_all(loc, pattern, 1)
    first = F.regexp_extract_all(loc, pattern, 2)
    second = F.regexp_extract_all(loc, pattern, 3)
    comp = F.when(loc.contains("complement("), _complemented(loc)).otherwise(F.transform(first, lambda x: F.lit(False)))
    parts = F.arrays_zip(comp.alias("c"), remote.alias("r"), first.alias("a"), second.alias("b"))
    local = F.filter(parts, lambda p: p["r"] == F.lit(""))

    def to_span(p):
        a = p["a"].try_cast("bigint")
        b = F.coalesce(F.nullif(p["b"], F.lit("")).try_cast("bigint"), a)
        return F.struct(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"), p["c"].alias("comp"))

    return F.struct(
        F.transform(local, to_span).alias("spans"),
        F.exists(remote, lambda r: r != F.lit("")).alias("remote"),
    )


def span_start(spans: Column) -> Column:
    """0-based inclusive start: least local position minus one (null without spans)."""
    return F.array_min(F.transform(spans, lambda s: s["lo"])) - F.lit(1)


def span_end(spans: Column) -> Column:
    """0-based exclusive end: greatest local position (null without spans)."""
    return F.array_max(F.transform(spans, lambda s: s["hi"]))


def span_strand(spans: Column) -> Column:
    """REVERSE if every local part is complemented, FORWARD if none is, UNKNOWN if mixed."""
    n = F.size(spans)
    n_comp = F.size(F.filter(spans, lambda s: s["comp"]))
    return (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(n_comp == n, F.lit(REVERSE))
        .when(n_comp == 0, F.lit(FORWARD))
        .otherwise(F.lit(UNKNOWN))
    )


def has_gap(lo_hi: Column) -> Column:
    """True when spans (structs with ``lo`` and ``hi``), sorted by start, leave a gap.

    Abutting spans (next start = previous end + 1) and overlapping spans are contiguous.
    """
    ordered = F.array_sort(
        F.transform(lo_hi, lambda s: F.struct(s["lo"].alias("lo"), s["hi"].alias("hi")))
    )
    init = F.struct(F.lit(None).cast("bigint").alias("reach"), F.lit(False).alias("gap"))

    def step(acc, s):
        gap = acc["gap"] | F.coalesce(acc["reach"].isNotNull() & (s["lo"] > acc["reach"] + 1), F.lit(False))
        reach = F.when(acc["reach"].isNull(), s["hi"]).otherwise(F.greatest(acc["reach"], s["hi"]))
        return F.struct(reach.alias("reach"), gap.alias("gap"))

    return F.aggregate(F.filter(ordered, lambda s: s["lo"].isNotNull() & s["hi"].isNotNull()), init, step)["gap"]


def strand_from_token(token: Column) -> Column:
    """Strand label of a one-character strand token; unknown tokens give null."""
    return (
        F.when(token == F.lit("+"), F.lit(FORWARD))
        .when(token == F.lit("-"), F.lit(REVERSE))
        .when(token == F.lit("."), F.lit(INDEPENDENT))
        .when(token == F.lit("?"), F.lit(UNKNOWN))
    )
