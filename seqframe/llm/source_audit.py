"""Audit how the sources of each language differ in the terms that they use.

Tasks count terms by sorting pointers to where words start in the text buffers; the words
themselves are never made into strings until they are counted. Spark then sums the counts and
compares each source with the others and with its whole language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, written
from seqframe.llm.words import joined_bytes

ship_with_tasks(__name__)

SHARD_BYTES = 16 << 20  # of text, whose word pointers are sorted together
WHOLE = 64  # bytes in which two words are compared slice by slice
PARTS = 10**9  # shares of a source's terms are in parts of a billion

#: Terms are runs of letters and non-ASCII characters; other bytes become 0, A-Z lower case.
_TERM = np.arange(256, dtype=np.uint8)
_TERM[65:91] += 32
_TERM[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def _slices(low: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The eight bytes from each pointer on as an integer; bytes past the word's end are 0."""
    whole = np.lib.stride_tricks.sliding_window_view(low, 8)[at].copy().view(">u8").ravel().astype(np.uint64)
    return whole & ~np.where(left < 8, np.uint64(2**64 - 1) >> (8 * np.clip(left, 0, 7)).astype(np.uint64), np.uint64(0))


def sort_pointers(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort words by their bytes: the order of the pointers, and whether a new word starts at each.

    A multikey quicksort by slices of eight bytes: only words that agree so far, and go on, are
    sorted by their next slice. The few that agree in ``WHOLE`` bytes are then compared at once,
    whatever their length. Equal words stay in the order of their places.
    """
    low, size = np.append(low, np.zeros(8, np.uint8)), ends - starts
    keys = _slices(low, starts, size)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(order)]
    for depth in range(8, WHOLE + 1, 8):
        runs = np.flatnonzero(new)
        alike = np.diff(runs, append=len(order))
        if not len(runs) or not (undecided := (alike > 1) & (np.maximum.reduceat(size[order], runs) > depth)).any():
            break
        at = np.flatnonzero(np.repeat(undecided, alike))
        words = order[at]
        if depth < WHOLE:
            keys = _slices(low, np.minimum(starts[words] + depth, len(low) - 8), size[words] - depth)
        else:
            rest = [low[a + depth : b].tobytes() for a, b in zip(starts[words], ends[words])]
            number = {w: i for i, w in enumerate(sorted(set(rest)))}
            keys = np.array([number[w] for w in rest])
        again = np.lexsort((keys, np.cumsum(new)[at]))
        order[at], keys = words[again], keys[again]
        new[at[1:]] |= keys[1:] != keys[:-1]
    return order, new


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term in the batch, by group."""
    data, begins = joined_bytes(batch.column("text"))
    low = np.append(_TERM[data], np.uint8(0))
    edges = np.flatnonzero(np.diff(low != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    order, new = sort_pointers(low, starts, ends)
    document = np.searchsorted(begins, starts[order], "right") - 1
    groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
    names = pa.array([f"{len(g['lang'])}:{g['lang']}{g['source']}" for g in groups.to_pylist()], pa.string()).dictionary_encode()
    number = names.indices.to_numpy().astype(np.int64)
    row_of_group = np.unique(number, return_index=True)[1]
    run = np.cumsum(new) - 1
    key = run * max(1, len(row_of_group)) + number[document] if len(run) else run
    first = np.append(True, (document[1:] != document[:-1]) | new[1:])[: len(run)]  # of the term in its document
    pairs, place, count = np.unique(key, return_inverse=True, return_counts=True)
    documents = np.bincount(place, first, len(pairs)).astype(np.int64)
    term, group = np.divmod(pairs, max(1, len(row_of_group)))
    word = order[np.flatnonzero(new)[term]]
    whole = low.tobytes()
    terms = pa.array([whole[a:b].decode() for a, b in zip(starts[word].tolist(), ends[word].tolist())], pa.string())
    rows = pa.array(row_of_group[group])
    return pa.RecordBatch.from_arrays(
        [batch.column("lang").take(rows), batch.column("source").take(rows), terms, pa.array(count, pa.int64()), pa.array(documents)],
        names=["lang", "source", "term", "n", "docs"])


def count_terms(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``docs``: how often, and in how many rows, a term occurs."""
    plain = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", SHARD_BYTES):
            yield _count(batch)

    counts = plain.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _quotient(above: Column, below: Column) -> Column:
    """The whole part of a quotient of integers or decimals."""
    return F.call_function("div", above, below)


def _share(count: Column, total: str, terms: str) -> Column:
    """1 + floor(PARTS * (count + 1) / (total + terms)), exact however large the counts are."""
    wide = lambda c: c.cast("decimal(19,0)")
    return 1 + _quotient(wide(count + 1) * F.lit(PARTS).cast("decimal(10,0)"), wide(F.col(total) + F.col(terms)))


def _distance(p: str, q: str) -> Column:
    """How far the share p of a term is from the share q: floor((p - q)**2 / q)."""
    return _quotient((F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def _pair_distances(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of the distances of all kept terms, for each ordered pair of sources of a language.

    Most terms are missing from most sources, where they have the source's least share. So each
    pair starts with the distance of two missing terms, times all terms. Terms of one source are
    then corrected by their number per share, and only terms that both sources hold are
    compared one by one.
    """
    one = groups.select("lang", F.col("source").alias("a"), F.col("least").alias("a0"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("least").alias("b0"))
    both = one.join(other, "lang").filter("a != b")
    value = lambda v: F.col(v).cast("long").alias("value")
    none = both.withColumn("v", F.coalesce(F.col("terms") * _distance("a0", "b0"), F.lit(0))).select("lang", "a", "b", value("v"))

    shares = entries.groupBy("lang", "source", "share").agg(F.count(F.lit(1)).alias("k"))
    here = shares.withColumnsRenamed({"source": "a", "share": "pa"}).join(both, ["lang", "a"])
    here = here.withColumn("v", F.col("k") * (_distance("pa", "b0") - _distance("a0", "b0"))).select("lang", "a", "b", value("v"))
    there = shares.withColumnsRenamed({"source": "b", "share": "pb"}).join(both, ["lang", "b"])
    there = there.withColumn("v", F.col("k") * (_distance("a0", "pb") - _distance("a0", "b0"))).select("lang", "a", "b", value("v"))

    # A term's list has one entry for each source at most.
    lists = entries.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "least")).alias("held")).filter(F.size("held") > 1)
    shared = lists.select("lang", "held", F.inline("held").alias("a", "pa", "a0")).select("lang", "a", "pa", "a0", F.inline("held").alias("b", "pb", "b0"))
    change = _distance("pa", "pb") - _distance("pa", "b0") - _distance("a0", "pb") + _distance("a0", "b0")
    shared = shared.filter("a != b").withColumn("v", change).select("lang", "a", "b", value("v"))

    summed = [part.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")) for part in (here, there, shared)]
    parts = none.unionByName(summed[0]).unionByName(summed[1]).unionByName(summed[2])
    return parts.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(F.sum("value").alias("value"))


def audit_sources(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", *, least_documents: int = 3, top: int = 200) -> DataFrame:
    """How far each source's choice of terms is from the others', and which terms set it apart.

    A language keeps the terms that at least ``least_documents`` of its rows hold. The result has
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 on for each source and part:

    * ``pair``: every other source of the language, with its distance over all kept terms
    * ``term``: the ``top`` terms that the source uses more than the whole language does

    Nulls in any of the three columns count as empty strings. Every row is a document, repeated
    ones too. A source without terms is still compared; the distance is 0 if the language keeps
    no terms. An empty table gives no rows. Other columns are ignored.
    """
    counts = count_terms(df, text, lang, source)
    kept = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held"))
    kept = written(kept.filter(F.col("docs") >= least_documents), "audited-terms")

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    held = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("held"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    name = lambda c, n: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
    groups = df.select(name(lang, "lang"), name(source, "source")).distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = written(groups.fillna(0, ["total"]).withColumn("least", _share(F.lit(0), "total", "terms")), "audited-sources")

    entries = held.join(groups, ["lang", "source"])
    entries = entries.withColumns({"share": _share(F.col("n"), "total", "terms"), "lang_share": _share(F.col("lang_n"), "lang_total", "terms")})
    terms = entries.filter("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("share", "lang_share").alias("value"))
    pairs = _pair_distances(entries, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(terms.withColumn("rank", place).filter(F.col("rank") <= top))
