"""Group documents whose word shingles nearly agree: an exact Jaccard join on rare shingles.

Texts with equal shingle sets are one entry from the start. In a common order of all shingles,
the rarest first, two sets of the wanted similarity share one of the first few shingles of each
(the prefix filter). Entries that share none are never brought together. The length, positional
and suffix filters then drop most of the pairs that remain, and each other pair is verified once
on the whole sets.

A large group of near copies is not expanded into all its pairs: in each round every entry is
compared with one entry of each shingle it shares, and what is already connected is not compared
again. Only the pairs between different groups are listed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, with_text_columns, written
from seqframe.llm.words import SPACED, Words, cut_words, mix, sequence_keys

ship_with_tasks(__name__)

COUNTER_BITS = 20  # 2**20 counters tell widespread shingles from rare ones; they are broadcast
KEY_BLOCKS = 1 << 19  # 64-bit blocks of the broadcast filter that tells which texts are needed
PAIRS_PER_COPY = 64  # pairs that share one copy of a text
STAR_ROUNDS = 1
PARTS = 16  # of the shingle range, for the suffix filter


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each row begins.

    A text with fewer words than a shingle has its whole sequence as one; one without words has none.
    """
    words: Words = cut_words(column, SPACED)
    counts = np.diff(words.rows)
    keys = sequence_keys(np.concatenate((words.keys, np.zeros(size, np.uint64))), size)[: len(words.keys)]
    row = words.row_of_word()
    place = np.arange(len(row)) - words.rows[row]
    keep = place <= np.maximum(counts - size, 0)[row]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = words.keys[words.rows[i] : words.rows[i + 1]]
        keys[words.rows[i]] = sequence_keys(short, len(short))[0]
    keys, row = keys[keep], row[keep]
    order = np.lexsort([keys, row])
    keys, row = keys[order], row[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (np.diff(row) != 0)
    return keys[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def _counter(shingles: np.ndarray) -> np.ndarray:
    """The counter that each shingle is counted in."""
    return (mix(shingles) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _shingle_counts(df: DataFrame, text: str, size: int) -> np.ndarray:
    """In how many texts of the whole corpus the shingles of each counter occur.

    A counter is shared by many shingles, but one that is widespread stands out at every size of
    the corpus. Tasks add up their own counters; these are added in two steps, so that no task
    holds those of all others.
    """
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in small_batches(batches, text):
            total += np.bincount(_counter(shingle_sets(batch.column(text), size)[0]), minlength=len(total))
        if total.any():
            task = TaskContext.get().partitionId() % 1024
            parts = [np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in np.split(total, slices)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(slices)), pa.array(np.full(slices, task)), pa.array(parts)], names=["slice", "task", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTER_BITS) // slices, np.int64)
        for part in table["counts"]:
            total += np.frombuffer(part.as_buffer(), np.uint32)
        return table.slice(0, 1).set_column(2, "counts", pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]))

    schema = "slice long, task long, counts binary"
    counts = df.select(text).mapInArrow(count, schema).groupBy("slice", "task").applyInArrow(add, schema).groupBy("slice").applyInArrow(add, schema)
    total = np.zeros((slices, (1 << COUNTER_BITS) // slices), np.uint32)
    for row in counts.collect():  # one row for each slice
        total[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return total.ravel()


def _lists(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(values))


def _with_sets(df: DataFrame, text: str, size: int, percent: int, counters) -> DataFrame:
    """Add each text's number of shingles, a digest of the set, its prefix and its spread."""

    def start():
        totals = counters.value

        def compute(column: pa.Array) -> list:
            keys, rows = shingle_sets(column, size)
            n, row = np.diff(rows), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            sums = [np.append(np.uint64(0), np.cumsum(mix(keys ^ np.uint64(salt)))) for salt in (0, 0x9E3779B9)]
            digests = [(s[rows[1:]] - s[rows[:-1]]).view(np.int64) for s in sums]
            ordered = keys[np.lexsort([keys, totals[_counter(keys)], row])]  # rarest first
            length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            inside = np.arange(len(keys)) - rows[row] < length[row]
            part = (keys >> np.uint64(60)).astype(np.int64)
            spread = np.bincount(row * PARTS + part, minlength=len(n) * PARTS).astype(np.int32)
            prefix = _lists(ordered[inside].view(np.int64), np.append(0, np.cumsum(length)))
            return [n, *digests, prefix, _lists(spread, np.arange(len(n) + 1) * PARTS)]

        return compute

    return with_text_columns(df, text, "n_shingles long, _digest long, _digest2 long, _prefix array<long>, _spread array<int>", start)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for links ``a``, ``b``.

    Alternating star contraction: every node links its neighbours to the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes. No node's neighbours are
    gathered in one place. Nodes that are their own root have no row.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = written(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("_low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("_low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("_low").alias("b"))
        links = written(small.filter("a != b").distinct(), "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = state


def _needed_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``_key`` is in ``wanted``, once each.

    A broadcast filter of bounded size drops nearly all other texts before any are shuffled. If
    very many keys are wanted it lets more texts pass; the join after it is exact.
    """
    block = F.pmod(F.xxhash64("_key"), F.lit(KEY_BLOCKS)).alias("_block")
    bit: Column = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(64)).cast("int"))
    bits = wanted.groupBy(block).agg(F.bit_or(bit).alias("_bits"))
    likely = docs.select("*", block).join(F.broadcast(bits), "_block").filter(F.col("_bits").bitwiseAND(bit) != 0)
    return likely.select("_key", "_text").join(wanted, "_key", "left_semi").dropDuplicates(["_key"])


def _with_text(pairs: DataFrame, texts: DataFrame, side: str) -> DataFrame:
    """Add the text of one side of each pair as ``_a`` or ``_b``.

    A text in many pairs is copied, so that its pairs are spread over many tasks.
    """
    copies = pairs.groupBy(side).agg(F.ceil(F.count("*") / PAIRS_PER_COPY).cast("int").alias("_copies")).filter("_copies > 1")
    copied = texts.withColumnsRenamed({"_key": side, "_text": f"_{side}"}).join(copies, side, "left")
    copied = copied.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.coalesce("_copies", F.lit(1)) - 1))).drop("_copies")
    spread = pairs.join(copies, side, "left").withColumn("_copy", F.pmod(F.xxhash64("a", "b"), F.coalesce("_copies", F.lit(1))).cast("int")).drop("_copies")
    return spread.join(copied, [side, "_copy"]).drop("_copy")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are as similar as wanted.

    The texts travel to the pairs, as they take less room than their shingles, which are cut anew.
    """
    pairs = written(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("_key")).distinct()
    texts = written(_needed_texts(docs, wanted), "pair-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_a"):
            (left, l), (right, r) = (shingle_sets(batch.column(c), size) for c in ("_a", "_b"))
            shared = np.array([len(np.intersect1d(left[l[i] : l[i + 1]], right[r[i] : r[i + 1]], True)) for i in range(batch.num_rows)])
            similar = 100 * shared >= percent * (np.diff(l) + np.diff(r) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    both = _with_text(_with_text(pairs, texts, "a"), texts, "b")
    return both.select("a", "b", "_a", "_b").mapInArrow(verify, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Words are split at white space, A-Z lower-cased. A text's set holds its distinct shingles of
    ``size`` words; a shorter text has its whole sequence as one, and a text without words or a
    null text has none and is linked with nothing. Two texts link if their sets share at least
    ``percent`` per cent of their union. ``component_id`` is the smallest integer key that links
    lead to. No link is lost, however many copies there are. Repeated rows are copies of each
    other; rows with a null key stay alone, with a null component.
    """
    docs = df.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    counters = df.sparkSession.sparkContext.broadcast(_shingle_counts(docs, "_text", size))
    rows = written(_with_sets(docs, "_text", size, percent, counters).drop("_text"), "shingle-prefixes")
    same = ["_digest", "_digest2", "n_shingles"]
    entries = written(
        rows.filter("n_shingles > 0 and _key is not null").groupBy(*same)
        .agg(F.min("_key").alias("entry"), F.first("_prefix").alias("_prefix"), F.first("_spread").alias("_spread")),
        "shingle-entries",
    )
    postings = entries.select("entry", F.col("n_shingles").alias("n"), F.posexplode("_prefix").alias("at", "shingle")).repartition("shingle")
    shared = postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    postings = written(postings.join(shared, "shingle"), "postings")
    close = lambda m, n: 100 * F.least(m, n) >= percent * F.greatest(m, n)

    links, roots = None, None
    for turn in range(STAR_ROUNDS + 1):
        grouped = postings.withColumn("group", F.col("entry")) if roots is None else (
            postings.join(roots, postings.entry == roots.node, "left").withColumn("group", F.coalesce("root", "entry")).drop("node", "root"))
        pick = F.min if turn % 2 == 0 else F.max
        pivots = grouped.groupBy("shingle").agg(F.min("group").alias("_first"), F.max("group").alias("_last"), pick(F.struct("group", "entry", "n")).alias("pivot"))
        open_ = grouped.join(pivots.filter("_first != _last"), "shingle")
        if turn < STAR_ROUNDS:
            near = open_.filter((F.col("group") != F.col("pivot.group")) & close(F.col("n"), F.col("pivot.n")))
            pairs = near.groupBy(F.col("entry").alias("a")).agg(F.min("pivot.entry").alias("b"))
        else:
            pairs = _remaining_pairs(open_, entries, percent)
        found = _verified(pairs, docs, size, percent)
        links = written(found if links is None else links.union(found), "links")
        roots = connected_components(links)
    groups = entries.join(roots, entries.entry == roots.node, "left").select(*same, F.coalesce("root", "entry").alias("component_id"))
    result = rows.join(groups, same, "left")
    return result.select(F.col("_key").alias(key), "n_shingles", F.when(F.col("_key").isNotNull(), F.coalesce("component_id", "_key")).alias("component_id"))


def _remaining_pairs(postings: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """All pairs between different groups that pass the length, positional and suffix filters."""
    a, b = (postings.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("entry", "group", "n", "at")]) for side in "ab")
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    smaller = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("entry_a") < F.col("entry_b")))
    # The smaller set needs a shorter prefix: it shares more than the share of its own size.
    short = F.col("at_a") <= F.col("n_a") - F.ceil(2 * percent * F.col("n_a") / (100 + percent))
    pairs = a.join(b, "shingle").filter(
        (F.col("group_a") != F.col("group_b")) & smaller & short & (100 * F.col("n_a") >= percent * F.col("n_b"))
        & (F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) >= needed)
    ).select(F.col("entry_a").alias("a"), F.col("entry_b").alias("b"), needed.alias("_needed")).distinct()
    for side in "ab":
        pairs = pairs.join(entries.select(F.col("entry").alias(side), F.col("_spread").alias(f"_spread_{side}")), side)
    most = F.aggregate(F.zip_with("_spread_a", "_spread_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return pairs.filter(most >= F.col("_needed")).select("a", "b")
