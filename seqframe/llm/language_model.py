"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

The filter stores no counts, only members: an n-gram seen ``n`` times is entered once for every
level up to the logarithm of ``n``. A count is read by probing level after level until one is
missing. The filter holds every pair of words and grows with the text, so it is cut into segments;
each is built in one task and probed in one. What is frequent is broadcast and looked up where the
text is: no more than a fixed number of words and pairs, which hold most of all tokens. Only the
keys of the other tokens travel to the segments, and one partial sum for each text comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, written
from seqframe.llm.words import SPACED, cut_words, mix

ship_with_tasks(__name__)

END = np.uint64(0xE0D)  # stands for the end of a text, and for what precedes its first word
MIN_SEGMENTS = 64
SEGMENT_TEXT = 16 << 20  # bytes of text for each segment of the filter
ENTRY_BITS = 10  # filter bits for each entry
COMMON_WORDS = 200_000  # the most frequent words, whose counts are broadcast
COMMON_PAIRS = 1 << 19  # pairs that hold more than this part of all tokens are broadcast, too
COUNTED_TOKENS = 2_000_000  # tokens that a task counts at a time
PRIOR = 200.0  # weight of a word's own frequency against its frequency after the word before


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token keys of all texts, each text's words followed by its end; and where each row begins."""
    words = cut_words(column, SPACED)
    rows = words.rows + np.arange(len(words.rows))
    tokens = np.full(rows[-1], END)
    tokens[np.arange(len(words.keys)) + words.row_of_word()] = words.keys
    return tokens, rows


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it."""
    before = np.concatenate(([END], tokens[:-1]))
    return mix(mix(before) * np.uint64(3) + tokens)


def levels(counts: np.ndarray) -> np.ndarray:
    """Number of filter entries for a count: two for each doubling."""
    return 1 + np.floor(2 * np.log2(counts) + 1e-9).astype(np.int64)


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment of the filter that keys belong to."""
    return (keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)


def look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in a table of sorted keys and counts, and their counts (0 for the others)."""
    known, counts = table
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    found = known[at] == keys
    return found, np.where(found, counts[at], 0)


def sorted_table(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``key`` and ``n`` of a table as arrays, sorted by the keys as unsigned numbers."""
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def pair_places(tokens: np.ndarray, common: np.ndarray, segments: int) -> np.ndarray:
    """Segment (upper half) and key within it (lower half) of each token's pair.

    Pairs that end with a rare word are filed with that word, so that both are found together.
    """
    pairs = pair_keys(tokens)
    return segment_of(np.where(common, pairs, tokens), segments) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF)


def short_keys(keys: np.ndarray) -> np.ndarray:
    """What tells keys apart within a segment, well enough for the filter: their lower half."""
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)


class Filter:
    """A Bloom filter in 64-bit blocks."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Block, and the bits to be set in it."""
        probe = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        bits = np.zeros(len(keys), np.uint64)
        for shift in (0, 6, 12):
            bits |= np.uint64(1) << (probe >> np.uint64(shift) & np.uint64(63))
        return ((probe >> np.uint64(20)) % np.uint64(size)).astype(np.int64), bits

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The highest level at which each key was entered; 0 for keys that were not."""
        found, alive, level = np.zeros(len(keys), np.int8), np.arange(len(keys)), 1
        while len(alive):
            block, bits = self.places(keys[alive], level, len(self.blocks))
            alive = alive[self.blocks[block] & bits == bits]
            found[alive] = level
            level += 1
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key as the filter tells it."""
        return counts_at(self.levels(keys))


def counts_at(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for."""
    return np.where(level > 0, np.maximum(1.0, 2.0 ** ((level - 0.5) / 2)), 0.0) - (level == 1) * (2**0.25 - 1)


class Totals(NamedTuple):
    tokens: int
    words: int
    once: int
    twice: int


def _counted(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct keys of some million tokens at a time, with their counts in training and in all texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in small_batches(batches, "text"):
        tokens, rows = token_stream(batch.column("text"))
        learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        held.append((keys_of(tokens), np.repeat(learn, np.diff(rows))))
        if sum(len(k) for k, _ in held) > COUNTED_TOKENS:
            yield _distinct(held)
            held.clear()
    if held:
        yield _distinct(held)


def _distinct(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, at, total = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True, return_counts=True)
    return keys, np.bincount(at, np.concatenate([x for _, x in held]), len(keys)).astype(np.int64), total


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` of every word, its count ``n`` in training and ``total`` in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, total in _counted(batches, lambda tokens: tokens):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(total)], names=["key", "n", "total"])

    counts = texts.mapInArrow(count, "key long, n long, total long")
    return written(counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "word-counts")


def _by_segment(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments that sorted places lie in, and where each begins, and the end."""
    segment = places >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])) if len(places) else np.zeros(0, np.int64)
    return segment[starts].astype(np.int64), np.append(starts, len(places)).astype(np.int32)


def build_segments(texts: DataFrame, common, segments: int, tokens: int) -> DataFrame:
    """The filter's segments with all pairs of the training texts, and the pairs that are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, n, total in _counted(batches, lambda t: pair_places(t, look_up(t, common.value)[0], segments)):
            segment, at = _by_segment(places)
            lists = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (n, total)]
            yield pa.RecordBatch.from_arrays([pa.array(segment), pa.ListArray.from_arrays(at, pa.array(short_keys(places))), *lists], names=["segment", "pairs", "n", "total"])

    def build(table: pa.Table) -> pa.Table:
        keys, at = np.unique(pc.list_flatten(table["pairs"]).to_numpy().view(np.uint32), return_inverse=True)
        n, total = (np.bincount(at, pc.list_flatten(table[c]).to_numpy(), len(keys)).astype(np.int64) for c in ("n", "total"))
        segment, often = table["segment"][0].as_py(), total * COMMON_PAIRS > tokens
        blocks = build_filter(pa.table({"key": keys[n > 0].astype(np.int64), "n": n[n > 0]})).blocks.tobytes()
        row = [segment], [blocks], [keys[often].astype(np.int64) | segment << 32], [n[often]]
        return pa.table([pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())))], names=["segment", "blocks", "key", "n"])

    counts = texts.mapInArrow(count, "segment long, pairs array<int>, n array<int>, total array<int>")
    return written(counts.groupBy("segment").applyInArrow(build, "segment long, blocks binary, key array<long>, n array<long>"), "pair-filter")


def build_filter(counts: pa.Table | DataFrame) -> Filter:
    """A filter with every ``key``, entered for its count ``n``; its size follows from the entries."""
    table = counts.toArrow() if isinstance(counts, DataFrame) else counts
    keys, level = table["key"].to_numpy().view(np.uint64), levels(table["n"].to_numpy())
    blocks = np.zeros(int(level.sum()) * ENTRY_BITS // 64 + 2, np.uint64)
    for step in range(1, int(level.max(initial=0)) + 1):
        np.bitwise_or.at(blocks, *Filter.places(keys[level >= step], step, len(blocks)))
    return Filter(blocks)


def word_probabilities(count: np.ndarray, totals: Totals) -> np.ndarray:
    """Probability of words by their own counts.

    The words never seen in training count as one word; they get the mass that discounting takes
    from the seen ones, as their frequency on new text is close to that of words seen once.
    """
    discount = totals.once / max(totals.once + 2 * totals.twice, 1) if totals.once else 0.5
    return np.where(count > 0, count - discount, discount * totals.words + 1) / (totals.tokens + 1)


PROBES = "array<struct<segment: long, pairs: array<int>, levels: array<tinyint>, places: array<int>, words: array<long>>>"


def _score_frequent(texts: DataFrame, common, frequent, totals: Totals, segments: int) -> DataFrame:
    """Add up what the broadcast counts tell, and list what must be looked up in the filter.

    The probability of a word after another is ``(pair + PRIOR * alone) / (before + PRIOR)``. Each
    token precedes one other (the end of a text stands before its first word), so the logarithms of
    the denominators are summed over the tokens themselves, and no lookup needs two words' counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = count(TaskContext.get().partitionId() << 32)
        for batch in small_batches(batches, "text"):
            tokens, rows = token_stream(batch.column("text"))
            size = batch.num_rows
            row = np.repeat(np.arange(size), np.diff(rows))
            known, n = look_up(tokens, common.value)
            places = pair_places(tokens, known, segments)
            often, both = look_up(places, frequent.value)
            here = known & often
            score = np.bincount(row[here], np.log10(np.where(n > 0, both, 0) + PRIOR * word_probabilities(n, totals))[here], size)
            score -= np.bincount(row[known], np.log10(n[known] + PRIOR), size)
            logs = np.bincount(row[known], np.log10(n[known] + 1.0), size)

            away = np.flatnonzero(~here)
            away = away[np.argsort(places[away] >> np.uint64(32), kind="stable")]
            segment, at = _by_segment(places[away])
            level = np.where(known, np.where(n > 0, levels(np.maximum(n, 1)), 0), -1)[away].astype(np.int8)  # -1: a rare word
            rare = np.append(0, np.cumsum(level < 0)).astype(np.int32)[at]
            lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (short_keys(places[away]), level, row[away].astype(np.int32))]
            lists.append(pa.ListArray.from_arrays(rare, pa.array(tokens[away[level < 0]].view(np.int64))))
            probes = pa.StructArray.from_arrays([pa.array(segment), *lists], names=["segment", "pairs", "levels", "places", "words"])
            probes = pa.ListArray.from_arrays(np.append(0, np.full(size, len(segment))).astype(np.int32), probes)  # with the first row
            new = [np.diff(rows), np.bincount(row[known & (n > 0)], minlength=size), logs, score, np.full(size, next(chunks)), np.arange(size, dtype=np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, new), probes], names=schema.fieldNames())

    schema = StructType([texts.schema["row"], *StructType.fromDDL(f"n_tokens long, known long, logs double, score double, chunk long, place int, probes {PROBES}").fields])
    return written(texts.select("row", "text").mapInArrow(run, schema), "text-scores")


def _score_others(scored: DataFrame, filters: DataFrame, rare: DataFrame, totals: Totals) -> DataFrame:
    """Partial sums of each text (``chunk``, ``place``) for the tokens looked up in the filter."""
    probes = scored.filter(F.size("probes") > 0).select("chunk", F.inline("probes"))
    found = filters.select("segment", "blocks", F.lit(None).cast("array<long>").alias("words"), F.lit(None).cast("array<long>").alias("n"))
    words = rare.groupBy("segment").agg(F.collect_list("key").alias("words"), F.collect_list("n").alias("n"))
    found = found.unionByName(words.select("segment", F.lit(None).cast("binary").alias("blocks"), "words", "n"))

    def probe(found: pa.Table, probes: pa.Table) -> pa.Table:
        flat = lambda c: pc.list_flatten(probes[c]).to_numpy()
        level, place = flat("levels"), flat("places")
        blocks = found["blocks"].drop_null()
        both = np.zeros(len(level))
        if len(blocks):
            both = Filter(np.frombuffer(blocks[0].as_buffer(), np.uint64)).counts(flat("pairs").view(np.uint32).astype(np.uint64))
        n, other = counts_at(np.maximum(level, 0)), level < 0
        words = pa.table({"key": pc.list_flatten(found["words"]), "n": pc.list_flatten(found["n"])})
        n[other] = look_up(flat("words").view(np.uint64), sorted_table(words))[1]
        score = np.log10(np.where(n > 0, both, 0) + PRIOR * word_probabilities(n, totals)) - np.where(other, np.log10(n + PRIOR), 0)
        part = np.repeat(np.arange(probes.num_rows), pc.list_value_length(probes["places"]).to_numpy())
        starts = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(place) != 0)))  # places are sorted in each part
        sums = [np.add.reduceat(x, starts) for x in (score, np.where(other, np.log10(n + 1), 0), (other & (n > 0)).astype(np.int64))]
        at = np.searchsorted(part[starts], np.arange(probes.num_rows + 1)).astype(np.int32)
        return pa.table([probes["chunk"], *[pa.ListArray.from_arrays(at, pa.array(x)) for x in (place[starts], *sums)]], names=names)

    def add(table: pa.Table) -> pa.Table:
        place, *sums = (pc.list_flatten(table[c]).to_numpy() for c in names[1:])
        places, at = np.unique(place, return_inverse=True)
        sums = [np.bincount(at, x, len(places)) for x in sums]
        return pa.table([np.full(len(places), table["chunk"][0].as_py()), places, *sums[:2], sums[2].astype(np.int64)], names=names)

    def probe_all(found: pa.Table, probes: pa.Table) -> pa.Table:
        return probe(found, probes) if probes.num_rows else pa.table({c: pa.array([], t) for c, t in zip(names, types)})

    names = ["chunk", "place", "more_score", "more_logs", "more_known"]
    types = [pa.int64(), *map(pa.list_, (pa.int32(), pa.float64(), pa.float64(), pa.int64()))]
    parts = found.groupBy("segment").cogroup(probes.groupBy("segment")).applyInArrow(
        probe_all, "chunk long, place array<int>, more_score array<double>, more_logs array<double>, more_known array<long>")
    return parts.groupBy("chunk").applyInArrow(add, "chunk long, place int, more_score double, more_logs double, more_known long")


def score_texts(df: DataFrame, text: str = "text", learn: Column | None = None) -> DataFrame:
    """``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    The model learns from the rows for which ``learn`` holds (all by default). Tokens are words
    split at white space, A-Z lower-cased, and one end for each text; null and empty texts have
    just the end. ``n_known`` counts the tokens seen in training, ``train_tokens`` is the size of
    the training text. ``base_score`` is the log10 probability of the text under exact word counts
    with one added to each; ``score`` is that of the bigram model. Without training text all words
    are new. Repeated rows and all columns but the text pass through, whatever their names; columns
    named like a result are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in df.columns if c != text and c.lower() not in added]
    segments = max(MIN_SEGMENTS, (df.agg(F.sum(F.octet_length(text))).first()[0] or 0) // SEGMENT_TEXT)
    row = F.struct(*kept) if kept else F.struct(F.lit(0).alias("none"))
    texts = df.select(row.alias("row"), F.col(text).alias("text"), F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"))

    words = count_words(texts.select("text", "learn"))
    one = lambda c: F.coalesce(F.sum(F.when(c, 1)), F.lit(0))
    *learned, tokens = words.agg(F.coalesce(F.sum("n"), F.lit(0)), one(F.col("n") > 0), one(F.col("n") == 1), one(F.col("n") == 2), F.coalesce(F.sum("total"), F.lit(0))).first()
    totals = Totals(*learned)
    context = df.sparkSession.sparkContext
    top = words.orderBy(F.desc("total"), "key").limit(COMMON_WORDS).select("key", "n", "total").toArrow()
    common = context.broadcast(sorted_table(top))
    rare = words.limit(0)
    if top.num_rows == COMMON_WORDS:
        key, least = top["key"][-1].as_py(), top["total"][-1].as_py()
        rare = words.filter((F.col("total") < least) | ((F.col("total") == least) & (F.col("key") > key)))
    upper = F.call_function("shiftrightunsigned", F.col("key"), F.lit(32))
    rare = rare.filter("n > 0").select(F.call_function("shiftrightunsigned", upper * F.lit(segments), F.lit(32)).alias("segment"), "key", "n")

    filters = build_segments(texts.select("text", "learn"), common, segments, tokens)
    frequent = context.broadcast(sorted_table(filters.select(F.inline(F.arrays_zip("key", "n"))).toArrow()))
    scored = _score_frequent(texts, common, frequent, totals, segments)
    more = _score_others(scored, filters, rare, totals)
    sum_of = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.drop("probes").join(more, ["chunk", "place"], "left").select(
        *[F.col("row").getField(c).alias(c) for c in kept], "n_tokens", sum_of("known", "more_known").alias("n_known"), F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (sum_of("logs", "more_logs") - F.col("n_tokens") * F.log10(F.lit(float(totals.tokens + totals.words + 1)))).alias("base_score"),
        sum_of("score", "more_score").alias("score"),
    )
