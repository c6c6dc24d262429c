"""Fingerprint documents by locally consistent parsing.

Deterministic coin tossing compares each symbol with the one before it and boils the difference
down to a small number; a phrase begins wherever that number has a local peak. Where phrases
begin thus depends on a few neighbouring symbols only, so equal passages are cut alike whatever
stands before them. Phrases get names by their content and are the symbols of the next level.
The fingerprint is a sketch of the names on the upper levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, written
from seqframe.llm.words import joined_bytes, mix, run_keys

ship_with_tasks(__name__)

LEVELS = 5
LOWEST = 2  # the level whose phrases, about a dozen bytes long, enter the sketch first
SLOTS = 64
EMPTY = "----"


def toss(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus its value there.

    The first symbol of a row, at ``firsts``, is compared with itself.
    """
    symbols = symbols.astype(np.uint64)
    differ = symbols ^ np.concatenate((symbols[:1], symbols[:-1]))
    differ[firsts] = 0
    low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))  # 64 if they are equal
    return 2 * low + ((symbols >> np.minimum(low, 63).astype(np.uint64)) & np.uint64(1)).astype(np.uint8)


def parse(symbols: np.ndarray, names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every row, and where each row begins among them."""
    firsts = rows[:-1][np.diff(rows) > 0]
    coins = toss(toss(symbols, firsts), firsts)
    peak = np.zeros(len(coins), bool)
    peak[1:-1] = (coins[1:-1] > coins[:-2]) & (coins[1:-1] >= coins[2:])
    peak[np.append(firsts[1:], len(coins))[: len(firsts)] - 1] = False  # the last symbol has no right neighbour
    peak[firsts] = True
    starts = np.flatnonzero(peak)
    return run_keys(names, starts, np.append(starts[1:], len(names))[: len(starts)]), np.searchsorted(starts, rows)


def fingerprints(texts: list[str]) -> list[str]:
    """A fingerprint of 64 slots of four hexadecimal digits for each text."""
    data, rows = joined_bytes(pa.array(texts, pa.string()))
    symbols = names = mix(data.astype(np.uint64) + np.uint64(1))
    found, owner = [], []
    for level in range(1, LEVELS + 1):
        names, rows = parse(symbols, names, rows)
        symbols = names
        if level >= LOWEST:
            found.append(names)
            owner.append(np.repeat(np.arange(len(texts)), np.diff(rows)))
    names, owner = mix(np.concatenate(found)), np.concatenate(owner)
    slot = owner * SLOTS + (names >> np.uint64(58)).astype(np.int64)
    lowest = np.full(len(texts) * SLOTS, np.uint64(2**64 - 1))
    np.minimum.at(lowest, slot, names)
    digits = lowest.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 6:].tobytes().hex()
    used = lowest != np.uint64(2**64 - 1)
    slots = [digits[4 * i : 4 * i + 4] if u else EMPTY for i, u in enumerate(used.tolist())]
    return ["".join(slots[i : i + SLOTS]) if texts[i // SLOTS] else EMPTY * SLOTS for i in range(0, len(slots), SLOTS)]


def likeness(a: str, b: str) -> float:
    """Share of the used slots in which two fingerprints agree; 1 for two empty ones."""
    pairs = [(a[i : i + 4], b[i : i + 4]) for i in range(0, 4 * SLOTS, 4)]
    used = [p for p in pairs if p != (EMPTY, EMPTY)]
    return sum(x == y for x, y in used) / len(used) if used else 1.0


def splice(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many of the first characters of ``other``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + other[:cut]


def _compared(keys: list[int], texts: list[str], marks: list[str], following: list[str], following_marks: list[str]) -> list[list]:
    edited = [splice(a, b) for a, b in zip(texts, following)]
    edited_marks = fingerprints(edited) if edited else []
    return [
        keys, [len(t) for t in texts], [hashlib.sha256(t.encode()).hexdigest() for t in edited], marks, edited_marks,
        [likeness(a, b) for a, b in zip(marks, edited_marks)], [likeness(a, b) for a, b in zip(marks, following_marks)],
    ]


RESULT = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


FIELDS = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "part", "first", "text"]
TYPES = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.bool_(), pa.string()]


def _table(columns: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], names=FIELDS[: len(columns)])


def compare_with_next(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, its edited form and compare it with the next text.

    The next text is that of the next smaller integer ``key``; the smallest is followed by the
    largest. The edited form ends with the beginning of the next text in place of its own last
    third (``splice``). Null texts count as empty; equal texts have equal fingerprints. Of equal
    keys, the order is that of their texts; null keys come last. A single row follows itself.

    Rows are range-partitioned by key and compared in order within each task. Only the first and
    last text of each partition are compared afterwards.
    """
    docs = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = docs.repartitionByRange(F.desc_nulls_last("key")).sortWithinPartitions(F.desc_nulls_last("key"), "text")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None  # the last text so far: key, text, fingerprint
        edge = lambda key, text, first: _table([[key], *[[None]] * 6, [part], [first], [text]])
        for batch in small_batches(batches, "text"):
            keys, texts = batch.column("key").to_pylist(), batch.column("text").to_pylist()
            marks = fingerprints(texts)
            if held is None:
                yield edge(keys[0], texts[0], True)
            else:
                keys, texts, marks = [held[0], *keys], [held[1], *texts], [held[2], *marks]
            held = keys[-1], texts[-1], marks[-1]
            yield _table([*_compared(keys[:-1], texts[:-1], marks[:-1], texts[1:], marks[1:]), *[[None] * (len(keys) - 1)] * 3])
        if held:
            yield edge(held[0], held[1], False)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            keys, texts, following = (batch.column(c).to_pylist() for c in ("key", "text", "following"))
            yield _table(_compared(keys, texts, fingerprints(texts), following, fingerprints(following)))

    rows = written(ordered.mapInArrow(within, f"{RESULT}, part int, first boolean, text string"), "fingerprints")
    edges = rows.filter("text is not null")
    heads, tails = edges.filter("first"), edges.filter("not first").select("key", "text", "part")
    parts = heads.select("part")  # one row for each partition that has texts
    order = parts.withColumn("next", F.lead("part").over(Window.orderBy("part"))).join(parts.agg(F.min("part").alias("lowest")), F.lit(True))
    order = order.select("part", F.coalesce("next", "lowest").alias("next"))
    pairs = tails.join(order, "part").join(heads.select(F.col("part").alias("next"), F.col("text").alias("following")), "next")
    done = rows.filter("text is null").drop("part", "first", "text")
    return done.union(pairs.select("key", "text", "following").mapInArrow(across, RESULT)).withColumnRenamed("key", key)
