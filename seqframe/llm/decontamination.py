"""Find benchmark passages quoted in documents with suffix arrays, and remove the documents.

Each shard of documents (a few megabytes) gets a suffix array over its words. Every suffix of
the benchmark texts is looked up in it by binary search, which gives all places where a window
of the benchmark stands; windows that continue each other are joined to the longest verbatim
matches. Documents are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import set_apart, with_text_columns, without
from seqframe.llm.words import ALPHANUMERIC, Vocabulary, Words, cut_words

ship_with_tasks(__name__)

WINDOW = 13
BLOCK_BYTES = 16 << 20  # benchmark text that is broadcast at a time
MATCH_TYPE = "array<struct<item: string, item_start: int, start: int, length: int>>"
MATCH_FIELDS = ["item", "item_start", "start", "length"]


class Benchmark:
    """Benchmark texts as numbers: every word that occurs in them has one."""

    def __init__(self, texts: list[str | None], window: int):
        words = cut_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        sizes = np.diff(words.rows)
        self.vocabulary = Vocabulary(words.keys)
        self.numbers = self.vocabulary.number(words.keys)
        # A suffix is looked up if a whole window starts there; a shorter item is one window.
        need = np.repeat(np.minimum(sizes, window), sizes)
        rest = np.repeat(words.rows[1:], sizes) - np.arange(len(self.numbers))
        self.suffixes = np.flatnonzero(rest >= need)
        self.need = need[self.suffixes]
        self.item = np.repeat(np.arange(len(sizes)), sizes)[self.suffixes]
        self.item_start = self.suffixes - words.rows[self.item]
        self.depth, self.shortest = int(self.need.max(initial=1)), int(self.need.min(initial=window))


class Matches(NamedTuple):
    """Longest verbatim matches: where they start in the shard, their words, item and place in it."""

    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_start: np.ndarray


def suffix_array(text: np.ndarray, depth: int, shortest: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` in the order of their first ``depth`` words.

    Suffixes with fewer than ``shortest`` benchmark words before the next foreign word (-1)
    can hold no match and are left out.
    """
    foreign = np.flatnonzero(text < 0)
    run = np.repeat(foreign, np.diff(foreign, prepend=-1)) - np.arange(foreign[-1] + 1)
    starts = np.flatnonzero(run >= max(shortest, 1))
    return starts[np.lexsort([text[starts + i] for i in reversed(range(depth))])]


def _bound(column: np.ndarray, value: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in many sorted slices at once: where each value starts, or ends if ``after``."""
    low, high = low.copy(), high.copy()
    while len(busy := np.flatnonzero(low < high)):
        middle = (low[busy] + high[busy]) // 2
        below = column[middle] <= value[busy] if after else column[middle] < value[busy]
        low[busy[below]] = middle[below] + 1
        high[busy[~below]] = middle[~below]
    return low


def search(text: np.ndarray, array: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Every (place in the text, benchmark suffix) where the suffix's window stands."""
    low = np.zeros(len(bench.suffixes), np.int64)
    high = np.full(len(bench.suffixes), len(array), np.int64)
    for depth in range(bench.depth):
        alive = np.flatnonzero((bench.need > depth) & (low < high))
        column, word = text[array + depth], bench.numbers[bench.suffixes[alive] + depth]
        first = _bound(column, word, low[alive], high[alive], False)
        high[alive] = _bound(column, word, first, high[alive], True)
        low[alive] = first
    count = high - low
    suffix = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count)
    return array[low[suffix] + nth], suffix


def longest_matches(text: np.ndarray, bench: Benchmark) -> Matches:
    """Join windows that continue each other, in the text and in the item, to whole matches."""
    place, suffix = search(text, suffix_array(text, bench.depth, bench.shortest), bench)
    shift = place - bench.suffixes[suffix]
    order = np.lexsort([place, shift, bench.item[suffix]])
    place, suffix, shift = place[order], suffix[order], shift[order]
    item = bench.item[suffix]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1 if len(first) else first
    length = place[last] - place[first] + bench.need[suffix[last]]
    return Matches(place[first], length, item[first], bench.item_start[suffix[first]])


def _spaced(words: Words, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """The shard's word numbers with a foreign word after each row, and where the rows start."""
    starts = words.rows + np.arange(len(words.rows))
    text = np.full(starts[-1] + bench.depth, -1, np.int32)
    text[np.arange(len(words.keys)) + words.row_of_word()] = bench.vocabulary.number(words.keys)
    return text, starts


def _blocks(benchmark: DataFrame, item: str, text: str) -> list[tuple[list, list]]:
    """The benchmark in blocks of bounded size, read one row at a time."""
    blocks, held = [([], [])], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).filter(F.col(text).isNotNull()).distinct()
    for item_id, body in rows.toLocalIterator():
        if held > BLOCK_BYTES:
            blocks.append(([], []))
            held = 0
        held += len(body)
        blocks[-1][0].append(item_id)
        blocks[-1][1].append(body)
    return blocks


def _finder(block, window: int):
    """Start the search for one broadcast block of items."""

    def start():
        items, texts = block.value
        bench, names = Benchmark(texts, window), pa.array(items, pa.string())

        def compute(column: pa.Array) -> list:
            words = cut_words(column, ALPHANUMERIC)
            text, starts = _spaced(words, bench)
            found = longest_matches(text, bench)
            found = Matches(*(x[np.argsort(found.start, kind="stable")] for x in found))
            row = np.searchsorted(starts, found.start, "right") - 1
            numbers = (pa.array(x, pa.int32()) for x in (found.item_start, found.start - starts[row], found.length))
            matches = pa.StructArray.from_arrays([names.take(pa.array(found.item)), *numbers], MATCH_FIELDS)
            offsets = np.searchsorted(found.start, starts).astype(np.int32)
            return [np.diff(words.rows), pa.ListArray.from_arrays(offsets, matches)]

        return compute

    return start


def _covered(matches: Column) -> Column:
    """Number of words inside any of the matches, which may overlap."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), (done["words"] + fresh).alias("words"))

    return F.aggregate(spans, zero, add, lambda done: done["words"])


def find_quotes(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``n_hit`` to every row of ``df``.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. ``matches``
    lists the longest verbatim matches of at least ``window`` words with a benchmark text: the
    item and the places in both (words from 0). An item with fewer words matches as a whole.
    ``n_hit`` counts the words inside any match. Null and empty texts have no words, in documents
    and benchmark alike; an empty benchmark matches nothing. Other columns and repeated rows
    pass through; columns named like a result are replaced.

    The benchmark is broadcast in blocks of bounded size; each further block adds one more pass
    over the texts within the same task.
    """
    context, parts = df.sparkSession.sparkContext, []
    df = without(df, ["n_words", "n_hit", "matches"])
    for k, block in enumerate(_blocks(benchmark, item, item_text)):
        parts.append(f"_matches_{k}")
        df = with_text_columns(df, text, f"n_words long, {parts[-1]} {MATCH_TYPE}", _finder(context.broadcast(block), window))
    found = df.withColumn("matches", F.concat(*parts)).drop(*parts)
    return found.withColumn("n_hit", F.when(F.size("matches") == 0, F.lit(0).cast("long")).otherwise(_covered(F.col("matches"))))


def contaminated() -> Column:
    """Whether at least one word in twenty stands inside a benchmark match."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", **columns: str) -> DataFrame:
    """The rows of ``df`` that are not contaminated, with their own columns."""
    narrow, whole = set_apart(df, text)
    return whole(find_quotes(narrow, benchmark, text, **columns).filter(~contaminated()))
