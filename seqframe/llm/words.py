"""Words of whole Arrow text columns as 64-bit keys in flat NumPy arrays.

A batch of texts is handled as one run of UTF-8 bytes, so cutting and hashing words costs a
few array passes instead of one Python object per word. Equal words have equal keys; two
different words share a key with a probability of about 2**-58.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqframe.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

SEGMENT_BYTES = 1 << 20  # bytes hashed at a time; the temporaries take about 30 times as much
_BASE = 0x9E3779B97F4A7C13


def _table(separators: list[int]) -> np.ndarray:
    """Byte table: separators become 0, A-Z become a-z, all else stays."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255  # NUL can be part of a word; no UTF-8 text holds byte 255
    table[separators] = 0
    return table


#: Words split at ASCII white space: ``[^\x20\x09-\x0D]+``.
SPACED = _table([0x20, *range(0x09, 0x0E)])
#: Words of digits, letters and all non-ASCII characters: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``
#: after lower-casing A-Z.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """The words of a column: row ``i`` has the words ``keys[rows[i]:rows[i + 1]]``."""

    keys: np.ndarray  # uint64
    rows: np.ndarray  # int64, one more than there are rows
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # one past its last byte
    data: np.ndarray  # the texts' bytes, each text followed by a space
    begins: np.ndarray  # first byte of each row in ``data``, and the end

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_kept_powers: list[np.ndarray] = []  # of one segment, filled in the tasks


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if size <= SEGMENT_BYTES and _kept_powers:
        return [p[:size] for p in _kept_powers]
    out = []
    for step in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, step, np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    if size == SEGMENT_BYTES:
        _kept_powers.extend(out)
    return out


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a space after each one, and where each row begins.

    Null counts as empty.
    """
    text = pa.large_string()
    spaced = pc.binary_join_element_wise(column.cast(text).fill_null(""), pa.scalar("", text), pa.scalar(" ", text))
    if isinstance(spaced, pa.ChunkedArray):
        spaced = spaced.combine_chunks()
    _, offsets, data = spaced.buffers()
    starts = np.frombuffer(offsets, np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    if data is None or not len(spaced):
        return np.zeros(0, np.uint8), np.zeros(len(spaced) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def run_keys(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Key of each run of symbols, which depends on what is in the run and not on its place."""
    size = len(symbols)
    powers, inverses = (p[:size] for p in _powers(size if size < 1 << 16 else max(size, SEGMENT_BYTES)))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(symbols * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def _segment_words(low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and keys of the words in bytes that end with a separator."""
    inside = low != 0
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        change = np.concatenate(([0], change))
    starts, ends = change[::2], change[1::2]
    return starts, ends, run_keys(_LETTERS[low], starts, ends)


def cut_words(column: pa.Array, table: np.ndarray) -> Words:
    """Cut and hash the words of every text; null texts have none."""
    data, begins = joined_bytes(column)
    parts, at, span = [], 0, SEGMENT_BYTES
    while at < len(data):
        low = table[data[at : at + span]]
        if at + span < len(data):
            gap = int(np.argmin(low[::-1]))  # back to the last separator
            if low[len(low) - 1 - gap]:
                span *= 2  # one word fills the segment
                continue
            low = low[: len(low) - gap]
        starts, ends, keys = _segment_words(low)
        parts.append((starts + at, ends + at, keys))
        at, span = at + len(low), SEGMENT_BYTES
    none = np.zeros(0, np.int64)
    starts, ends, keys = map(np.concatenate, zip(*parts)) if parts else (none, none, none.astype(np.uint64))
    return Words(keys, np.searchsorted(starts, begins), starts, ends, data, begins)


class Vocabulary:
    """Numbers for a small set of words: the place of each in ``keys``, which are sorted."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.low_bits = np.zeros(1 << 16, bool)  # tells most other words apart at once
        self.low_bits[self.keys & np.uint64(0xFFFF)] = True

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word, -1 if it isn't in the vocabulary."""
        out = np.full(len(keys), -1, np.int32)
        maybe = np.flatnonzero(self.low_bits[keys & np.uint64(0xFFFF)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            known = self.keys[at] == keys[maybe]
            out[maybe[known]] = at[known]
        return out


def sequence_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Key of the ``length`` words from each position on; shorter by ``length - 1``."""
    count = max(0, len(keys) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(_BASE) + keys[i : i + count])
    return out
