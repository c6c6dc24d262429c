"""Merge neighbouring symbols of many words at once, by the ranks of a byte-pair vocabulary.

The words lie one after the other in a flat NumPy array. In each round every word merges its
own pair of the lowest rank wherever it occurs, from the left; words without a pair that can be
merged leave the arrays. A round is a few array passes, and a word of any length needs at most
as many rounds as it holds different pairs.
"""

from __future__ import annotations

import numpy as np

from seqframe.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

NEVER = np.int32(2**31 - 1)
BLOCK = 1 << 18  # values gathered at a time


def gather_runs(values: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``at`` of ``values`` one after the other, and where each ends; run i ends at ends[i + 1]."""
    size = ends[at + 1] - ends[at]
    stops = run_ends(size)
    out = np.empty(stops[-1], values.dtype)
    # In blocks, as the places to read from take many times the room of the values.
    blocks = np.unique(np.append(np.searchsorted(stops, np.arange(0, stops[-1], BLOCK)), len(at)))
    for lo, hi in zip(blocks, blocks[1:]):
        shift = np.repeat(ends[at[lo:hi]] - stops[lo:hi], size[lo:hi])
        out[stops[lo] : stops[hi]] = values[np.arange(stops[lo], stops[hi]) + shift]
    return out, stops


def run_ends(size: np.ndarray) -> np.ndarray:
    """Where runs of these sizes end, with a 0 before the first."""
    return np.append(0, np.cumsum(size, dtype=np.int64))


class PairTable:
    """Which pairs of symbols merge, in what order, and into what.

    ``left``, ``right`` and ``merged`` list the pairs from the lowest rank on. A symbol's own
    pair must come before all pairs that it is part of; merging all occurrences of a pair at once
    then gives the same as merging them one by one.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        made = np.full(max(map(np.max, (left, right, merged))) + 1, -1)
        made[merged] = np.arange(len(merged))
        if (np.maximum(made[left], made[right]) >= np.arange(len(merged))).any():
            raise ValueError("a pair comes before one that its parts are merged from")
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys)
        self.keys, self.rank, self.merged = keys[order], order.astype(np.int32), merged.astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NEVER`` if it doesn't merge. Negative symbols merge with nothing."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER)

    def merge(self, symbols: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of each word's symbols, and how many; ``size`` has no zeros."""
        done, owner, last = [], np.arange(len(size)), np.zeros(len(symbols), bool)
        last[np.cumsum(size) - 1] = True
        ranks = np.full(len(symbols), NEVER)
        ranks[:-1] = self.ranks(symbols[:-1], symbols[1:])
        ranks[last] = NEVER
        while len(size):
            low = np.minimum.reduceat(ranks, np.cumsum(size) - size)
            busy = low != NEVER
            if not busy.all():
                kept = np.repeat(busy, size)
                done.append((owner[~busy], size[~busy], symbols[~kept]))
                symbols, ranks, last, owner, size, low = symbols[kept], ranks[kept], last[kept], owner[busy], size[busy], low[busy]
                if not len(size):
                    break
            at = np.flatnonzero(ranks == np.repeat(low, size))
            # Of pairs that overlap, such as the two in "aaa", every other one is merged.
            order = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - first) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            last[at] = last[at + 1]
            size = size - np.bincount(np.searchsorted(np.cumsum(size), at, "right"), minlength=len(size))
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, ranks, last = symbols[left], ranks[left], last[left]
            at = at - np.arange(len(at))
            ranks[at] = NEVER
            for pair in (at[~last[at]], at[at > 0] - 1):
                pair = pair[~last[pair]]
                ranks[pair] = self.ranks(symbols[pair], symbols[pair + 1])
        owners, sizes, parts = map(np.concatenate, zip(*done)) if done else (owner, size, symbols)
        order = np.argsort(owners)
        return gather_runs(parts, run_ends(sizes), order)[0], sizes[order]
