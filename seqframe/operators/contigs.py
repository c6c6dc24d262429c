"""Assemble reads into unbranched contigs, on the graph of their k-mers.

A k-mer is solid if it occurs often enough to be no sequencing error. Two solid k-mers are joined
if each is the other's only neighbour on that side. Both strands are in the graph, so each contig
comes up twice, once in each direction; one of the two is kept.

Neighbours mostly hold the same least m-mer, so k-mers are dealt to parts by it and joined there into
fragments of about ten. Only a k-mer whose two ends belong to different parts goes to both. It is the
seam at which their fragments are then glued, in rounds that each leave fewer of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.functions.shipping import ship_with_tasks
from seqframe.operators.kmers import decode_kmer, mer_ranks, packed_kmer_counts, part_of, twins
from seqframe.plans.steps import written

ship_with_tasks(__name__)

PART_KMERS = 200_000  # k-mers that a task joins at a time


def _end_parts(code: np.ndarray, k: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that the first and the last k - 1 letters of each k-mer belong to, the same on both strands."""
    first, last = (np.full(code.size, 2**64 - 1, np.uint64) for _ in range(2))
    ranks = list(mer_ranks(code, k))
    for rank in ranks[1:]:
        first = np.minimum(first, rank)
    for rank in ranks[:-1]:
        last = np.minimum(last, rank)
    return part_of(first, parts), part_of(last, parts)


def _dealt(k: int, parts: int):
    """K-mers with the ``part`` that they go to, and whether their ``left`` and ``right`` end belongs to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, n = (batch.column(c).to_numpy() for c in ("code", "n"))
            first, last = _end_parts(code, k, parts)
            apart = first != last
            columns = (np.append(first, last[apart]), np.append(code, code[apart]), np.append(n, n[apart]),
                       np.append(np.ones_like(apart), apart[apart] < 1), np.append(~apart, apart[apart]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["part", "code", "n", "left", "right"])

    return run


def _ranked(before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow ``before`` (-1: none) from each node: the first node, the steps to it, and the least node on the way."""
    node = np.arange(before.size)
    first, steps = np.where(before < 0, node, before), (before >= 0).astype(np.int64)
    least = np.minimum(node, first)
    for _ in range(before.size.bit_length()):
        steps, least, first = steps + steps[first], np.minimum(least, least[first]), first[first]
    return first, steps, least


def _joined(k: int):
    """Join the k-mers of a part, on both strands, into fragments."""

    def alone(shared: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, at, count = np.unique(shared, return_index=True, return_counts=True)
        return values[count == 1], nodes[at[count == 1]]

    def run(part: pa.Table) -> pa.Table:
        one, n, left, right = (part.column(c).to_numpy() for c in ("code", "n", "left", "right"))
        other = twins(one, k)
        code, twin, n, least = np.append(one, other), np.append(other, one), np.append(n, n), np.append(one, one)
        left, right = np.append(left, right), np.append(right, left)

        ending, x = alone(code[right] % 4 ** (k - 1), np.flatnonzero(right))
        beginning, y = alone(code[left] >> 2, np.flatnonzero(left))
        _, i, j = np.intersect1d(ending, beginning, assume_unique=True, return_indices=True)
        x, y = x[i], y[j]
        joined = (code[x] != code[y]) & (twin[x] != code[y])
        before = np.full(code.size, -1)
        before[y[joined]] = x[joined]

        first, steps, lowest = _ranked(before)
        ring = before[first] >= 0
        opened = ring & (before == lowest)  # a ring within the part is cut after its lowest node
        seam = np.where(opened, code[before], code)
        if ring.any():
            before[opened] = -1
            first, steps, _ = _ranked(before)

        order = np.lexsort((steps, first))
        begins = np.flatnonzero(steps[order] == 0)
        heads, tails = order[begins], order[np.append(begins[1:], order.size) - 1]
        # A fragment that begins at a seam leaves that k-mer to the one before it; others spell their first k-mer.
        letters = np.ones(code.size, np.int64)
        letters[heads] = np.where(opened[heads], 1, np.where(left[heads], k, 0))
        ends = np.cumsum(letters[order])
        place = np.repeat(ends, letters[order]) - 1 - np.arange(ends[-1])
        text = np.frombuffer(b"ACGT", np.uint8)[(np.repeat(code[order], letters[order]) >> 2 * place) % 4]
        offsets = np.append(0, ends[np.append(begins[1:], order.size) - 1]).astype(np.int32)
        return pa.table({
            "before": pa.array(seam[heads], mask=left[heads] & ~opened[heads]),
            "after": pa.array(code[tails], mask=right[tails] & ~ring[tails]),
            "text": pa.StringArray.from_buffers(heads.size, pa.py_buffer(offsets), pa.py_buffer(text)),
            "n": np.add.reduceat(np.where(letters > 0, n, 0)[order], begins),
            "least": np.minimum.reduceat(least[order], begins),
        })

    return run


def fragments(kmers: DataFrame, k: int, parts: int) -> DataFrame:
    """Pieces of the contigs of ``kmers`` (``code`` and ``n``), joined within each of ``parts`` parts.

    ``before`` and ``after`` are the k-mers at which a piece goes on, null at a contig's ends; ``text``
    has the letters after ``before`` up to and with ``after``. ``n`` sums the counts of its k-mers, and
    ``least`` is the least of them on either strand.
    """
    dealt = kmers.mapInArrow(_dealt(k, parts), "part long, code long, n long, left boolean, right boolean")
    return dealt.groupBy("part").applyInArrow(_joined(k), "before long, after long, text string, n long, least long")


def _glued(pieces: DataFrame) -> DataFrame:
    """Glue pieces at their seams until each is a whole contig, or a ring with one seam left.

    In each round a piece goes to the seam of its two that has the higher random rank, so that about a
    third of all seams get both of their pieces.
    """
    whole, before, after, seam = [], F.col("before"), F.col("after"), F.col("seam")
    while True:
        pieces = written(pieces, "contig-pieces")
        done = before.eqNullSafe(after)
        whole.append(pieces.filter(done))
        rest = pieces.filter(~done)
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, whole)
        rank = lambda c: F.xxhash64(c, F.lit(len(whole)))
        higher = F.when(before.isNull(), after).when(after.isNull() | (rank(before) > rank(after)), before).otherwise(after)
        met = rest.withColumn("seam", higher).groupBy("seam").agg(
            F.max(F.when(after == seam, F.struct("before", "text"))).alias("a"), F.max(F.when(before == seam, F.struct("after", "text"))).alias("b"),
            F.sum("n").alias("n"), F.min("least").alias("least"))
        text = F.concat(F.coalesce("a.text", F.lit("")), F.coalesce("b.text", F.lit("")))
        pieces = met.select(
            F.when(F.col("a").isNull(), seam).otherwise(F.col("a.before")).alias("before"),
            F.when(F.col("b").isNull(), seam).otherwise(F.col("b.after")).alias("after"), text.alias("text"), "n", "least")


def assemble_contigs(reads: DataFrame, k: int = 31, least_count: int = 3, part_kmers: int = PART_KMERS) -> DataFrame:
    """Contigs of the reads' ``sequence``: ``contig``, ``length`` and ``mean_count`` of its k-mers.

    A contig is a longest chain of joined k-mers that occur ``least_count`` times or more, on
    either strand. A closed ring is opened where its text is least. k must be odd, and 31 at most.
    """
    if k % 2 == 0:
        raise ValueError("k must be odd, or a k-mer could be its own reverse complement")
    solid = written(packed_kmer_counts(reads, k).filter(F.col("n") >= least_count), "contig-kmers")
    found = _glued(fragments(solid, k, 1 + solid.count() // part_kmers))

    # Of a contig's two strands the lesser text is kept; of a ring's, the one with the least k-mer.
    text, size = F.col("text"), F.length("text")
    lines = found.filter("before is null").filter(F.left(text, F.lit(k)) < F.reverse(F.translate(F.right(text, F.lit(k)), "ACGT", "TGCA")))
    rings = found.filter("before is not null").withColumn("around", F.repeat(text, (F.lit(k - 1) / size).cast("int") + 3))
    rings = rings.withColumn("at", F.instr("around", decode_kmer(F.col("least"), k))).filter("at > 0")
    contigs = lines.select(text.alias("contig"), "n").unionByName(rings.select(F.substring("around", F.col("at"), size + k - 1).alias("contig"), "n"))
    length = F.length("contig").cast("long")
    return contigs.select("contig", length.alias("length"), (F.col("n") / (length - k + 1)).alias("mean_count"))
