"""Canonical k-mer counting.

A k-mer occurrence is a window of k bases that are all A, C, G or T (case ignored); it
counts under the lesser, in byte order, of itself and its reverse complement.

``kmer_counts`` cuts reads at other symbols, explodes each fragment's window positions
and cuts both strands with ``substring`` in a code-generated projection; map-side partial
aggregation collapses repeats before the shuffle on the k-mer.

``kmer_counts_packed`` is an alternative for k up to 31: per Arrow batch of reads, NumPy
encodes each window in 2 bits per base (a 64-bit code whose order is the k-mer's byte
order), keeps the canonical code and counts distinct codes, so the shuffle carries
8-byte keys. Measured on local[8] it was about 1.35 times faster on 26 M high-diversity
windows, where the shuffle of mostly distinct k-mers dominates both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqframe.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

MAX_PACKED_K = 31
# Bases in one vectorised chunk: bounds the task's working memory (a few int64 arrays).
CHUNK_BASES = 4_000_000
_INVALID = 4


def _lookup() -> np.ndarray:
    table = np.full(256, _INVALID, dtype=np.int64)
    for code, base in enumerate("ACGT"):
        table[ord(base)] = code
        table[ord(base.lower())] = code
    return table


def _canonical_codes(seqs: list[str], k: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Canonical code of each k-mer of the sequences, and the byte of the joined sequences it starts at."""
    joined = "\x00".join(seqs).encode("utf-8")
    b = table[np.frombuffer(joined, dtype=np.uint8)]
    n = b.size - k + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bad = np.concatenate(([0], np.cumsum(b == _INVALID)))
    valid = (bad[k:] - bad[:-k]) == 0
    digits = np.where(b == _INVALID, 0, b)
    fwd = np.zeros(n, dtype=np.int64)
    rev = np.zeros(n, dtype=np.int64)
    for j in range(k):
        fwd = fwd * 4 + digits[j : j + n]
    for j in range(k - 1, -1, -1):
        rev = rev * 4 + (3 - digits[j : j + n])
    return np.minimum(fwd, rev)[valid], np.flatnonzero(valid)


def _count_chunk(seqs: list[str], k: int, table: np.ndarray):
    """Distinct canonical codes and their counts over a list of sequences."""
    return np.unique(_canonical_codes(seqs, k, table)[0], return_counts=True)


def _partial_counts(k: int):
    table = _lookup()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seqs = [s for s in batch.column(0).to_pylist() if s is not None and len(s) >= k]
            chunk, size = [], 0
            for s in seqs + [None]:
                if s is not None:
                    chunk.append(s)
                    size += len(s)
                if chunk and (s is None or size >= CHUNK_BASES):
                    codes, counts = _count_chunk(chunk, k, table)
                    if codes.size:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(codes, pa.int64()), pa.array(counts.astype(np.int64), pa.int64())],
                            ["code", "n"],
                        )
                    chunk, size = [], 0

    return run


def twins(code: np.ndarray, k: int) -> np.ndarray:
    """The reverse complement of each k-mer."""
    twin, rest = np.zeros_like(code), code.copy()
    for _ in range(k):
        twin, rest = twin * 4 + 3 - rest % 4, rest // 4
    return twin


def mer_ranks(code: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """A random rank of each m-mer of the k-mers, from the last to the first, the same on both strands; m is a third of k."""
    m, twin = (k + 2) // 3, twins(code, k)
    for at in range(k - m + 1):
        mer = np.minimum((code >> 2 * at) % 4**m, (twin >> 2 * (k - m - at)) % 4**m)
        yield mer.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def part_of(rank: np.ndarray, parts: int) -> np.ndarray:
    """The part, of ``parts``, that k-mers go to by the least rank of their m-mers, as neighbours mostly share it."""
    return ((rank ^ (rank >> np.uint64(32))) % np.uint64(parts)).astype(np.int64)


def decode_kmer(code, k: int):
    """The k-mer that a code in 2 bits per base stands for."""
    return F.translate(F.lpad(F.conv(code.cast("string"), 10, 4), k, "0"), "0123", "ACGT")


def packed_kmer_counts(staged: DataFrame, k: int) -> DataFrame:
    """Canonical k-mer counts as ``code`` (2 bits per base, ordered like the k-mers) and ``n``; k up to 31."""
    if not 1 <= k <= MAX_PACKED_K:
        raise ValueError(f"k must be between 1 and {MAX_PACKED_K}")
    seqs = staged.select("sequence").filter(F.col("sequence").isNotNull())
    partial = seqs.mapInArrow(_partial_counts(k), "code bigint, n bigint")
    return partial.groupBy("code").agg(F.sum("n").cast("bigint").alias("n"))


def kmer_counts_packed(staged: DataFrame, k: int = 21) -> DataFrame:
    """Canonical k-mer counts via the NumPy map-side combine (k up to 31)."""
    return packed_kmer_counts(staged, k).select(decode_kmer(F.col("code"), k).alias("kmer"), "n")


def _distinct_codes(k: int):
    table = _lookup()

    def pieces(rows: list[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
        """Groups of sequences of up to ``CHUNK_BASES``; longer ones are cut, with k - 1 bases in common."""
        group, size = [], 0
        for row, s in rows:
            for at in range(0, len(s) - k + 1, CHUNK_BASES):
                part = s[at : at + CHUNK_BASES + k - 1]
                if group and size + len(part) > CHUNK_BASES:
                    yield group
                    group, size = [], 0
                group.append((row, part))
                size += len(part)
        if group:
            yield group

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seqs = batch.column("sequence").to_pylist()
            for group in pieces([(i, s) for i, s in enumerate(seqs) if s]):
                codes, at = _canonical_codes([s for _, s in group], k, table)
                ends = np.cumsum([len(s.encode()) + 1 for _, s in group])
                rows = np.array([i for i, _ in group])[np.searchsorted(ends, at, "right")]
                order = np.lexsort((codes, rows))
                rows, codes = rows[order], codes[order]
                new = np.append(True, (np.diff(rows) != 0) | (np.diff(codes) != 0))[: len(rows)]
                kept = batch.select([n for n in batch.schema.names if n != "sequence"]).take(pa.array(rows[new]))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(codes[new])], names=[*kept.schema.names, "code"])

    return run


def distinct_kmers(df: DataFrame, k: int) -> DataFrame:
    """The canonical k-mers of each row's ``sequence`` as ``code``, once per row, with the other columns (k up to 31).

    Only of sequences over ``CHUNK_BASES`` bases may a k-mer come more than once.
    """
    if not 1 <= k <= MAX_PACKED_K:
        raise ValueError(f"k must be between 1 and {MAX_PACKED_K}")
    others = [f for f in df.schema.fields if f.name != "sequence"]
    return df.mapInArrow(_distinct_codes(k), T.StructType([*others, T.StructField("code", T.LongType())]))


def _shared_by_row(group: list[tuple[int, str]], k: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Canonical codes of numbered sequences, with the number of each one's sequence and its place in the joined text."""
    codes, at = _canonical_codes([s for _, s in group], k, table)
    ends = np.cumsum([len(s.encode()) + 1 for _, s in group])
    return codes, np.array([i for i, _ in group])[np.searchsorted(ends, at, "right")], at


def _groups(seqs: list[str | None], k: int) -> Iterator[list[tuple[int, str]]]:
    """The sequences that hold k-mers, numbered, in groups of about ``CHUNK_BASES``."""
    group, size = [], 0
    for i, s in enumerate(seqs):
        if s is not None and len(s) >= k:
            group.append((i, s))
            size += len(s)
            if size >= CHUNK_BASES:
                yield group
                group, size = [], 0
    if group:
        yield group


def _pieces(k: int, parts: int):
    table = _lookup()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch.column("sequence").to_pylist(), k):
                codes, row, at = _shared_by_row(group, k, table)
                if not codes.size:
                    continue
                part = part_of(np.minimum.reduce(list(mer_ranks(codes, k))), parts)
                breaks = (np.diff(row) != 0) | (np.diff(part) != 0) | (np.diff(at) != 1)
                begins = np.append(0, np.flatnonzero(breaks) + 1)
                lasts = np.append(begins[1:], at.size) - 1
                joined = "\x00".join(s for _, s in group).encode()
                texts: dict[tuple[int, int], list[bytes]] = {}
                for r, p, a, b in zip(row[begins].tolist(), part[begins].tolist(), at[begins].tolist(), at[lasts].tolist()):
                    texts.setdefault((r, p), []).append(joined[a : b + k])
                kept = batch.select([n for n in batch.schema.names if n != "sequence"]).take(pa.array([r for r, _ in texts]))
                new = [pa.array([p for _, p in texts]), pa.array([b" ".join(x).decode() for x in texts.values()])]
                yield pa.RecordBatch.from_arrays([*kept.columns, *new], names=[*kept.schema.names, "part", "sequence"])

    return run


def _with_part(k: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = np.minimum.reduce(list(mer_ranks(batch.column("code").to_numpy(), k)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part_of(ranks, parts))], names=[*batch.schema.names, "part"])

    return run


def _found(k: int, others: list[str]):
    """Hits of each piece in the index of its part, whose rows come before the part's pieces."""
    table = _lookup()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, blocks, index = None, [], None
        for batch in batches:
            parts = batch.column("part").to_numpy()
            begins = np.append(0, np.flatnonzero(np.diff(parts)) + 1)
            for begin, end in zip(begins, np.append(begins[1:], parts.size)):
                rows = batch.slice(begin, end - begin)
                if parts[begin] != now:
                    now, blocks, index = parts[begin], [], None
                known = rows.filter(rows.column("code").is_valid())
                if known.num_rows:
                    blocks.append([known.column(c).to_numpy() for c in ("code", "label")])
                if known.num_rows == rows.num_rows:
                    continue
                if blocks:
                    code, label = (np.concatenate(x) for x in zip(*blocks))
                    order = np.argsort(code)
                    index, blocks = (code[order], *np.unique(label[order], return_inverse=True)), []
                if index is None:
                    continue
                code, labels, label = index
                for group in _groups(rows.column("sequence").to_pylist(), k):
                    codes, row, _ = _shared_by_row(group, k, table)
                    place = np.minimum(np.searchsorted(code, codes), code.size - 1)
                    hit = code[place] == codes
                    row, place = np.divmod(np.unique(row[hit] * code.size + place[hit]), code.size)
                    pairs, hits = np.unique(row * labels.size + label[place], return_counts=True)
                    kept = rows.select(others).take(pa.array(pairs // labels.size))
                    yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(labels[pairs % labels.size]), pa.array(hits)], names=[*others, "label", "hits"])

    return run


def label_hits(df: DataFrame, index: DataFrame, k: int, parts: int = 2000) -> DataFrame:
    """How many distinct k-mers of each row's ``sequence`` have a label in ``index`` (``code`` and ``label``, codes once).

    Rows have the other columns of ``df``, ``label`` and ``hits``, and come up once for each part that
    holds some of their k-mers, so hits are to be summed. Stretches of a sequence are sent to the
    index, rather than single k-mers, which would take many times the space.
    """
    others = [f for f in df.schema.fields if f.name != "sequence"]
    names = [f.name for f in others]
    piece = T.StructType([*others, T.StructField("part", T.LongType()), T.StructField("sequence", T.StringType())])
    pieces = df.mapInArrow(_pieces(k, parts), piece)
    known = index.select("code", "label").mapInArrow(_with_part(k, parts), "code long, label long, part long")
    both = known.unionByName(pieces, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("code").isNull())
    return both.mapInArrow(_found(k, names), T.StructType([*others, T.StructField("label", T.LongType()), T.StructField("hits", T.LongType())]))


def kmer_counts(staged: DataFrame, k: int = 21) -> DataFrame:
    """Canonical k-mer counts (columns ``kmer``, ``n``) over the reads' sequences, any k."""
    if k < 1:
        raise ValueError("k must be positive")
    s = F.upper(F.col("sequence"))
    frags = staged.filter(F.col("sequence").isNotNull()).select(
        F.explode(F.filter(F.split(s, "[^ACGT]+"), lambda f: F.length(f) >= k)).alias("frag")
    )
    frags = frags.select("frag", F.reverse(F.translate("frag", "ACGT", "TGCA")).alias("rc"))
    pos = frags.select("frag", "rc", F.explode(F.sequence(F.lit(1), F.length("frag") - F.lit(k) + 1)).alias("i"))
    fwd = F.substring(F.col("frag"), F.col("i"), k)
    rev = F.substring(F.col("rc"), F.length("frag") - F.col("i") - F.lit(k) + 2, k)
    return pos.select(F.least(fwd, rev).alias("kmer")).groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))
