"""Encode texts as byte-pair tokens, and decode them, with Spark's higher-order functions.

A word is a string with one character for each of its symbols, at first one for each byte. A fold
looks up every neighbouring pair in a literal rank map and merges the pair of the lowest rank,
until none can be merged. Characters are in the order of the ranks, so the map gives the merged
symbol itself. Python only cuts texts into words. A task folds each distinct word once, when it first
comes up, and puts its tokens wherever the word stands.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, without
from seqframe.llm.merge_rounds import gather_runs, run_ends
from seqframe.llm.token_counts import LATIN_PRE_TOKEN, NOT_LATIN, PRE_TOKEN

ship_with_tasks(__name__)

BUCKETS = 1 << 16  # of the rank map: a map literal is searched from end to end, so each is kept short
BATCH_BYTES = 2 << 20  # of text, whose new words are folded together
REMEMBERED = 400_000  # words whose tokens a task keeps; then it starts afresh
LONG_WORD = 32  # symbols from which pairs are listed in one go; looking each up by its place takes longer and longer
FIRST_CHARACTER = 0x10000  # stands for token 0; the planes from here on hold no surrogates
FINISHED = "."  # ends a word in which nothing is left to merge, so that the fold passes it on


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, file))}


def merge_pairs(ranks: dict[bytes, int]) -> dict[bytes, tuple[bytes, bytes]]:
    """The two tokens that each token is merged from.

    It is the pair left when the token's bytes are merged by the lower ranks. Another cut into two
    tokens never comes up: within the token, merges take the same course whatever surrounds it.
    """
    pairs = {}
    for piece, rank in ranks.items():
        parts = [bytes([b]) for b in piece]
        while len(parts) > 2:
            low, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if low >= rank:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            pairs[piece] = (parts[0], parts[1])
    return pairs


class Codec:
    """Column expressions that encode and decode words by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if set(ranks.values()) != set(range(len(ranks))) or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("ranks must run from 0 and include every single byte")
        symbol = lambda piece: chr(FIRST_CHARACTER + ranks[piece])
        pairs: list[dict[str, str]] = [{} for _ in range(BUCKETS)]
        for piece, (left, right) in merge_pairs(ranks).items():
            pair = symbol(left) + symbol(right)
            pairs[zlib.crc32(pair.encode()) % BUCKETS][pair] = symbol(piece)
        literal = lambda value, kind: F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), kind)
        self._pairs = literal(pairs, "array<map<string, string>>")
        self._pieces = literal([base64.b64encode(p).decode() for p in sorted(ranks, key=ranks.get)], "array<binary>")
        self._bytes = "".join(symbol(bytes([b])) for b in range(256))

    def _merged(self, pair: Column) -> Column:
        bucket = F.pmod(F.crc32(pair.cast("binary")), F.lit(BUCKETS)).cast("int")
        return F.try_element_at(F.get(self._pairs, bucket), pair)

    def _merge(self, word: Column) -> Column:
        """Merge the pair of the lowest rank wherever it occurs; a word without one is marked as finished."""
        short = F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: F.substring(word, i, F.lit(2)))
        long = F.filter(F.regexp_extract_all(word, F.lit("(?s)(?=(..)|.).")), lambda pair: pair != "")
        merged = F.transform(F.when(F.length(word) < LONG_WORD, short).otherwise(long), self._merged)

        def lowest(merged: Column, symbol: Column) -> Column:
            pair = F.substring(word, F.array_position(merged, symbol).cast("int"), F.lit(2))
            return F.when(symbol.isNull(), F.concat(word, F.lit(FINISHED))).otherwise(F.replace(word, pair, symbol))

        return F.when(F.endswith(word, F.lit(FINISHED)) | (F.length(word) < 2), word).otherwise(_with(merged, lambda r: _with(F.array_min(r), lambda m: lowest(r, m))))

    def encode_word(self, word: Column) -> Column:
        """Symbols of the tokens of a word that is given with one character (U+0100 on) per byte."""
        symbols = F.translate(word, "".join(chr(0x100 + b) for b in range(256)), self._bytes)
        turns = F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1)))
        return F.aggregate(turns, symbols, lambda done, _: self._merge(done), lambda done: F.rtrim(done, F.lit(FINISHED)))

    def ids(self, symbols: Column) -> Column:
        """Token ids of a string of symbols."""
        return F.transform(F.split(symbols, ""), lambda s: F.ascii(s) - FIRST_CHARACTER)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of token ids stands for."""
        return F.aggregate(ids, F.lit(b""), lambda done, i: F.concat(done, F.get(self._pieces, i)))


def _with(value: Column, body) -> Column:
    """Compute a value once and use it several times within a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _split(text: str) -> list[str]:
    return (PRE_TOKEN if NOT_LATIN.search(text) else LATIN_PRE_TOKEN).findall(text)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids`` and ``decoded``.

    ``ids`` packs the token ids as little-endian 32-bit integers; ``decoded`` is what they decode
    to, which are the UTF-8 bytes of the text. Special tokens are treated as ordinary text. Null
    and empty texts have no tokens. Other columns and repeated rows pass through; columns named
    like a result are replaced. Nothing is shuffled, and a task holds one batch of texts at a time.
    """
    codec = Codec(ranks)
    df = without(df, ["ids", "decoded"])
    others = [c for c in df.columns if c != text]
    schema = StructType([*df.select(*others).schema.fields, *StructType.fromDDL("ids binary, decoded binary").fields])
    table = {b: chr(0x100 + b) for b in range(256)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in small_batches(batches, text, BATCH_BYTES):
            if len(known) > REMEMBERED:
                known.clear()
            before, found = len(known), []
            for value in batch.column(text):
                words = _split(value.as_py() or "")
                found.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, (rest := batch.select(others)).schema) as stream:
                stream.write_batch(rest)
            words = pa.array([w.encode().decode("latin-1").translate(table) for w in islice(known, before, None)], pa.string())
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
            columns = [pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([before == 0]), one(np.array([*map(len, found)], np.int32)), one(np.concatenate(found)), one(words)]
            yield pa.RecordBatch.from_arrays(columns, names=["rest", "afresh", "sizes", "places", "words"])

    def line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tokens and the bytes of the words met so far, in the order in which ``cut`` numbers them.
        known: list[tuple[np.ndarray, np.ndarray]] = []
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            places = row.column("places").flatten().to_numpy()
            texts = run_ends(row.column("sizes").flatten().to_numpy())
            tokens, pieces = row.column("ids").flatten(), row.column("pieces").flatten()
            data = b"".join(pieces.to_pylist())
            new = [
                (tokens.flatten().to_numpy().astype("<u4"), run_ends(tokens.value_lengths().to_numpy(zero_copy_only=False))),
                (np.frombuffer(data, np.uint8), run_ends(pc.binary_length(pieces).to_numpy(zero_copy_only=False)))]
            known = new if row.column("afresh")[0].as_py() else [
                (np.append(values, more), np.append(ends, ends[-1] + stops[1:])) for (values, ends), (more, stops) in zip(known, new)]
            rest, out = pa.ipc.open_stream(row.column("rest")[0].as_buffer()).read_next_batch(), []
            for values, ends in known:
                values, stops = gather_runs(values, ends, places)
                offsets = (stops[texts] * values.itemsize).astype(np.int32)
                out.append(pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
            yield pa.RecordBatch.from_arrays([*rest.columns, *out], names=schema.fieldNames())

    cut_texts = df.mapInArrow(cut, "rest binary, afresh boolean, sizes array<int>, places array<int>, words array<string>")
    encoded = cut_texts.select("rest", "afresh", "sizes", "places", F.transform("words", lambda w: codec.ids(codec.encode_word(w))).alias("ids"))
    return encoded.withColumn("pieces", F.transform("ids", codec.decode)).mapInArrow(line_up, schema)
