"""Encode texts as the pieces of a SentencePiece BPE model, and decode them, without its library.

Each batch's distinct words are laid out as flat NumPy arrays of characters. Every word merges its
best-scored pair at the same time, round by round (see ``merge_rounds``), until no pair is left.
Characters outside the vocabulary become the pieces of their UTF-8 bytes.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import with_text_columns, without
from seqframe.llm.merge_rounds import PairTable, gather_runs, run_ends

ship_with_tasks(__name__)

SPACE = "▁"  # stands for a space in the vocabulary
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in model files


def merge_order(scores: dict[str, float]) -> dict[str, tuple[str, str]]:
    """The two pieces that each piece of several characters is merged from, best score first.

    It raises an error if a piece isn't reached by merges that score at least as well as itself:
    then other pairs could come up in longer words.
    """
    pairs = {}
    for piece in sorted((p for p in scores if len(p) > 1), key=scores.get, reverse=True):
        parts = list(piece)
        while len(parts) > 2:
            best, at = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best < scores[piece] or best == -np.inf:
                raise ValueError(f"the merges of {piece!r} are not in the order of their scores")
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        pairs[piece] = (parts[0], parts[1])
    return pairs


def merged_spaces(count: int, pieces: set[str]) -> list[str]:
    """The pieces that a run of spaces merges to; all of them score alike, so the leftmost pair comes first."""
    parts = [SPACE] * count
    while at := next((i for i in range(1, len(parts)) if parts[i - 1] + parts[i] in pieces), 0):
        parts[at - 1 : at + 1] = [parts[at - 1] + parts[at]]
    return parts


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback, given as the file's bytes.

    Supported are models that keep the text as it is, but for a space put before it.
    """

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        rules, trainer = model.normalizer_spec, model.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("only models that change nothing but spaces are supported")
        if {p.type for p in model.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces with a space after a letter are not supported")
        longest = max((len(p) for p in ids if not p.strip(SPACE)), default=1)
        blanks = {p for p in ids if not p.strip(SPACE)} - {SPACE}
        if blanks and max(scores[b] for b in blanks) > min(s for p, s in scores.items() if p not in blanks):
            raise ValueError("runs of spaces must merge after all else")
        pairs = [(ids[a], ids[b], ids[p]) for p, (a, b) in merge_order(scores).items() if p not in blanks]
        self.pairs = PairTable(*np.array(pairs, np.int64).T)
        self.space = ids[SPACE]
        #: For a run of n spaces, up to the longest piece: the piece that starts at each of them, or -1.
        self.blank = np.full((longest + 1, longest), -1, np.int32)
        for n in range(1, longest + 1):
            at = 0
            for piece in merged_spaces(n, blanks):
                self.blank[n, at] = ids[piece]
                at += len(piece)
        self.of_character = -1 - np.arange(0x110000, dtype=np.int32)  # negative: not in the vocabulary
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        inner = {(ids[a], ids[b]) for p in ids for a, b in zip(p, p[1:])}
        self.inner = np.sort(np.array([a << 32 | b for a, b in inner], np.int64))
        self.of_byte = np.zeros(256, np.int32)
        texts = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.of_byte[int(p.piece[3:5], 16)] = i
                texts.append(bytes([int(p.piece[3:5], 16)]))
            else:
                texts.append({UNKNOWN: trainer.unk_surface, CONTROL: ""}.get(p.type, p.piece.replace(SPACE, " ")).encode())
        self.bytes, self.byte_ends = np.frombuffer(b"".join(texts), np.uint8), run_ends([*map(len, texts)])
        self.end = trainer.eos_id

    def _join_blanks(self, symbols: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word's run of single spaces by the pieces that it merges to."""
        blank = symbols == self.space
        if not (blank[1:] & blank[:-1]).any():
            return symbols, size
        place, longest = np.arange(len(symbols)), self.blank.shape[1]
        word = np.repeat(np.arange(len(size)), size)
        edge = np.diff(np.where(blank, word, -1), prepend=-2) != 0  # a run, or what follows one, starts here
        nth = place - np.maximum.accumulate(np.where(edge, place, 0))
        stops = np.append(np.flatnonzero(edge), len(symbols))
        left = stops[np.searchsorted(stops, place, "right")] - place  # spaces from here to the end of the run
        offset = nth % longest
        joined = np.where(blank, self.blank[np.minimum(left + offset, longest), offset], symbols)
        kept = ~blank | (joined >= 0)
        return joined[kept], np.bincount(word[kept], minlength=len(size))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words, and where each word's end."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        # A pair that stands in no piece is never merged, so words are cut there as well.
        keys = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        cut = np.ones(len(symbols), bool)
        cut[1:] = self.inner[np.minimum(np.searchsorted(self.inner, keys), len(self.inner) - 1)] != keys
        cut[np.cumsum(size)[:-1]] = True
        starts = np.flatnonzero(cut)
        word = np.searchsorted(np.cumsum(size), starts, "right")
        symbols, parts = self.pairs.merge(symbols, np.diff(starts, append=len(symbols)))
        size = np.bincount(word, parts, len(words)).astype(np.int64)
        symbols, size = self._join_blanks(symbols, size)
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            letters = [chr(-1 - s).encode() for s in symbols[unknown].tolist()]
            width = np.ones(len(symbols), np.int64)
            width[unknown] = [*map(len, letters)]
            size = np.bincount(np.repeat(np.arange(len(size)), size), width, len(size)).astype(np.int64)
            symbols = np.repeat(symbols, width)
            symbols[symbols < 0] = self.of_byte[np.frombuffer(b"".join(letters), np.uint8)]
        return symbols, run_ends(size)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text, with the end piece; null counts as empty."""
        known: dict[str, int] = {"": 0}
        found, count = [], []
        for text in texts.fill_null("").to_pylist():
            words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            found.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
            found.append([0])  # the empty word stands for the end piece
            count.append(len(words) + 1)
        if not count:
            return pa.array([], pa.list_(pa.int32()))
        del known[""]
        values, ends = self._encode_words([*known]) if known else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        values, ends = np.append(np.int32(self.end), values), np.append(0, ends + 1)
        values, stops = gather_runs(values, ends, np.concatenate(found).astype(np.int64))
        return pa.ListArray.from_arrays(pa.array(stops[run_ends(count)], pa.int32()), pa.array(values, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text that each list of ids stands for. Bytes that form no character become U+FFFD."""
        size = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values, ends = gather_runs(self.bytes, self.byte_ends, ids.flatten().to_numpy(zero_copy_only=False))
        stops, data = ends[run_ends(size)].tolist(), values.tobytes()
        return pa.array([data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(stops, stops[1:])], pa.string())


def _model(df: DataFrame, model_file: str):
    """The model's tables, a few megabytes, built once and sent to the tasks."""
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(PieceModel(file.read())))


def encode_texts(df: DataFrame, model_file: str, text: str = "text", *, decoded: bool = False) -> DataFrame:
    """Add ``ids``, the piece ids of each text, which an end id closes.

    ``model_file`` is read once, where the job starts. Null and empty texts have the end id only.
    With ``decoded``, a column of that name holds what the ids decode to. Other columns and
    repeated rows pass through; columns named like a result are replaced. Nothing is shuffled.
    """
    content = _model(df, model_file)

    def start():
        model = pickle.loads(content.value)

        def compute(column: pa.Array) -> list:
            ids = model.encode(column)
            return [ids, model.decode(ids)] if decoded else [ids]

        return compute

    return with_text_columns(df, text, "ids array<int>" + ", decoded string" * decoded, start)


def decode_ids(df: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the piece ids in ``ids`` stand for; null gives an empty text.

    All other columns pass through, but for one named ``decoded``, which is replaced.
    """
    content = _model(df, model_file)
    df = without(df, ["decoded"])
    schema = StructType([*df.schema.fields, *StructType.fromDDL("decoded string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(content.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, model.decode(batch.column(ids))], names=schema.fieldNames())

    return df.mapInArrow(run, schema)
