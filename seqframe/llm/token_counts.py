"""Count a byte-level BPE tokenizer's tokens per document, without running the tokenizer.

Pre-tokens are held as ragged NumPy arrays of symbol ids. In each round every sequence merges
its own lowest-rank pair at the same time (see ``merge_rounds``), until none has a mergeable pair;
the symbols that survive are the tokens. A pre-token is merged once per task, however often it occurs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import with_text_columns
from seqframe.llm.merge_rounds import PairTable

ship_with_tasks(__name__)

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split with Python's faster ``re``, for texts of ordinary Latin characters only.
LATIN_PRE_TOKEN = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile(r"[^\t\n\r -~\u00C0-\u02AF\u2010-\u2027]")
#: Characters outside these ranges may be classed differently by the tokenizer's older Unicode
#: tables; texts that hold one are split by its own pre-tokenizer.
UNSETTLED = regex.compile(r"[^\x00-\u0530\u2000-\u206F\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]")
REMEMBERED = 400_000  # pre-tokens whose counts a task keeps; then it starts afresh


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Merges:
    """The merge table of a byte-level BPE tokenizer file."""

    def __init__(self, definition: dict):
        model, split = definition["model"], definition["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or definition["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in definition["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pairs = PairTable(*np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).T)
        self.symbol = np.array([ids[c] for c in _byte_letters()], np.int32)
        self.special = sorted((t["content"] for t in definition["added_tokens"]), key=len, reverse=True)

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token (none is empty)."""
        raw = [w.encode() for w in words]
        symbols = self.symbol[np.frombuffer(b"".join(raw), np.uint8)]
        return self.pairs.merge(symbols, np.fromiter(map(len, raw), np.int64, len(raw)))[1]


def text_counter(merges: Merges) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts and remembers the pre-tokens it has met."""
    special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None
    exact = pre_tokenizers.ByteLevel(add_prefix_space=False)
    known: dict[str, int] = {}

    def split(text: str) -> list[str]:
        if not NOT_LATIN.search(text):
            return LATIN_PRE_TOKEN.findall(text)
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in exact.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)

    def count(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        found, extra = [], []
        for text in texts:
            parts = special.split(text) if special and special.search(text) else [text]
            found.append([w for part in parts for w in split(part)] if len(parts) > 1 else split(text))
            extra.append(len(parts) - 1)
        new = list({w for words in found for w in words}.difference(known))
        for lo in range(0, len(new), 1 << 15):
            part = new[lo : lo + (1 << 15)]
            known.update(zip(part, merges.count(part).tolist()))
        return [more + sum(map(known.__getitem__, words)) for words, more in zip(found, extra)]

    return count


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) to every row.

    ``tokenizer_file`` is a byte-level BPE definition in JSON, read once where the job starts.
    The counts are those of the tokenizer without begin, end, padding or truncation; its special
    tokens count as one where their string occurs in a text. Null and empty texts have 0 bytes
    and 0 tokens. All other columns, repeated rows included, pass through; columns named like a
    result are replaced. Nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def start():
        count = text_counter(Merges(json.loads(definition.value)))

        def compute(column: pa.Array) -> list:
            texts = column.fill_null("").to_pylist()
            tokens = np.array(count(texts), np.int64)
            return [pa.array([len(t.encode()) for t in texts], pa.int64()), tokens, tokens > limit]

        return compute

    return with_text_columns(df, text, "n_bytes long, n_tokens long, over_limit boolean", start)
