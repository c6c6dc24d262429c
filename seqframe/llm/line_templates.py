"""Drop boilerplate: lines and sentences whose template recurs across documents.

Every line is cut into sentences, and each sentence of some length goes down a tree of fixed
depth: by its number of words, then by its leading words and, as many steps more, by its closing
words. Words with digits are variable fields. The words between those ends may vary too, but not
altogether: two random samples of them have to agree, which they do as often as the words are the
same. A leaf is thus a template such as ``read <*> comments on ...``. Rows of figures have
too few other words to make a template; they are compared in full. Whole lines, and
runs of short sentences within a line, are templates too, with all their words. Templates found
in several documents are dropped everywhere but in the first document, so that no text is lost.
Long passages, compared word for word, are dropped as soon as a second document holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, spare_name, with_text_columns, written
from seqframe.llm.words import SPACED, Words, cut_words, mix, run_keys

ship_with_tasks(__name__)

DEPTH = 5  # leading words, and closing words, that tell templates apart
MIN_WORDS = 8  # shorter sentences recur by chance; they are dropped as whole lines, in runs and between dropped ones
MIN_DOCUMENTS = 3
MIN_LITERALS = 6  # different words without digits at the ends of a template; with fewer, figures count too
PASSAGE_WORDS = 50  # consecutive sentences of so many words are no chance match: two documents suffice
FIELD = np.uint64(0x5BD1E995)  # stands for a variable field

SAMPLES = np.array([0x9E3779B9, 0x85EBCA6B], np.uint64)  # each draws one of the words between the ends


class Sentences(NamedTuple):
    """Sentences of a batch: their words, row and line."""

    first: np.ndarray  # first word
    last: np.ndarray  # one past the last word
    row: np.ndarray
    line: np.ndarray  # numbered through the batch


class Parts(NamedTuple):
    """Parts of texts that may recur: a sentence or several consecutive ones, and their template."""

    first: np.ndarray  # first sentence
    last: np.ndarray  # last sentence
    template: np.ndarray  # int64; odd for long passages


def cut_sentences(words: Words) -> Sentences:
    """Cut at line breaks and after words that end with a full stop, question or exclamation mark."""
    if not len(words.keys):
        none = np.zeros(0, np.int64)
        return Sentences(none, none, none, none)
    stop = np.isin(words.data[words.ends - 1], [0x21, 0x2E, 0x3F])
    breaks = np.append(0, np.cumsum(words.data == 0x0A, dtype=np.int32))
    line = np.ones(len(words.keys), bool)
    line[1:] = breaks[words.starts[1:]] != breaks[words.ends[:-1]]
    line[words.rows[:-1][np.diff(words.rows) > 0]] = True
    first = line.copy()
    first[1:] |= stop[:-1]
    start = np.flatnonzero(first)
    return Sentences(start, np.append(start[1:], len(first)), np.searchsorted(words.rows, start, "right") - 1, np.cumsum(line)[start])


def _without_figures(words: Words) -> np.ndarray:
    """The words' keys, with a variable field for every word that holds a digit."""
    digits = np.append(0, np.cumsum((words.data >= 0x30) & (words.data <= 0x39), dtype=np.int32))
    return np.where(digits[words.ends] > digits[words.starts], FIELD, words.keys)


def _leaves(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The leaf of the tree that each sentence of the words ``start`` to ``end`` comes to."""
    template, size = (end - start).astype(np.uint64), end - start
    for step in range(DEPTH):
        for at in (start + step, end - 1 - step):
            branch = np.where(step < size, keys[np.clip(at, 0, len(keys) - 1)], np.uint64(0))
            template = mix(template * np.uint64(31) + branch)
    inner = np.flatnonzero(size > 2 * DEPTH)
    bounds = np.stack((start[inner] + DEPTH, end[inner] - DEPTH), axis=1).ravel()
    for seed in SAMPLES if len(inner) else ():
        sample = np.minimum.reduceat(mix(keys + seed), bounds)[::2]  # the same word comes first in like sentences
        template[inner] = mix(template[inner] * np.uint64(31) + sample)
    return template


def _rows_of_figures(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether words ``start`` to ``end`` hold figures and little else.

    Else, enough different words at the ends hold no digit, and so do most words in all.
    """
    figures = np.append(0, np.cumsum(keys == FIELD))
    figures = figures[end] - figures[start]
    out = 2 * figures >= end - start
    some = np.flatnonzero((figures > 0) & ~out)
    step = np.arange(DEPTH)
    at = np.hstack([np.minimum(start[some, None] + step, end[some, None] - 1), np.maximum(end[some, None] - 1 - step, start[some, None])])
    ends = np.sort(np.where(keys[at] == FIELD, np.uint64(0), keys[at]), axis=1)
    out[some] = (np.diff(ends, axis=1, prepend=np.uint64(0)) != 0).sum(1) < MIN_LITERALS
    return out


def _runs(cut: Sentences, group: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs of ``least`` words or more from each sentence on, and up to each sentence.

    A run stays within its group. Together they cover every longer run to its last sentence.
    """
    here = np.arange(len(group))
    until = np.searchsorted(cut.last, cut.first + least)
    since = np.searchsorted(cut.first, cut.last - least, "right") - 1
    first, last = np.append(here, since), np.append(until, here)
    inside = (first >= 0) & (last < len(group))
    first, last = first[inside], last[inside]
    pairs = np.unique((first * len(group) + last)[group[first] == group[last]])
    return pairs // max(len(group), 1), pairs % max(len(group), 1)


def find_parts(words: Words, cut: Sentences) -> Parts:
    """All parts of the texts that are dropped if they recur."""
    if not len(cut.first):
        return Parts(cut.first, cut.first, cut.first)
    keys, long = _without_figures(words), cut.last - cut.first >= MIN_WORDS
    alone = np.flatnonzero(long)
    new_line = np.append(True, np.diff(cut.line) != 0)
    lines = np.flatnonzero(new_line), np.append(np.flatnonzero(new_line)[1:], len(long)) - 1
    short = _runs(cut, np.cumsum(new_line | long | np.append(False, long[:-1])), MIN_WORDS)
    first, last = np.append(lines[0], short[0]), np.append(lines[1], short[1])
    several = (first != last) | ~long[first]
    first, last = first[several], last[several]
    passage = _runs(cut, cut.row, PASSAGE_WORDS)
    first, last = np.concatenate([alone, first, passage[0]]), np.concatenate([alone, last, passage[1]])
    start, end = cut.first[first], cut.last[last]
    template, others = run_keys(words.keys, start, end), len(first) - len(passage[0])
    varied = np.flatnonzero((end - start)[:others] >= MIN_WORDS)
    varied = varied[~_rows_of_figures(keys, start[varied], end[varied])]
    one, more = varied[varied < len(alone)], varied[varied >= len(alone)]
    template[one] = _leaves(keys, start[one], end[one])
    template[more] = run_keys(keys, start[more], end[more])
    template[:others] &= ~np.uint64(1)
    template[others:] |= np.uint64(1)
    return Parts(first, last, template.view(np.int64))


def _with_templates(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the distinct templates of each text's parts."""

    def start():
        def compute(column: pa.Array) -> list:
            words = cut_words(column, SPACED)
            cut = cut_sentences(words)
            parts = find_parts(words, cut)
            row, template = cut.row[parts.first], parts.template
            order = np.lexsort([template, row])
            row, template = row[order], template[order]
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(row) != 0) | (template[1:] != template[:-1])
            offsets = np.searchsorted(row[new], np.arange(len(column) + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(offsets, pa.array(template[new]))]

        return compute

    return with_text_columns(df, text, "_templates array<long>", start)


def _drop_parts(column: pa.Array, dropped: pa.Array) -> tuple[list[str], list[int]]:
    """The texts without the parts of the given templates, and how many words went."""
    words = cut_words(column, SPACED)
    cut = cut_sentences(words)
    parts = find_parts(words, cut)
    known = dropped.flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(column)), dropped.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    of_row = lambda row, template: mix(template.view(np.uint64) + mix(row.astype(np.uint64) + FIELD))
    found = np.isin(of_row(cut.row[parts.first], parts.template), of_row(owner, known.astype(np.int64)))
    size, count = cut.last - cut.first, len(cut.first) + 1
    gone = np.cumsum(np.bincount(parts.first[found], minlength=count) - np.bincount(parts.last[found] + 1, minlength=count))[:-1] > 0
    # Short sentences go with the dropped long ones on both sides of them.
    place, long = np.arange(len(gone)), size >= MIN_WORDS
    before = np.maximum.accumulate(np.where(long, place, -1))
    after = np.minimum.accumulate(np.where(long, place, len(gone))[::-1])[::-1]
    inside = (before >= 0) & (after < len(gone))
    b, a = np.clip(before, 0, None), np.clip(after, None, len(gone) - 1)
    gone |= inside & gone[b] & gone[a] & (cut.row[b] == cut.row) & (cut.row[a] == cut.row)
    texts, lost = column.to_pylist(), np.bincount(cut.row[gone], size[gone], len(column)).astype(np.int64)
    rows = np.searchsorted(cut.row, np.arange(len(column) + 1))
    for i in np.flatnonzero(lost):
        lo, hi = words.begins[i], words.begins[i + 1] - 1
        kept, at = [], lo
        for k in rows[i] + np.flatnonzero(gone[rows[i] : rows[i + 1]]):
            kept.append(words.data[at : words.starts[cut.first[k]]].tobytes())
            at = words.ends[cut.last[k] - 1]
        kept.append(words.data[at:hi].tobytes())
        texts[i] = "\n".join(line for line in b"".join(kept).decode().split("\n") if line.strip())
    return texts, lost.tolist()


def drop_recurring(df: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``df`` with recurring lines and sentences cut out of ``text``, and ``n_dropped``, the words that went.

    A template recurs if ``min_documents`` documents or more hold it; for a passage of 50 words or
    more, whose sentences all agree, two suffice. The document with the smallest ``key`` keeps it.
    Texts that lose nothing stay as they are, to the last byte; null and empty texts too. Rows with
    a null key, or with a key and text that occur twice, are treated alike. Other columns pass
    through; a column named ``n_dropped`` is replaced.

    Templates are counted with partial sums in each task, so a line that a third of all documents
    share costs no more than any other. Only documents that lose text are joined with what they lose.
    """
    identity = F.xxhash64(F.col(key).cast("string"), text)
    rows = _with_templates(df.select(key, text), text).select(F.col(key).alias("_key"), identity.alias("_id"), "_templates")
    rows = written(rows, "sentence-templates")
    pairs = rows.select("_key", "_id", F.explode("_templates").alias("_template"))
    needed = F.when(F.col("_template").bitwiseAND(1) == 1, min(2, min_documents)).otherwise(min_documents)
    recurring = pairs.groupBy("_template").agg(F.count("*").alias("_n"), F.min("_key").alias("_owner")).filter(F.col("_n") >= needed)
    dropped = (
        pairs.join(recurring, "_template").filter(~F.col("_key").eqNullSafe(F.col("_owner")))
        .groupBy("_id").agg(F.collect_set("_template").alias("_dropped"))
    )
    columns = [c for c in df.columns if c.lower() != "n_dropped"]
    own_id, own_dropped = spare_name(df, "_id"), spare_name(df, "_dropped")
    dropped = dropped.withColumnsRenamed({"_id": own_id, "_dropped": own_dropped})
    joined = df.select(*columns, identity.alias(own_id)).join(dropped, own_id, "left").drop(own_id)
    schema = StructType([*df.select(*columns).schema.fields, *StructType.fromDDL("n_dropped long").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            texts, lost = batch.column(text).to_pylist(), np.zeros(batch.num_rows, np.int64)
            some = np.flatnonzero(batch.column(own_dropped).is_valid().to_numpy(zero_copy_only=False))
            for i, new, n in zip(some, *_drop_parts(*(batch.column(c).take(pa.array(some)) for c in (text, own_dropped)))):
                texts[i], lost[i] = new, n
            out = [pa.array(texts, batch.column(text).type) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*out, pa.array(lost, pa.int64())], names=schema.fieldNames())

    return joined.mapInArrow(cut, schema)
