"""Turn texts into fill-in-the-middle examples, and back.

A text is cut into units (runs of Latin letters and single other characters). Where each unit
starts is not stored as such: pieces of straight lines predict the byte offset from the unit's
rank, and one byte per unit holds how far off the line is. A cut is looked up by prediction and
residual, which is exact, and costs an eighth of the memory of the offsets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, spare_name, without
from seqframe.llm.words import joined_bytes

ship_with_tasks(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_LAST, SUFFIX_FIRST = "plain", "psm", "spm"
FIRST_SPAN = 4096  # units that a line covers at first; it is halved until its error fits a byte
WORST = 127

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class LinearIndex:
    """An increasing array of integers, kept as line segments and one byte per entry."""

    def __init__(self, values: np.ndarray):
        self.residual = np.zeros(len(values), np.int8)
        starts, spans = [], []
        todo, span = np.arange(0, len(values), FIRST_SPAN), FIRST_SPAN
        while len(todo):
            stops = np.minimum(todo + span, len(values))
            rise = (values[stops - 1] - values[todo]) / np.maximum(stops - todo - 1, 1)
            at = np.arange((stops - todo).sum()) - np.repeat(np.cumsum(stops - todo) - stops, stops - todo)
            line = np.repeat(np.arange(len(todo)), stops - todo)
            off = values[at] - self._on_line(values[todo][line], rise[line], at - todo[line])
            fits = np.maximum.reduceat(np.abs(off), np.searchsorted(line, np.arange(len(todo)))) <= WORST
            self.residual[at[fits[line]]] = off[fits[line]]
            starts.append(todo[fits])
            spans.append(np.stack((values[todo], rise.view(np.int64)))[:, fits])
            span //= 2
            todo = np.stack((todo[~fits], todo[~fits] + span), axis=1).ravel()
            todo = todo[todo < len(values)]
        starts, spans = np.concatenate(starts or [[]]).astype(np.int64), np.concatenate(spans or [np.zeros((2, 0), np.int64)], axis=1)
        order = np.argsort(starts)
        self.starts, self.base, self.rise = starts[order], spans[0][order], spans[1][order].view(np.float64)

    @staticmethod
    def _on_line(base: np.ndarray, rise: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return base + np.rint(rise * steps).astype(np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, at, "right") - 1
        return self._on_line(self.base[line], self.rise[line], at - self.starts[line]) + self.residual[at]


def unit_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """First byte of each unit in texts laid out as by ``joined_bytes``; the space after a text is one too."""
    letter = _LETTER[data]
    start = (data & 0xC0) != 0x80  # not within a character
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[begins[:-1]] = True
    return np.flatnonzero(start)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1, drawn from the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(df: DataFrame, key: str, text: str = "text", *, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Move a random middle part of most texts to their end.

    Two cuts between units, drawn from ``key`` and ``seed``, part a text into prefix, middle and
    suffix. It adds ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of those moved
    * ``plain``: the text as it is, with null lengths, for ``plain_percent`` of the texts and for
      those that are empty or hold one of the marks

    A null text counts as empty, a null key as an empty string. Repeated rows give the same
    output. Other columns pass through; columns named like a result are replaced. No row is moved
    between tasks.
    """
    added = StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")
    df = without(df, added.fieldNames())
    first, second, third, fourth = _draws(F.col(key), seed)
    value = F.coalesce(F.col(text), F.lit(""))
    marked = (value == "") | value.contains(PREFIX) | value.contains(SUFFIX) | value.contains(MIDDLE)
    form = F.when(marked | (third % 100 >= 100 - plain_percent), PLAIN).when(fourth % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(SUFFIX_LAST)
    own, new_names, draws_column = df.columns, added.fieldNames(), spare_name(df, "_draws")
    drawn = df.withColumn(draws_column, F.struct(first.alias("first"), second.alias("second"), form.alias("form")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            draws = batch.column(draws_column)
            forms = draws.field("form").to_pylist()
            data, begins = joined_bytes(batch.column(text))
            units = unit_starts(data, begins)
            ends = np.searchsorted(units, begins)  # where each text's units begin in the index
            count = np.diff(ends) - 1
            cuts = np.sort([draws.field(name).to_numpy() % (count + 1) for name in ("first", "second")], axis=0)
            low, high = LinearIndex(units)[ends[:-1] + cuts]
            whole, outputs, lengths = data.tobytes(), [], [[], []]
            for form, a, b, c, d in zip(forms, begins.tolist(), low.tolist(), high.tolist(), (begins[1:] - 1).tolist()):
                if form == PLAIN:
                    outputs.append(whole[a:d].decode())
                    parts = (None, None)
                else:
                    prefix, middle, suffix = (whole[i:j].decode() for i, j in ((a, b), (b, c), (c, d)))
                    outputs.append((PREFIX + prefix + SUFFIX + suffix if form == SUFFIX_LAST else SUFFIX + suffix + PREFIX + prefix) + MIDDLE + middle)
                    parts = (len(prefix), len(middle))
                for kept, part in zip(lengths, parts):
                    kept.append(part)
            new = [pa.array(count, pa.int64()), pa.array(forms, pa.string()), *(pa.array(x, pa.int64()) for x in lengths), pa.array(outputs, pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *new], names=own + new_names)

    return drawn.mapInArrow(cut, StructType([*df.schema.fields, *added.fields]))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    before = lambda mark: F.substring_index(output, mark, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    first = lambda mark: F.substring(before(mark), len(mark) + 1, 2**31 - 1)
    second = lambda mark: F.substring_index(before(MIDDLE), mark, -1)
    return (
        F.when(form == SUFFIX_LAST, F.concat(first(SUFFIX), middle, second(SUFFIX)))
        .when(form == SUFFIX_FIRST, F.concat(second(PREFIX), middle, first(PREFIX)))
        .otherwise(output)
    )
