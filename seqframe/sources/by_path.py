"""Load FASTQ, FASTA, GenBank and EMBL files of any size straight from a file system.

Spark's text reader decompresses files by their suffix and shares large ones (plain or bzip2)
among tasks. Each task cuts the lines of its split into records. What a split begins and ends with
may belong to a record of its neighbours; only these edges are shuffled and joined, so a record may
even span many splits. The records are then judged by the same rules as those of landed files, and
where a file was split never changes the rows.

Only FASTQ files with wrapped or malformed records need another pass: their lines are put in order
and read one file at a time. A corrupt archive fails the job, and ``.bgz`` files, which no codec
reads, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.functions import alphabets as A
from seqframe.functions.codecs import OK
from seqframe.functions.shipping import ship_with_tasks
from seqframe.plans.steps import written
from seqframe.sources import fasta, fastq, flatfile
from seqframe.sources.fastq import records_by_file
from seqframe.sources.sequence_files import cased_residues, sequence_units

ship_with_tasks(__name__)

SAMPLE_LINES = 4000  # from which a task tells where the records of a FASTQ split begin
FEW_LINES = 16  # a split this short may hold no whole record, and is then joined to its neighbours
WITHIN, FIRST, LAST, NO_CUT = 0, 1, 2, 3  # where a piece stands in its split
_LONG = pa.large_binary()
PLACE = "struct(block, no)"  # orders the pieces of a file


class HeaderCuts:
    """FASTA records begin at lines that start with '>'."""

    def __call__(self, data: np.ndarray, starts: np.ndarray, opening: bool, held: int | None) -> np.ndarray:
        return np.flatnonzero(data[starts[:-1]] == ord(">"))


class TerminatorCuts:
    """Flat-file records end with a line of '//' and nothing else but blanks."""

    def __call__(self, data: np.ndarray, starts: np.ndarray, opening: bool, held: int | None) -> np.ndarray:
        slashes = np.flatnonzero(data[starts[:-1]] == ord("/"))
        return np.array([i + 1 for i in slashes if data[starts[i] : starts[i + 1]].tobytes().rstrip(b" \t\n") == b"//"], np.int64)


class FourLineCuts:
    """FASTQ records have four lines, unless they are wrapped.

    The first one begins where the file does; in later splits, at the line from which on all that
    is sampled looks like records. A wrong guess only leaves pieces that are no records.
    """

    def __call__(self, data: np.ndarray, starts: np.ndarray, opening: bool, held: int | None) -> np.ndarray:
        count = len(starts) - 1
        if held is not None:  # lines of the record that the last batch left open
            return np.arange(4 - held, count + 1, 4)
        if opening:
            return np.arange(0, count + 1, 4)
        first, size = data[starts[:-1][:SAMPLE_LINES]], np.diff(starts[: SAMPLE_LINES + 1])
        filled = np.flatnonzero(size > 1)
        lines = filled[-1] + 1 if len(filled) else 0  # without the blank lines that may end a file
        for shift in range(4):
            whole = shift + max(0, lines - shift) // 4 * 4
            header, bases, plus, quality = (slice(shift + i, whole, 4) for i in range(4))
            if whole > shift and (first[header] == ord("@")).all() and (first[plus] == ord("+")).all() and (size[bases] == size[quality]).all():
                return np.arange(shift, count + 1, 4)
        if lines < 4 and lines < len(first):
            return np.arange(lines, count + 1, 4)
        return np.arange(0, count + 1, 4) if count >= FEW_LINES else np.zeros(0, np.int64)


def _cut_splits(cutter):
    """Cut each split's lines, which come in batches, into pieces."""

    def rows(key: tuple[int, int, int], first_no: int, edge: int, texts: pa.Array) -> pa.RecordBatch:
        n = len(texts)
        columns = [np.full(n, key[0], np.int32), np.full(n, key[1]), np.full(n, key[2]), np.arange(first_no, first_no + n), np.full(n, edge, np.int32)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), texts], names=["kind", "file", "block", "no", "edge", "raw"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, no, rest = None, 0, []  # of the split: how many pieces are done, and the open one
        close = lambda: rows(key, no, LAST if no else NO_CUT, pa.array([b"".join(rest)], pa.binary()))
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("kind", "file", "block")], axis=1)
            bounds = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1), batch.num_rows]
            for lo, hi in zip(bounds, bounds[1:]):
                if lo == hi:
                    continue
                if key != tuple(keys[lo]):
                    if key:
                        yield close()
                    key, no, rest = tuple(keys[lo]), 0, []
                lines = pc.binary_join_element_wise(batch.column("line").slice(lo, hi - lo).cast(_LONG), pa.scalar(b"", _LONG), pa.scalar(b"\n", _LONG))
                starts = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
                data, starts = np.frombuffer(lines.buffers()[2], np.uint8)[starts[0] : starts[-1]], starts - starts[0]
                held = sum(part.count(b"\n") for part in rest) if no and isinstance(cutter, FourLineCuts) else None
                at = starts[cutter(data, starts, key[2] == 0 and not rest, held)]
                if not len(at):
                    rest.append(data.tobytes())
                    continue
                yield rows(key, no, WITHIN if no else FIRST, pa.array([b"".join([*rest, data[: at[0]].tobytes()])], pa.binary()))
                if len(at) > 1:
                    buffers = [None, pa.py_buffer((at - at[0]).astype(np.int64)), pa.py_buffer(data[at[0] : at[-1]])]
                    yield rows(key, no + 1, WITHIN, pa.Array.from_buffers(_LONG, len(at) - 1, buffers).cast(pa.binary()))
                no, rest = no + len(at), [data[at[-1] :].tobytes()]
        if key:
            yield close()

    return run


def _lines(spark: SparkSession, paths: str | list[str], kind: int = 0) -> DataFrame:
    """Lines in the order of their split, with the number of the file and the split's first byte."""
    return spark.read.text(paths, lineSep="\n").filter(~F.col("_metadata.file_path").endswith(".bgz")).select(
        F.lit(kind).alias("kind"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.replace("value", F.lit("\r"), F.lit("")).cast("binary").alias("line"),
    )


def _names(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Number and path of the files that ``paths`` stands for, without reading them."""
    found = spark.read.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("path"))
    return found.select(F.xxhash64("path").alias("file"), "path")


def _joined_edges(pieces: DataFrame) -> DataFrame:
    """The pieces that splits have in common with their neighbours, put together.

    The last piece of a split goes on to the first cut after it, however many splits away.
    """
    edges = pieces.filter(F.col("edge") != WITHIN).select("kind", "file", "block", "no", "edge", "raw")
    own = F.when(F.col("edge") == LAST, F.expr(PLACE))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = edges.groupBy("file", "block").agg(F.max(own).alias("opened")).select("file", "block", F.max("opened").over(before).alias("earlier"))
    start = F.coalesce(own, "earlier", F.expr("struct(-1L as block, 0L as no)")).alias("start")
    parts = F.array_sort(F.collect_list(F.struct("block", "no", "raw")))
    whole = F.array_join(F.transform(parts, lambda part: part["raw"].cast("string")), "").cast("binary")
    merged = edges.join(opened, ["file", "block"]).select("kind", "file", start, "block", "no", "raw").groupBy("kind", "file", "start").agg(whole.alias("raw"))
    return merged.select("kind", "file", "start.block", "start.no", F.lit(WITHIN).alias("edge"), "raw")


def _cut_and_parse(lines: dict, parse, name: str) -> DataFrame:
    """Pieces of the files, parsed; the files are read once. ``lines`` has the lines for each way to cut them."""
    schema = "kind int, file long, block long, no long, edge int, raw binary"
    cut = None
    for cutter, part in lines.items():
        part = part.mapInArrow(_cut_splits(cutter), schema)
        cut = part if cut is None else cut.unionByName(part)

    def parsed(pieces: DataFrame) -> DataFrame:
        text = F.col("raw").cast("string")
        staged = pieces.withColumns({"utf8_ok": F.is_valid_utf8(text), "status": F.lit(OK), "text": F.make_valid_utf8(text)})
        return parse(staged.withColumn("raw", F.when(F.col("edge") != WITHIN, F.col("raw"))))

    stored = written(parsed(cut), name)
    inner = stored.filter(F.col("edge") == WITHIN)
    return inner.unionByName(parsed(_joined_edges(stored))).drop("edge", "raw", "kind")


def load_sequences(spark: SparkSession, groups: Iterable[tuple[str | list[str], str, str]]) -> DataFrame:
    """Sequences of FASTA, GenBank and EMBL files, with the ``path`` of each record's file.

    Each group is ``(paths, format, alphabet)``; a path may be a folder or a pattern. FASTA headers
    are split into name and description. A file gives the records before its first malformed one.
    """
    groups = [(paths, fmt.lower(), A.normalize_key(alphabet).lower()) for paths, fmt, alphabet in groups]
    if not groups or {fmt for _, fmt, _ in groups} - {"fasta", flatfile.GENBANK, flatfile.EMBL}:
        raise ValueError("give at least one group of FASTA, GenBank or EMBL files")
    cutters, lines, names = {True: HeaderCuts(), False: TerminatorCuts()}, {}, None
    for kind, (paths, fmt, _) in enumerate(groups):
        cutter, part, found = cutters[fmt == "fasta"], _lines(spark, paths, kind), _names(spark, paths)
        lines[cutter] = lines[cutter].unionByName(part) if cutter in lines else part
        names = found if names is None else names.unionByName(found)
    of_kind = lambda values: F.get(F.array(*map(F.lit, values)), F.col("kind"))

    def parse(pieces: DataFrame) -> DataFrame:
        pieces = pieces.withColumns({"format": of_kind([g[1] for g in groups]), "alphabet": of_kind([g[2] for g in groups])})
        units = sequence_units(F.col("text"), F.col("format"), F.col("alphabet"))
        units = pieces.withColumn("unit", F.explode_outer(units))
        residues = F.col("unit.residues")
        return units.select(
            "kind", "file", "block", "no", "edge", "raw", F.col("unit.bad").alias("bad"), "unit.name", "unit.description", F.upper("alphabet").alias("alphabet"),
            cased_residues(residues, F.col("alphabet")).alias("sequence"), F.length(residues).cast("long").alias("length"))

    records = _cut_and_parse(lines, parse, "loaded-records").filter(F.col("bad").isNotNull())
    stops = records.filter("bad").groupBy("file").agg(F.min(F.expr(PLACE)).alias("stop"))
    files = written(names.join(stops, "file", "left"), "loaded-files")
    return records.join(files, "file").filter(F.col("stop").isNull() | (F.expr(PLACE) < F.col("stop"))).select("path", *fasta.SEQUENCE_COLUMNS)


def _read_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of files given line by line; one without a header tells that the file is malformed."""
    lines = ((f, x) for b in batches for f, x in zip(b.column("file").to_pylist(), b.column("line").to_pylist()))
    types = {"file": pa.int64(), "header": pa.string(), "sequence": pa.string(), "quality": pa.string()}
    rows, size = [], 0
    for row in records_by_file(lines):
        rows.append(row)
        size += len(row[2] or "")
        if size > 1 << 22 or len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=[*types])
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=[*types])


def _reads_in_order(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of wrapped files, each file read by one task; malformed files give none."""
    lines = _lines(spark, paths).withColumn("at", F.monotonically_increasing_id())
    lines = lines.repartition("file").sortWithinPartitions("file", "block", "at").select("file", "line")
    records = written(lines.mapInArrow(_read_in_order, "file long, header string, sequence string, quality string"), "wrapped-reads")
    malformed = written(records.filter("header is null").select("file"), "malformed-files")
    return records.join(malformed, "file", "left_anti")


def load_reads(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Reads of Sanger FASTQ files, with the ``path`` of each read's file.

    A path may be a folder or a pattern. A file with a malformed record gives no rows.
    """

    def parse(pieces: DataFrame) -> DataFrame:
        end = F.length("text") - F.length(F.rtrim("text", F.lit(" \t\n")))
        blank = (end > 1) | (F.col("text") == "\n")
        return fastq.with_fast_records(pieces, out="records").select("kind", "file", "block", "no", "edge", "raw", blank.alias("blank"), "records", F.size("records").alias("n"))

    pieces = _cut_and_parse({FourLineCuts(): _lines(spark, paths)}, parse, "loaded-reads")
    place = F.expr(PLACE)
    # Blank lines may only follow the last record.
    files = pieces.groupBy("file").agg(
        F.bool_or(F.col("records").isNull()).alias("odd"), F.min(F.when(F.col("blank"), place)).alias("gap"), F.max(F.when(F.col("n") > 0, place)).alias("end"))
    files = files.select("file", (F.col("odd") | F.coalesce(F.col("gap") < F.col("end"), F.lit(False))).alias("odd"))
    files = written(_names(spark, paths).join(files, "file"), "loaded-files")
    records = pieces.join(files.filter("not odd").select("file"), "file").select("file", F.inline("records"))
    # A part of the paths that the caller gave; the reader needs them as a list.
    if again := [r.path for r in files.filter("odd").select("path").collect()]:
        records = records.unionByName(_reads_in_order(spark, again))
    reads = fastq.reads_from_records(records.join(files, "file").select("path", "header", "sequence", "quality"), "path")
    return reads.select("path", *fastq.READ_COLUMNS)
