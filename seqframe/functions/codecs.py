"""Decoding landed file bytes: codec by suffix, decompression, UTF-8 status.

Landed files arrive as rows of a table with the raw bytes in a binary column. Spark has
no SQL function that inflates a binary value, so decompression is a small Arrow-batched
Python helper; it only ever receives the compressed rows (plain files pass a null and
are decoded on the JVM). Everything after decompression is column expressions.
"""

from __future__ import annotations

import bz2
import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqframe.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

GZIP = "gzip"
BZIP2 = "bzip2"
DEFLATE = "deflate"
UNSUPPORTED = "unsupported"
NONE = "none"
COMPRESSED = (GZIP, BZIP2, DEFLATE)

OK = "ok"
NOT_UTF8 = "not_utf8"
UNREADABLE = "unreadable"

# Marker that Spark's regex and split functions substitute for invalid UTF-8 bytes.
REPLACEMENT_CHAR = "�"


def codec_of(file_name: Column) -> Column:
    """Codec named by the file suffix, matched case-sensitively at the end of the name."""
    return (
        F.when(file_name.endswith(".gz"), F.lit(GZIP))
        .when(file_name.endswith(".bz2"), F.lit(BZIP2))
        .when(file_name.endswith(".deflate"), F.lit(DEFLATE))
        .when(file_name.endswith(".bgz"), F.lit(UNSUPPORTED))
        .otherwise(F.lit(NONE))
    )


def _inflate_one(data, codec):
    if data is None or codec is None:
        return None
    try:
        if codec == GZIP:
            return gzip.decompress(data)
        if codec == BZIP2:
            return bz2.decompress(data)
        if codec == DEFLATE:
            return zlib.decompress(data)
    except (OSError, EOFError, ValueError, zlib.error):
        return None
    return None


def _inflate_batch(content: pd.Series, codec: pd.Series) -> pd.Series:
    return pd.Series([_inflate_one(d, c) for d, c in zip(content, codec)], dtype=object)


# Declared nondeterministic only so that Catalyst never inlines (and so repeats) the
# decompression into each expression that reads the decoded bytes.
_inflate = F.pandas_udf(_inflate_batch, T.BinaryType()).asNondeterministic()


def decoded_bytes(content: Column, codec: Column) -> Column:
    """Decompressed bytes; null when the codec is unsupported or the data does not inflate."""
    compressed = codec.isin(*COMPRESSED)
    return (
        F.when(codec == F.lit(NONE), content)
        .when(compressed, _inflate(F.when(compressed, content), codec))
    )


def decode_landed(files: DataFrame) -> DataFrame:
    """Add ``codec``, ``raw`` (decoded bytes), ``status`` and ``text`` (UTF-8 less CR).

    ``utf8_ok`` tells whether the whole file is valid UTF-8. When it is not, Spark's string
    functions show each invalid byte as U+FFFD, which is how a record is found to hold one.
    """
    codec = codec_of(F.col("file_name"))
    staged = files.withColumn("codec", codec).withColumn(
        "raw", decoded_bytes(F.col("content"), F.col("codec"))
    )
    as_text = F.col("raw").cast("string")
    return (
        staged.withColumn("utf8_ok", F.is_valid_utf8(as_text))
        .withColumn(
            "status",
            F.when(F.col("raw").isNull(), F.lit(UNREADABLE))
            .when(F.col("utf8_ok"), F.lit(OK))
            .otherwise(F.lit(NOT_UTF8)),
        )
        .withColumn("text", F.replace(as_text, F.lit("\r"), F.lit("")))
    )


def holds_invalid_utf8(piece: Column) -> Column:
    """True when a piece cut from a file that is not valid UTF-8 carries an invalid byte."""
    return (~F.col("utf8_ok")) & (F.instr(piece, REPLACEMENT_CHAR) > 0)
