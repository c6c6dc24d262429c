"""Record units inside one decoded file, and the malformed-input policy over them.

A file's text is cut into record units with a regex ``split`` (no shuffle, no Python);
each unit is parsed into a struct holding a ``bad`` flag. The policy then keeps, per
file and within the same row, the units before the first bad one (``stop``), the good
ones (``skip``), or fails the job on any bad one (``fail``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqframe.functions.codecs import UNREADABLE

STOP = "stop"
SKIP = "skip"
FAIL = "fail"
MODES = (STOP, SKIP, FAIL)


def is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def unreadable() -> Column:
    return F.col("status") == F.lit(UNREADABLE)


def first_bad(parsed: Column) -> Column:
    """1-based position of the first bad unit, 0 when every unit is good."""
    return F.array_position(F.transform(parsed, lambda p: p["bad"]), True)


def apply_policy(parsed: Column, mode: str, what: str) -> Column:
    """Units kept under the malformed-input ``mode`` (see module doc)."""
    if mode not in MODES:
        raise ValueError(f"on_malformed must be one of {MODES}, got {mode!r}")
    bad_at = first_bad(parsed)
    if mode == STOP:
        return F.slice(parsed, 1, F.when(bad_at == 0, F.size(parsed)).otherwise(bad_at - 1))
    if mode == SKIP:
        return F.filter(parsed, lambda p: ~p["bad"])
    message = F.concat(
        F.lit(f"malformed {what} record "), bad_at.cast("string"), F.lit(" in "), F.coalesce(F.col("file_name"), F.lit("?"))
    )
    return F.when(bad_at > 0, F.raise_error(message)).otherwise(parsed)
