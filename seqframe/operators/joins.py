"""Joins against a set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: str, how: str) -> DataFrame:
    """``rows`` semi- or anti-joined with ``keys`` on column ``on``.

    Spark broadcasts the keys if they turn out to be small, and shuffles both sides otherwise.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be left_semi or left_anti")
    return rows.join(keys.select(on).distinct(), on, how)
