"""Joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def enrich(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Equi-join ``left`` to ``right`` on shared key columns.

    Output order is key, left columns, right columns; null keys never match
    and duplicate keys multiply.  Spark chooses the strategy from measured
    sizes and broadcasts a side only below its threshold.
    """
    return left.join(right, on, how)
