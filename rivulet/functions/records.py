"""Whole-record expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def records_to_json(fields: Sequence[tuple[str, Column]]) -> Column:
    """One compact JSON object per record, names in the order given.

    Null values are left out of the object; empty strings are kept.
    """
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "true"})


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum of ``column * weight`` in the order given; null if any term is null."""
    terms = [F.col(c) * F.lit(w) for c, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
