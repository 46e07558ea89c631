"""Rows related by time: what came last before a row, and pairs within a range.

A plain window over a key would put all rows of a hot key in one task.  Here
time is cut into slices: rows are compared within their slice, and only one
summary row for each key and slice crosses over to the slices after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(df: DataFrame, by: Sequence[str], slice: Column, order: Sequence[str], value: Column, out: str,
                including: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the rows of the same key before each row in ``order``.

    ``slice`` must not fall as ``order`` rises.  Null keys are one key.  With
    ``including`` the row's own value counts.  Rows equal in ``order`` follow
    each other in any order.  ``df`` is read twice.
    """
    rows = df.withColumns({"_key": F.struct(*by), "_slice": slice, "_value": value})
    summary = rows.groupBy("_key", "_slice").agg(
        F.max(F.when(F.col("_value").isNotNull(), F.struct(*order, "_value")))["_value"].alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy("_key", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if including else -1)
    found = rows.withColumn("_within", F.last("_value", ignorenulls=True).over(within)).join(carried, ["_key", "_slice"])
    return found.withColumn(out, F.coalesce("_within", "_carried")).select(*df.columns, out)


def join_last_before(left: DataFrame, right: DataFrame, key: str, at: str, span: int) -> DataFrame:
    """As-of join: each row of ``left`` with the last row of ``right`` of its key strictly before its ``at``.

    Both have ``key`` and the whole number ``at``; of right rows equal in both the
    greatest counts.  The match comes as the struct ``last``, null without
    one or for a null key or time.  ``span`` is the length of a slice of time.
    """
    # a moment asked for comes before what happens in it
    asked = left.select(key, at).distinct().withColumns({"_happened": F.lit(0), "_row": F.lit(None)})
    events = asked.unionByName(right.select(key, at, F.lit(1).alias("_happened"), F.struct(at, *[
        c for c in right.columns if c not in (key, at)]).alias("_row")))
    found = last_before(events, [key], F.floor(F.col(at) / span), [at, "_happened", "_row"], F.col("_row"), "last")
    return left.join(found.where("_happened = 0").select(key, at, "last"), [key, at], "left")


def join_within(left: DataFrame, right: DataFrame, key: str, left_at: str, right_at: str, low: int, high: int) -> DataFrame:
    """Range join: pairs of one key where ``right_at`` is ``low`` to ``high`` after ``left_at``, borders included.

    Times are whole numbers.  Both sides meet in buckets of time as wide as the
    range, so each left row looks at two buckets and a busy key is spread over time.
    """
    width = high - low + 1
    first, last = (F.floor((F.col(left_at) + d) / width) for d in (low, high))
    near = left.withColumn("_bucket", F.explode(F.sequence(first, last)))
    pairs = near.join(right.withColumn("_bucket", F.floor(F.col(right_at) / width)), [key, "_bucket"])
    return pairs.where((F.col(right_at) - F.col(left_at)).between(low, high)).drop("_bucket")
