"""Grouped aggregation.  Built-in aggregates only, so Spark combines partial
results on the map side before the shuffle: a key holding a large share of
all rows costs one partial row per input partition, not one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGS = {
    "count": lambda c: F.count(F.lit(1)) if c == "*" else F.count(c),
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "avg": F.avg,
}


def group_stats(df: DataFrame, keys: Sequence[str | Column], **stats: tuple[str, str]) -> DataFrame:
    """One aggregation pass: ``out=(function, column)`` for each statistic.

    ``("count", "*")`` counts rows (a null key still counts); the others
    ignore nulls.  Null keys form one group.
    """
    aggs = [_AGGS[fn](col).alias(out) for out, (fn, col) in stats.items()]
    return df.groupBy(*keys).agg(*aggs)


def traffic_stats(df: DataFrame, keys: Sequence[str | Column], bytes_col: str = "num_bytes") -> DataFrame:
    """Page views and total, largest and smallest bytes per key."""
    return group_stats(
        df,
        keys,
        page_views=("count", "*"),
        total_bytes=("sum", bytes_col),
        max_bytes=("max", bytes_col),
        min_bytes=("min", bytes_col),
    )


def group_means(df: DataFrame, keys: Sequence[str | Column], columns: Mapping[str, Column] | Sequence[str]) -> DataFrame:
    """Mean per key of several columns, each skipping only its own nulls."""
    if not isinstance(columns, Mapping):
        columns = {c: F.col(c) for c in columns}
    return df.groupBy(*keys).agg(*[F.avg(c).alias(n) for n, c in columns.items()])


def count_per_window(df: DataFrame, time_col: str, seconds: int = 60, keys: Sequence[str] = (),
                     out: str = "page_views") -> DataFrame:
    """Rows per epoch-aligned tumbling window (and keys); empty windows give no row.

    Rows with a null time are not counted.  Returns ``window`` (a
    ``struct<start, end>``), the keys and the count.
    """
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, f"{int(seconds)} seconds").alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(out))
    )


def approx_distinct(df: DataFrame, keys: Sequence[str | Column], col: str, out: str,
                    rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null values per key (HyperLogLog++).

    ``rsd`` 0.02 keeps three standard errors near 6 %.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence[str | Column], col: str,
                     quantiles: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per key; rank error at most n / accuracy."""
    probs = list(quantiles.values())
    q = F.percentile_approx(col, probs, accuracy)
    return df.groupBy(*keys).agg(q.alias("_q")).select(
        *[k for k in keys], *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)]
    )
