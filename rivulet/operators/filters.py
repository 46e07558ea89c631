"""Row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import year_text


def filter_below(df: DataFrame, col: str, limit: int = 120) -> DataFrame:
    """Rows whose ``col`` is below ``limit``; the limit itself and nulls are dropped."""
    return df.where(F.col(col) < F.lit(limit))


def year_of(date_col: str | Column) -> Column:
    """The integer before the first '-' of a date text; null when it is not one."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    t = year_text(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def filter_year(df: DataFrame, date_col: str, year: int = 2016) -> DataFrame:
    """Rows whose date text starts with ``year`` followed by '-'."""
    return df.where(year_of(date_col) == F.lit(year))
