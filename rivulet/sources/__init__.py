"""Readers: text lines, CSV, Parquet, catalog tables and streams."""

from rivulet.sources.readers import (
    read_csv,
    read_lines,
    read_messages,
    read_parquet,
    read_table,
    stream_lines,
    stream_parquet,
)

__all__ = [
    "read_csv",
    "read_lines",
    "read_messages",
    "read_parquet",
    "read_table",
    "stream_lines",
    "stream_parquet",
]
