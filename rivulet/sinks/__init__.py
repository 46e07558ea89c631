"""Writers: files, catalog tables (replace, append, replace-by-day), streams,
fan-out and result reuse."""

from rivulet.sinks.tables import (
    LoadResult,
    create_table,
    fan_out,
    load_files,
    materialize,
    write_files,
    write_lines,
    write_stream,
    write_table,
)

__all__ = [
    "LoadResult",
    "create_table",
    "fan_out",
    "load_files",
    "materialize",
    "write_files",
    "write_lines",
    "write_stream",
    "write_table",
]
