"""Scalar Column expressions.  All are native Spark expressions, so they stay
inside whole-stage code generation and work on batch and streaming frames."""

from rivulet.functions.text import (
    DEFAULT_WORDS,
    contains_any,
    decode_text,
    is_integer_text,
    read_decimal,
    read_integer,
    utf8_error,
    year_text,
)
from rivulet.functions.time import (
    parse_iso_time,
    parse_iso_instant,
    parse_log_time,
    window_label,
    with_event_time,
    with_window,
)
from rivulet.functions.records import records_to_json, weighted_sum

__all__ = [
    "DEFAULT_WORDS",
    "contains_any",
    "decode_text",
    "is_integer_text",
    "read_decimal",
    "read_integer",
    "utf8_error",
    "year_text",
    "parse_iso_time",
    "parse_iso_instant",
    "parse_log_time",
    "window_label",
    "with_event_time",
    "with_window",
    "records_to_json",
    "weighted_sum",
]
