"""Text expressions: decoding, keyword flags, strict number reading."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words the message-flagging job watches for by default.
DEFAULT_WORDS = ("attack", "drug", "gun")

# An optional sign and digits only: no spaces, no fraction, no exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(payload: str | Column) -> Column:
    """UTF-8 bytes to text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(payload).cast("string"))


def utf8_error(payload: str | Column) -> Column:
    """True when the bytes are not valid UTF-8."""
    return ~F.is_valid_utf8(_col(payload).cast("string"))


def contains_any(text: str | Column, words: Iterable[str] = DEFAULT_WORDS) -> Column:
    """True when the text contains any word as a case-sensitive substring.

    Words are literals, not patterns.  Null text gives false.
    """
    words = list(words)
    t = _col(text)
    if not words:
        return F.lit(False)
    hit = reduce(lambda a, b: a | b, [t.contains(F.lit(w)) for w in words])
    return F.coalesce(hit, F.lit(False))


def year_text(date: str | Column) -> Column:
    """The text before the first '-' (the whole text when there is none)."""
    return F.substring_index(_col(date), "-", 1)


def is_integer_text(text: str | Column) -> Column:
    """Whether the text is an integer that fits in 64 bits."""
    t = _col(text)
    return t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()


def read_integer(text: str | Column) -> Column:
    """Strictly read a 64-bit integer; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def read_decimal(text: str | Column, trim: bool = False) -> Column:
    """Read a plain decimal number as a double; null for anything else."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
