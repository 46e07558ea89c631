"""Time expressions.  Results are UTC instants; the session zone must be UTC
(see ``rivulet.session.use_utc``) wherever text is formatted or a wall time
is read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional fraction and a Z or +hh:mm offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Access-log wall time such as 05/Mar/2026:01:02:03, fields padded or not.
LOG_TIME_PATTERN = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
LOG_TIME_FORMAT = "d/MMM/yyyy:H:m:s"
WINDOW_LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text: str | Column) -> Column:
    """ISO-8601 text with a zone to the UTC instant; null when it does not read."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def parse_iso_time(text: str | Column) -> Column:
    """As ``parse_iso_instant``, cut to whole seconds (event time of a log line)."""
    return F.date_trunc("second", parse_iso_instant(text))


def parse_log_time(text: str | Column) -> Column:
    """``05/Mar/2026:01:02:03`` (padded or not) read as a UTC wall time.

    Impossible dates such as 31/Feb give null.
    """
    t = _col(text)
    return F.when(t.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)))


def window_label(start: str | Column) -> Column:
    """A window start as UTC text ``yyyy-MM-ddTHH:mm:ss`` without zone suffix."""
    return F.date_format(_col(start), WINDOW_LABEL_FORMAT)


def with_event_time(df, text_col: str, out: str = "event_time"):
    """Stamp each record with its event time read from an ISO text field."""
    return df.withColumn(out, parse_iso_time(text_col))


def with_window(df, time_col: str, seconds: int = 60, out: str = "window"):
    """Put each record in its epoch-aligned tumbling window (``struct<start, end>``)."""
    return df.withColumn(out, F.window(F.col(time_col), f"{int(seconds)} seconds"))
