"""Text formatting for the published reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report's time column is the start of the bar's minute in the style of
# java.util.Date.toString, e.g. "Tue Dec 16 10:00:00 UTC 2014".
REPORT_TIME_PATTERN = "EEE MMM dd HH:mm:ss 'UTC' yyyy"


def utc_format(ts: Column | str, pattern: str) -> Column:
    """``ts`` formatted with ``pattern`` as UTC wall-clock time, whatever the session zone.

    ``date_format`` renders in the session time zone, so the instant is first
    shifted by that zone's offset.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def minute_text(ts: Column) -> Column:
    """Start of the UTC minute of ``ts``, formatted like ``Tue Dec 16 10:00:00 UTC 2014``."""
    return utc_format(F.date_trunc("minute", ts), REPORT_TIME_PATTERN)


def plain_decimal(value: Column) -> Column:
    """Decimal as plain text without trailing zeros: 1.200100000 -> 1.2001, 0E-9 -> 0."""
    text = value.cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(value == 0, F.lit("0")).otherwise(stripped)
