"""The per-key late rule.

A valid quote is late when its event time is earlier, to the millisecond,
than the event time of any earlier-arrived (smaller ``seq``) valid quote of
the same (instrument, tenor). Equal times and a key's first quote pass.
Because a dropped quote lies below the running maximum it cannot move it, so
"last accepted time" equals the running maximum over all valid quotes and a
single running max decides lateness. This is not a watermark: it is per key
and per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, running_extrema

LATE_KEYS = ("instrument", "tenor")


def flag_late(
    quotes: DataFrame,
    keys: Sequence[str] = LATE_KEYS,
    chunk: str | Column = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``late`` and ``ts_high`` (the key's running max event time, this quote included).

    Expects one row per ``seq`` (replayed copies removed). ``chunk`` is a width
    of arrival time, or a column that never decreases along ``seq``.
    """
    staged = quotes.withColumn("__chunk", chunk_of(F.col("arrival_ts"), chunk) if isinstance(chunk, str) else chunk)
    scanned = running_extrema(
        staged, keys, "__chunk", ["seq"], [Running("ts_high", "max", F.col("ts"))]
    )
    return scanned.withColumn("late", F.col("ts") < F.col("ts_high")).drop("__chunk")


def drop_late_quotes(
    quotes: DataFrame,
    keys: Sequence[str] = LATE_KEYS,
    chunk: str = DEFAULT_CHUNK,
) -> DataFrame:
    """The quotes the late rule accepts, columns unchanged."""
    return flag_late(quotes, keys, chunk).where(~F.col("late")).select(*quotes.columns)


def late_lag_ms() -> F.Column:
    """Milliseconds by which a flagged quote trails its key's running max (0 if on time)."""
    return (F.unix_millis(F.col("ts_high")) - F.unix_millis(F.col("ts"))).cast("bigint")
