"""OHLC bars of the mid price.

Open and close are chosen by arrival order (lowest and highest ``seq``),
never by event time; high and low are the extreme mids. Every bar is a
plain hash aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, running_extrema

BAR_KEYS = ["instrument", "tenor"]
PRICE = "decimal(21,9)"


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute containing ``ts``."""
    return F.date_trunc("minute", ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts`` whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def ohlc_aggs(price: str = "mid") -> list[Column]:
    """open, high, low, close of ``price`` by arrival order."""
    return [
        F.min_by(price, "seq").cast(PRICE).alias("open"),
        F.max(price).cast(PRICE).alias("high"),
        F.min(price).cast(PRICE).alias("low"),
        F.max_by(price, "seq").cast(PRICE).alias("close"),
    ]


def ohlc_bars(accepted: DataFrame, interval: str = "1 minute") -> DataFrame:
    """One final bar per (instrument, tenor, tumbling event-time interval).

    ``interval='1 minute'`` gives the ``minute`` column; other widths use
    epoch-aligned ``window`` starts.
    """
    if interval == "1 minute":
        start = utc_minute(F.col("ts"))
    else:
        start = F.window("ts", interval).start
    return (
        accepted.withColumn("minute", start)
        .groupBy("instrument", "tenor", "minute")
        .agg(*ohlc_aggs())
        .select("minute", "instrument", "tenor", "open", "high", "low", "close")
    )


def window_bars(accepted: DataFrame, width: str, slide: str | None = None) -> DataFrame:
    """Bars over event-time windows (tumbling, or sliding when ``slide`` is set) with a quote count."""
    win = F.window("ts", width, slide) if slide else F.window("ts", width)
    return (
        accepted.withColumn("window_start", win.start)
        .groupBy("instrument", "tenor", "window_start")
        .agg(*ohlc_aggs(), F.count(F.lit(1)).alias("quotes"))
        .select("window_start", "instrument", "tenor", "open", "high", "low", "close", "quotes")
    )


def daily_bars(accepted: DataFrame) -> DataFrame:
    """One bar per (instrument, tenor, UTC date) with quote and distinct-minute counts."""
    return (
        accepted.withColumn("date", utc_date(F.col("ts")))
        .groupBy("instrument", "tenor", "date")
        .agg(
            *ohlc_aggs(),
            F.count(F.lit(1)).alias("quotes"),
            F.count_distinct(utc_minute(F.col("ts"))).alias("minutes"),
        )
        .select("date", "instrument", "tenor", "open", "high", "low", "close", "quotes", "minutes")
    )


def running_ohlc(accepted: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """For every accepted quote, its (instrument, tenor, minute) bar so far.

    Accepted quotes of a key have non-decreasing event times in arrival
    order, so each minute is a contiguous run and restarts from the quote
    alone; the previous close is not carried over.
    """
    staged = accepted.withColumn("minute", utc_minute(F.col("ts"))).withColumn(
        "__chunk", chunk_of(F.col("arrival_ts"), chunk)
    )
    scanned = running_extrema(
        staged,
        ["instrument", "tenor", "minute"],
        "__chunk",
        ["seq"],
        [
            Running("__open", "min", F.struct("seq", "mid")),
            Running("high", "max", F.col("mid")),
            Running("low", "min", F.col("mid")),
        ],
    )
    return scanned.select(
        "seq",
        "arrival_ts",
        "ts",
        "minute",
        "instrument",
        "tenor",
        F.col("__open.mid").cast(PRICE).alias("open"),
        F.col("high").cast(PRICE).alias("high"),
        F.col("low").cast(PRICE).alias("low"),
        F.col("mid").cast(PRICE).alias("close"),
    )
