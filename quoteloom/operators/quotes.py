"""Typing, validation and pricing of quotes.

The five tags a quote is read from, and the tenors a curve is built from,
are parameters whose defaults are the wire format's constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.parse import parse_event_time, parse_price
from quoteloom.functions.prices import mid_price

# Tags of a quote: event time, instrument, tenor, bid and ask.
DEFAULT_TAGS = {"ts": "52", "instrument": "A55", "tenor": "A911", "bid": "A188_0", "ask": "A190_0"}

# Supported tenors, case-sensitive, with the curve column each one fills.
TENORS = ["SPOT", "1M", "2M", "3M", "1Y"]
TENOR_COLUMNS = {"SPOT": "spot", "1M": "m1", "2M": "m2", "3M": "m3", "1Y": "y1"}

# Reject reasons, in the order the checks run (the first failure wins).
REASONS = ["undecodable", "bad_tenor", "bad_date", "incomplete", "bad_price", "late"]

QUOTE_COLUMNS = ["feed", "seq", "arrival_ts", "ts", "instrument", "tenor", "bid", "ask"]


def _tag(tags: Column, tag: str) -> Column:
    return F.try_element_at(tags, F.lit(tag))


def typed_packets(packets: DataFrame, tags: dict[str, str] | None = None) -> DataFrame:
    """Packets with the raw quote tag texts and their typed values side by side.

    Columns of ``packets`` other than ``tags`` are carried along.
    """
    t = {**DEFAULT_TAGS, **(tags or {})}
    m = F.col("tags")
    keep = [c for c in packets.columns if c != "tags"]
    texts = packets.select(
        *keep,
        _tag(m, t["ts"]).alias("ts_text"),
        _tag(m, t["bid"]).alias("bid_text"),
        _tag(m, t["ask"]).alias("ask_text"),
        _tag(m, t["instrument"]).alias("instrument"),
        _tag(m, t["tenor"]).alias("tenor"),
    )
    return typed_texts(texts)


def typed_texts(texts: DataFrame) -> DataFrame:
    """Parse ``ts_text``, ``bid_text`` and ``ask_text`` into ``ts``, ``bid`` and ``ask``."""
    return texts.select(
        "*",
        parse_event_time(F.col("ts_text")).alias("ts"),
        parse_price(F.col("bid_text")).alias("bid"),
        parse_price(F.col("ask_text")).alias("ask"),
    )


def extract_quotes(packets: DataFrame, tags: dict[str, str] | None = None) -> DataFrame:
    """Typed quote columns of each packet; unparsable values become null."""
    return typed_packets(packets, tags).select(*QUOTE_COLUMNS)


def reject_reason(typed: DataFrame) -> tuple[Column, Column]:
    """(reason, detail) of a typed packet; reason is null for a valid quote.

    Checks in order: tenor, event time, presence of instrument/bid/ask, then
    numeric prices. Zero, negative and crossed prices pass.
    """
    tenor_ok = F.col("tenor").isNotNull() & F.col("tenor").isin(TENORS)
    reason = (
        F.when(~F.coalesce(tenor_ok, F.lit(False)), F.lit("bad_tenor"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
        .when(
            F.col("instrument").isNull() | F.col("bid_text").isNull() | F.col("ask_text").isNull(),
            F.lit("incomplete"),
        )
        .when(F.col("bid").isNull() | F.col("ask").isNull(), F.lit("bad_price"))
    )
    detail = (
        F.when(reason == "bad_tenor", F.concat(F.lit("tenor="), F.coalesce(F.col("tenor"), F.lit("<absent>"))))
        .when(reason == "bad_date", F.concat(F.lit("time="), F.coalesce(F.col("ts_text"), F.lit("<absent>"))))
        .when(
            reason == "incomplete",
            F.concat_ws(
                ",",
                F.when(F.col("instrument").isNull(), F.lit("instrument")),
                F.when(F.col("bid_text").isNull(), F.lit("bid")),
                F.when(F.col("ask_text").isNull(), F.lit("ask")),
            ),
        )
        .when(
            reason == "bad_price",
            F.concat(
                F.lit("bid="), F.coalesce(F.col("bid_text"), F.lit("")),
                F.lit(" ask="), F.coalesce(F.col("ask_text"), F.lit("")),
            ),
        )
    )
    return reason, detail


def classify_packets(packets: DataFrame, tags: dict[str, str] | None = None) -> DataFrame:
    """Typed packets plus ``reason`` and ``detail`` (both null for a valid quote)."""
    typed = typed_packets(packets, tags)
    reason, detail = reject_reason(typed)
    return typed.select(*QUOTE_COLUMNS, reason.alias("reason"), detail.alias("detail"))


def is_valid_quote() -> Column:
    """Predicate of a valid typed quote (supported tenor, time, instrument, prices)."""
    return (
        F.col("tenor").isin(TENORS)
        & F.col("ts").isNotNull()
        & F.col("instrument").isNotNull()
        & F.col("bid").isNotNull()
        & F.col("ask").isNotNull()
    )


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quotes with a supported tenor, an event time, an instrument and both prices."""
    return quotes.where(is_valid_quote())


def mid_prices(quotes: DataFrame) -> DataFrame:
    """Add the exact ``mid`` = (bid + ask) / 2 as ``decimal(21,9)``."""
    return quotes.withColumn("mid", mid_price(F.col("bid"), F.col("ask")))


def classify_ticks(ticks: DataFrame) -> DataFrame:
    """Typed ECN quotes plus ``reason`` (null if valid): bad_tenor, bad_date, incomplete."""
    reason = (
        F.when(~F.coalesce(F.col("tenor").isin(TENORS), F.lit(False)), F.lit("bad_tenor"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
        .when(
            F.col("instrument").isNull() | F.col("bid").isNull() | F.col("ask").isNull(),
            F.lit("incomplete"),
        )
    )
    return ticks.withColumn("reason", reason)
