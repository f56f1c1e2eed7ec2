"""Strict parsing of event times and prices.

Event time: exactly ASCII ``yyyyMMdd-HH:mm:ss.SSS`` and a real UTC date and
time; anything else is null. The zone is written into the parsed text, so
the session time zone never changes the result.

Prices: an optional sign, ASCII digits and optionally a point and ASCII
digits; rounded half away from zero to 8 places and below 10^10 in
magnitude, as ``decimal(18,8)``; anything else is null. The fraction is cut
to 9 digits before one single rounding step, which is exact for half-up
rounding (only the first dropped digit decides).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_SHAPE = r"^[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
PRICE_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
PRICE_TYPE = "decimal(18,8)"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of a ``yyyyMMdd-HH:mm:ss.SSS`` string, else null."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMdd-HH:mm:ss.SSSX"))
    return F.when(text.rlike(EVENT_TIME_SHAPE), parsed)


def parse_price(text: Column) -> Column:
    """``decimal(18,8)`` of a plain decimal string, else null."""
    cut = F.regexp_extract(text, r"^([+-]?[0-9]+(?:\.[0-9]{0,9})?)", 1)
    exact = cut.try_cast("decimal(38,9)")
    rounded = F.round(exact, 8).try_cast(PRICE_TYPE)
    return F.when(text.rlike(PRICE_SHAPE), rounded)
