"""Exact decimal price arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MID_TYPE = "decimal(21,9)"


def mid_price(bid: Column, ask: Column) -> Column:
    """(bid + ask) / 2 as an exact ``decimal(21,9)``.

    Halving by the decimal literal 0.5 keeps the product exact: decimal(18,8)
    + decimal(18,8) is decimal(19,8), times decimal(1,1) is decimal(21,9). A
    float 0.5 would turn it into a double.
    """
    return ((bid + ask) * F.lit(Decimal("0.5"))).cast(MID_TYPE)


def spread(bid: Column, ask: Column) -> Column:
    """ask - bid, exact, ``decimal(19,8)``."""
    return (ask - bid).cast("decimal(19,8)")
