"""Joins with reference tables (instruments, feeds).

The planner chooses how to join by the tables' size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_reference(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars whose instrument is listed exactly, with currency data and ``listed_tenor``."""
    ref = (
        instruments.select("instrument", "base_ccy", "quote_ccy", "status", "tenors")
    )
    joined = bars.join(ref, on="instrument", how="inner")
    listed = F.coalesce(F.array_contains(F.col("tenors"), F.col("tenor")), F.lit(False))
    return joined.select(*bars.columns, "base_ccy", "quote_ccy", "status", listed.alias("listed_tenor"))


def unknown_only(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Quotes whose instrument text matches no listed instrument exactly."""
    return quotes.join(instruments.select("instrument"), on="instrument", how="left_anti")


def feed_status(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """``rows`` plus ``status``: 'unregistered', 'inactive' or null (registered and active)."""
    reg = feeds.select("feed", F.col("active").alias("__active"))
    joined = rows.join(reg, on="feed", how="left")
    status = F.when(F.col("__active").isNull(), F.lit("unregistered")).when(
        ~F.col("__active"), F.lit("inactive")
    )
    return joined.withColumn("status", status).drop("__active")
