"""Bar and curve reports as tab-separated text, and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.text import minute_text, plain_decimal

# Header lines of the two reports, in column order.
BAR_HEADER = ["Time(till min)", "Currency", "Tenor", "Open-Mid", "High-Mid", "Low-Mid", "Close-Mid"]
CURVE_HEADER = ["Time(till min)", "CurrencyPair", "Spot", "1M", "2M", "3M", "1Y"]


def bar_report(bars: DataFrame) -> DataFrame:
    """Seven text columns per bar; the time is the bar's minute."""
    cols = [
        minute_text(F.col("ts")),
        F.col("instrument"),
        F.col("tenor"),
        plain_decimal(F.col("open")),
        plain_decimal(F.col("high")),
        plain_decimal(F.col("low")),
        plain_decimal(F.col("close")),
    ]
    return bars.select(*[c.alias(h) for c, h in zip(cols, BAR_HEADER)])


def curve_report(curves: DataFrame) -> DataFrame:
    """Seven text columns per curve; the time is the curve's minute."""
    cols = [
        minute_text(F.col("ts")),
        F.col("instrument"),
        *[plain_decimal(F.col(c)) for c in ("spot", "m1", "m2", "m3", "y1")],
    ]
    return curves.select(*[c.alias(h) for c, h in zip(cols, CURVE_HEADER)])


def report_lines(bars: DataFrame, curves: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``report``, ``key`` and ``text`` (the tab-joined line) of both reports.

    ``carry`` names extra columns (such as ``snapshot_ts``) kept on each row.
    """
    carry = carry or []
    bar_text = bars.select(
        *carry,
        F.lit("bars").alias("report"),
        F.concat_ws("\t", "instrument", "tenor").alias("key"),
        F.concat_ws(
            "\t",
            minute_text(F.col("ts")),
            F.col("instrument"),
            F.col("tenor"),
            *[plain_decimal(F.col(c)) for c in ("open", "high", "low", "close")],
        ).alias("text"),
    )
    curve_text = curves.select(
        *carry,
        F.lit("curves").alias("report"),
        F.col("instrument").alias("key"),
        F.concat_ws(
            "\t",
            minute_text(F.col("ts")),
            F.col("instrument"),
            *[plain_decimal(F.col(c)) for c in ("spot", "m1", "m2", "m3", "y1")],
        ).alias("text"),
    )
    return bar_text.unionByName(curve_text)


def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one report as tab-separated UTF-8 text with its header line.

    Quoting, escaping and white-space trimming are off, so each data line is
    exactly the report's fields joined by tabs.
    """
    (
        report.write.mode(mode)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def publish(bars: DataFrame, curves: DataFrame, folder: str) -> DataFrame:
    """Write the bar and curve reports under ``folder``/bars and ``folder``/curves.

    Returns one row per written data line (report, key, text).
    """
    write_report(bar_report(bars), f"{folder}/bars")
    write_report(curve_report(curves), f"{folder}/curves")
    return report_lines(bars, curves)
