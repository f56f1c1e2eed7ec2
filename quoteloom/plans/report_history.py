"""Typed bar and curve history from captured minute reports.

A report line means a bar or a curve by the last header above it, and a large
report is read in splits, so the headers are carried down by a chunked scan
over the lines' places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.parse import parse_event_time
from quoteloom.functions.text import minute_text
from quoteloom.operators.bars import PRICE
from quoteloom.operators.reports import BAR_HEADER, CURVE_HEADER
from quoteloom.operators.scan import Running, running_extrema
from quoteloom.operators.updates import BAR_PRICES, CURVE_PRICES
from quoteloom.plans.storage import stored
from quoteloom.sources.store import Store, hour_part
from quoteloom.sources.text import read_text_feeds

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
STAMP = r"(?<!\d)(\d{8})-(\d{2})(\d{2})(?!\d)"  # of the boundary, in the name of a report's folder or file
CHUNK = 10_000


def report_minute(text: Column) -> Column:
    """The minute written like ``Mon Mar 02 10:00:00 UTC 2026``; null for anything else, a wrong weekday included."""
    piece = lambda group: F.regexp_extract(text, r"^\w{3} (\w{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) UTC (\d{4})$", group)
    month = F.lpad(((F.instr(F.lit(MONTHS), piece(1)) + 2) / 3).cast("int").cast("string"), 2, "0")
    ts = parse_event_time(F.concat(piece(4), month, piece(2), F.lit("-"), piece(3), F.lit(".000")))
    return F.when(minute_text(ts) == text, ts)


def _price(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]{1,12}(\.[0-9]{1,9})?\z"), text.try_cast(PRICE))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every line below ``folder`` but the headers: file, line_no, line, report_ts, section, fields, and why it can't be read."""
    lines = read_text_feeds(spark, folder).withColumn("file", F.concat_ws("/", "feed", "file"))
    kind = F.when(F.col("line") == "\t".join(BAR_HEADER), "bars").when(F.col("line") == "\t".join(CURVE_HEADER), "curves")
    lines = lines.withColumn("header", kind).withColumn("chunk", F.floor(F.col("line_no") / CHUNK))
    above = running_extrema(lines, ["file"], "chunk", ["line_no"], [Running("above", "max", F.when(F.col("header").isNotNull(), F.struct("line_no", "header")))])
    stamp = F.concat(*(F.regexp_extract("file", STAMP, k) for k in (1, 2, 3)))
    report_ts = parse_event_time(F.regexp_replace(stamp, r"^(\d{8})(\d{2})(\d{2})$", "$1-$2:$3:00.000"))
    rows = above.where(F.col("header").isNull()).select(
        "file", "line_no", "line", report_ts.alias("report_ts"), F.col("above.header").alias("section"), F.split("line", "\t", -1).alias("fields")
    )
    rows = rows.withColumn("minute", report_minute(F.get("fields", F.lit(0))))
    rows = rows.withColumn("prices", F.array(*(_price(F.get("fields", F.lit(k))) for k in range(2, 7))))
    unread = F.col("prices")[1].isNull() | F.col("prices")[2].isNull() | F.col("prices")[3].isNull() | F.col("prices")[4].isNull()
    reason = (
        F.when(F.col("report_ts").isNull(), "no boundary in the file's name").when(F.col("section").isNull(), "no header above")
        .when(F.size("fields") != 7, "not seven fields").when(F.col("minute").isNull(), "unreadable time")
        .when(unread | ((F.col("section") == "curves") & F.col("prices")[0].isNull()), "unreadable price")
    )
    return rows.withColumn("reason", reason)


def _history(rows: DataFrame, keys: list[str], prices: list[str]) -> DataFrame:
    """The last printed prices of each key, with the first and last report that shows it and their number."""
    last = F.max(F.struct("report_ts", "line_no", *prices)).alias("last")
    seen = rows.groupBy(*keys).agg(last, F.min("report_ts").alias("first_report"), F.max("report_ts").alias("last_report"), F.count_distinct("report_ts").alias("reports"))
    return seen.select(*keys, *(F.col(f"last.{c}").alias(c) for c in prices), "first_report", "last_report", "reports")


def load_report_history(spark: SparkSession, reports: str, folder: str) -> DataFrame:
    """Loads the reports below ``reports``: a text file each, in a folder or file named for its boundary (``yyyyMMdd-HHmm``).

    Stores ``bars`` (returned), ``curves`` and ``unread`` lines with file, place
    and reason in ``folder``; a rerun replaces them at once.
    """
    lines = stored(spark, read_reports(spark, reports))
    good, column = lines.where(F.col("reason").isNull()), F.col("fields")
    bars = good.where("section = 'bars'").select("report_ts", "line_no", column[1].alias("instrument"), column[2].alias("tenor"), "minute", *(F.col("prices")[k + 1].alias(c) for k, c in enumerate(BAR_PRICES)))
    curves = good.where("section = 'curves'").select("report_ts", "line_no", column[1].alias("instrument"), "minute", *(F.col("prices")[k].alias(c) for k, c in enumerate(CURVE_PRICES)))
    tables = {
        "bars": _history(bars, ["instrument", "tenor", "minute"], BAR_PRICES).withColumn("part", hour_part("minute")),
        "curves": _history(curves, ["instrument", "minute"], CURVE_PRICES).withColumn("part", hour_part("minute")),
        "unread": lines.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason", F.lit("all").alias("part")),
    }
    store = Store(spark, folder)
    return store.commit(store.step + 1, tables, {name: ["*"] for name in tables}).read("bars")
