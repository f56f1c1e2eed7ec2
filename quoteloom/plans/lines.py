"""Queries over the raw feed lines, one per pipeline stage.

Each function takes a session and a data folder holding the stored tables
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import bars as bar_ops
from quoteloom.operators import curves as curve_ops
from quoteloom.operators import latest as latest_ops
from quoteloom.operators import packets as packet_ops
from quoteloom.operators import quotes as quote_ops
from quoteloom.operators import reports as report_ops
from quoteloom.operators import snapshots as snapshot_ops
from quoteloom.plans import pipeline
from quoteloom.plans.storage import new_output_dir, stored
from quoteloom.sources.feeds import read_feed_union
from quoteloom.sources.tables import distinct_by_seq, read_fix_lines


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured lines, one row per seq."""
    return distinct_by_seq(read_fix_lines(spark, data_dir))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-space-only line, typed, with its reject reason (null if valid).

    Decoding is the costliest step and its result feeds both branches of
    every chunked scan, so it is computed once and saved.
    """
    return stored(spark, pipeline.classify_lines(read_fix_lines(spark, data_dir)))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes with mid and late flag, saved once for the scans built on them."""
    return stored(spark, pipeline.quote_outcomes(classified(spark, data_dir)))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted per-line quotes with mid (valid and not late)."""
    return pipeline.accepted_of(outcomes(spark, data_dir))


# Sources ------------------------------------------------------------------


def ingest_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines with their declared schema, drop replayed copies, store the raw line table."""
    out = new_output_dir(spark, "raw_lines")
    distinct_lines(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.schema(read_fix_lines(spark, data_dir).schema).parquet(out)


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every feed of the line table as its own input and union them all."""
    return read_feed_union(spark, data_dir)


# Decoding -----------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line with its ordered tag/value pairs (null if undecodable)."""
    return packet_ops.decode_messages(distinct_lines(spark, data_dir)).select(
        "feed", "seq", "arrival_ts", "line", "pairs"
    )


def message_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per decoded token of every distinct line."""
    return packet_ops.message_tag_pairs(distinct_lines(spark, data_dir))


def assemble_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One packet (tag map, last value wins) per decodable line."""
    return packet_ops.assemble_packets(distinct_lines(spark, data_dir))


def conflate_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One packet per feed and arrival second."""
    return packet_ops.conflate_packets(read_fix_lines(spark, data_dir), "1 second")


# Quotes -------------------------------------------------------------------


def extract_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote columns of each per-line packet."""
    return quote_ops.extract_quotes(assemble_packets(spark, data_dir))


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line quotes passing every check."""
    return pipeline.valid_quotes(classified(spark, data_dir)).drop("mid")


def mid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes with their exact mid."""
    return pipeline.valid_quotes(classified(spark, data_dir))


def drop_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes the per-key late rule accepts."""
    return accepted(spark, data_dir)


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rows: every line that gives no accepted quote, with its reason."""
    c = classified(spark, data_dir)
    return pipeline.rejects_of(c, stored(spark, pipeline.quote_outcomes(c)))


# Bars, curves, latest state -------------------------------------------------


def running_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running one-minute bar of every accepted quote."""
    return bar_ops.running_ohlc(accepted(spark, data_dir))


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final one-minute bars per instrument and tenor."""
    return bar_ops.ohlc_bars(accepted(spark, data_dir))


def tenor_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running tenor curve of every accepted quote."""
    return curve_ops.tenor_curve(accepted(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-arrived running bar per instrument and tenor."""
    return latest_ops.latest_bars(running_ohlc(spark, data_dir))


def latest_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-arrived curve per instrument."""
    return latest_ops.latest_curves(tenor_curve(spark, data_dir))


def bar_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key's latest running bar at each minute boundary of arrival time."""
    until = snapshot_ops.default_until(read_fix_lines(spark, data_dir))
    return snapshot_ops.minute_snapshots(running_ohlc(spark, data_dir), ["instrument", "tenor"], until)


def curve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's latest curve at each minute boundary of arrival time."""
    until = snapshot_ops.default_until(read_fix_lines(spark, data_dir))
    return snapshot_ops.minute_snapshots(tenor_curve(spark, data_dir), ["instrument"], until)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest-state bar and curve reports as tab-separated text; return the lines."""
    folder, quotes = new_output_dir(spark, "reports"), accepted(spark, data_dir)
    bars = stored(spark, latest_ops.latest_bars(bar_ops.running_ohlc(quotes)))
    curves = stored(spark, latest_ops.latest_curves(curve_ops.tenor_curve(quotes)))
    return report_ops.publish(bars, curves, folder)


# Reference SQL (DuckDB), stating what the queries above return -------------

VALIDATE_QUOTES_SQL = pipeline.with_classified(
    "SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask FROM valid"
)
MID_PRICES_SQL = pipeline.with_classified("SELECT * FROM valid")
DROP_LATE_QUOTES_SQL = pipeline.with_classified("SELECT * FROM accepted")
REJECT_REASONS_SQL = pipeline.with_classified(
    """
    SELECT feed, seq, arrival_ts, reason FROM classified WHERE reason IS NOT NULL
    UNION ALL
    SELECT feed, seq, arrival_ts, 'late' FROM flagged WHERE late
    """
)
OHLC_BARS_SQL = pipeline.with_classified(
    """
    SELECT date_trunc('minute', ts) AS minute, instrument, tenor,
           CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
           CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close
    FROM accepted GROUP BY ALL
    """
)
RUNNING_OHLC_SELECT = """
    SELECT seq, arrival_ts, ts, date_trunc('minute', ts) AS minute, instrument, tenor,
           CAST(first(mid) OVER w AS DECIMAL(21, 9)) AS open, CAST(max(mid) OVER w AS DECIMAL(21, 9)) AS high,
           CAST(min(mid) OVER w AS DECIMAL(21, 9)) AS low, mid AS close
    FROM accepted
    WINDOW w AS (PARTITION BY instrument, tenor, date_trunc('minute', ts) ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
TENOR_CURVE_SELECT = """
    SELECT seq, arrival_ts, ts, date_trunc('minute', ts) AS minute, instrument,
           CAST(coalesce(last(CASE WHEN tenor = 'SPOT' THEN mid END IGNORE NULLS) OVER w, 0) AS DECIMAL(21, 9)) AS spot,
           CAST(coalesce(last(CASE WHEN tenor = '1M' THEN mid END IGNORE NULLS) OVER w, 0) AS DECIMAL(21, 9)) AS m1,
           CAST(coalesce(last(CASE WHEN tenor = '2M' THEN mid END IGNORE NULLS) OVER w, 0) AS DECIMAL(21, 9)) AS m2,
           CAST(coalesce(last(CASE WHEN tenor = '3M' THEN mid END IGNORE NULLS) OVER w, 0) AS DECIMAL(21, 9)) AS m3,
           CAST(coalesce(last(CASE WHEN tenor = '1Y' THEN mid END IGNORE NULLS) OVER w, 0) AS DECIMAL(21, 9)) AS y1
    FROM accepted
    WINDOW w AS (PARTITION BY instrument ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
RUNNING_OHLC_SQL = pipeline.with_classified(RUNNING_OHLC_SELECT)
TENOR_CURVE_SQL = pipeline.with_classified(TENOR_CURVE_SELECT)
LATEST_BARS_SQL = pipeline.with_classified(
    f"SELECT * FROM ({RUNNING_OHLC_SELECT}) "
    "QUALIFY row_number() OVER (PARTITION BY instrument, tenor ORDER BY seq DESC) = 1"
)
LATEST_CURVES_SQL = pipeline.with_classified(
    f"SELECT * FROM ({TENOR_CURVE_SELECT}) QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY seq DESC) = 1"
)
_BOUNDARIES = """
    boundaries AS (
      SELECT unnest(generate_series(date_trunc('minute', min(arrival_ts)) + INTERVAL 1 MINUTE,
                                    date_trunc('minute', max(arrival_ts)) + INTERVAL 1 MINUTE,
                                    INTERVAL 1 MINUTE)) AS snapshot_ts
      FROM lines
    )"""
BAR_SNAPSHOTS_SQL = pipeline.with_classified(
    f""", updates AS ({RUNNING_OHLC_SELECT}), {_BOUNDARIES}
    SELECT b.snapshot_ts, u.* FROM boundaries b JOIN updates u ON u.arrival_ts < b.snapshot_ts
    QUALIFY row_number() OVER (PARTITION BY b.snapshot_ts, u.instrument, u.tenor ORDER BY u.seq DESC) = 1
    """
)
CURVE_SNAPSHOTS_SQL = pipeline.with_classified(
    f""", updates AS ({TENOR_CURVE_SELECT}), {_BOUNDARIES}
    SELECT b.snapshot_ts, u.* FROM boundaries b JOIN updates u ON u.arrival_ts < b.snapshot_ts
    QUALIFY row_number() OVER (PARTITION BY b.snapshot_ts, u.instrument ORDER BY u.seq DESC) = 1
    """
)
MESSAGE_TAG_PAIRS_SQL = pipeline.with_classified(
    """
    SELECT t.seq, l.feed, CAST(t.pos AS INTEGER) AS pos, split_part(t.tok, '=', 1) AS tag,
           split_part(t.tok, '=', 2) AS value
    FROM tokens t JOIN lines l USING (seq)
    """
)
EXTRACT_QUOTES_SQL = pipeline.with_classified(
    "SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask FROM typed WHERE decodable"
)
PRICE_UPDATES_SQL = pipeline.with_classified(
    f""", bars AS ({RUNNING_OHLC_SELECT}), curves AS ({TENOR_CURVE_SELECT})
    SELECT f.seq, f.arrival_ts, f.ts, date_trunc('minute', f.ts) AS minute, f.instrument, f.tenor, f.late,
           b.open, b.high, b.low, b.close, c.spot, c.m1, c.m2, c.m3, c.y1
    FROM flagged f LEFT JOIN bars b USING (seq) LEFT JOIN curves c USING (seq)
    """
)
INGEST_FEED_LINES_SQL = (
    "SELECT DISTINCT feed, seq, timezone('UTC', arrival_ts) AS arrival_ts, line FROM fix_lines"
)
MERGE_FEEDS_SQL = "SELECT feed, seq, timezone('UTC', arrival_ts) AS arrival_ts, line FROM fix_lines"
REJECTED_QUOTES_SQL = pipeline.with_classified(
    (Path(__file__).with_name("rejected_quotes.sql")).read_text(encoding="utf-8")
)



def _plain_sql(column: str) -> str:
    """DuckDB text of a decimal without trailing zeros ("0" for zero)."""
    text = f"CAST({column} AS VARCHAR)"
    stripped = f"regexp_replace(regexp_replace({text}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"
    return f"CASE WHEN {column} = 0 THEN '0' ELSE {stripped} END"


_REPORT_SQL = re.sub(
    r"plain\((\w+)\)",
    lambda m: _plain_sql(m.group(1)),
    (Path(__file__).with_name("report_lines.sql")).read_text(encoding="utf-8"),
)
PUBLISH_REPORTS_SQL = pipeline.with_classified(
    f""", rbars AS ({LATEST_BARS_SQL[LATEST_BARS_SQL.index("SELECT * FROM ("):]}),
    rcurves AS ({LATEST_CURVES_SQL[LATEST_CURVES_SQL.index("SELECT * FROM ("):]})
    """
    + _REPORT_SQL.replace("{carry}", "")
)


def snapshot_states(accepted: str = "accepted") -> str:
    """CTEs rbars and rcurves: the latest bars and curves at every boundary, from a CTE of accepted quotes."""
    bars, curves = (select.replace("FROM accepted", f"FROM {accepted}") for select in (RUNNING_OHLC_SELECT, TENOR_CURVE_SELECT))
    return f""", bupdates AS ({bars}), cupdates AS ({curves}), {_BOUNDARIES},
    rbars AS (
      SELECT b.snapshot_ts, u.* FROM boundaries b JOIN bupdates u ON u.arrival_ts < b.snapshot_ts
      QUALIFY row_number() OVER (PARTITION BY b.snapshot_ts, u.instrument, u.tenor ORDER BY u.seq DESC) = 1
    ),
    rcurves AS (
      SELECT b.snapshot_ts, u.* FROM boundaries b JOIN cupdates u ON u.arrival_ts < b.snapshot_ts
      QUALIFY row_number() OVER (PARTITION BY b.snapshot_ts, u.instrument ORDER BY u.seq DESC) = 1
    )
    """


SNAPSHOT_LINES_SELECT = _REPORT_SQL.replace("{carry}", "snapshot_ts,")
SNAPSHOT_REPORT_SQL = pipeline.with_classified(snapshot_states() + SNAPSHOT_LINES_SELECT)
