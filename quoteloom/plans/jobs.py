"""End-to-end batch jobs: read raw lines, store results, return what was stored.

Each job classifies every line once and persists that intermediate result
as a table under the checkpoint folder, so the dead-letter table and the
price tables are cut from one scan and one decode, and a lost executor
re-reads stored files instead of recomputing the lineage. Results go to a
folder that the caller names, or to a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import bars as bar_ops
from quoteloom.operators import curves as curve_ops
from quoteloom.operators import reports as report_ops
from quoteloom.operators import snapshots as snapshot_ops
from quoteloom.operators.quotes import QUOTE_COLUMNS
from quoteloom.plans import pipeline
from quoteloom.plans.storage import new_output_dir, written
from quoteloom.sources.store import Store
from quoteloom.sources.tables import read_fix_lines
from quoteloom.functions.text import utc_format

BAR_COLUMNS = ["minute", "instrument", "tenor", "open", "high", "low", "close"]


def stage_lines(spark: SparkSession, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify lines, apply the late rule, store the outcome; return (stored outcomes, rejects).

    The classified lines are written first, so the decode runs once and the
    late rule's two scan branches read typed columns. The stored outcome
    table has one row per distinct non-space-only line: quote columns, mid,
    ``reason`` (null if accepted, ``late`` for late quotes).
    """
    classified = written(spark, pipeline.classify_lines(raw), "classified")
    flagged = pipeline.quote_outcomes(classified)
    valid_rows = flagged.select(
        *QUOTE_COLUMNS,
        "mid",
        F.when(F.col("late"), F.lit("late")).alias("reason"),
        F.when(
            F.col("late"),
            F.concat(F.lit("behind by "), (F.unix_millis("ts_high") - F.unix_millis("ts")).cast("string"), F.lit(" ms")),
        ).alias("detail"),
    )
    invalid_rows = classified.where(F.col("reason").isNotNull()).select(
        *QUOTE_COLUMNS, F.lit(None).cast("decimal(21,9)").alias("mid"), "reason", "detail"
    )
    outcomes = written(spark, valid_rows.unionByName(invalid_rows), "outcomes")
    rejects = outcomes.where(F.col("reason").isNotNull()).select(*pipeline.REJECT_COLUMNS)
    return outcomes, rejects


def accepted_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS, "mid")


def _replace(spark: SparkSession, job: str, folder: str | None, tables: dict[str, tuple[DataFrame, str]]) -> Store:
    """Puts new tables, cut into UTC days of the named columns, in the place of those in ``folder``, all at once."""
    store = Store(spark, folder or new_output_dir(spark, job))
    dated = {name: rows.withColumn("part", F.date_format(bar_ops.utc_date(F.col(ts)), "yyyyMMdd")) for name, (rows, ts) in tables.items()}
    return store.commit(store.step + 1, dated, {name: ["*"] for name in tables})


def minute_bars_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw lines to one-minute bars; stores the bars and the dead-letter table in ``folder``, in place of earlier ones."""
    outcomes, rejects = stage_lines(spark, read_fix_lines(spark, data_dir))
    bars = bar_ops.ohlc_bars(accepted_rows(outcomes))
    return _replace(spark, "minute_bars", folder, {"rejects": (rejects, "arrival_ts"), "bars": (bars, "minute")}).read("bars").select(*BAR_COLUMNS)


def curve_updates_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw lines to the stored running tenor-curve updates."""
    outcomes, _ = stage_lines(spark, read_fix_lines(spark, data_dir))
    return _replace(spark, "curve_updates", folder, {"curves": (curve_ops.tenor_curve(accepted_rows(outcomes)), "ts")}).read("curves")


def reject_log_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the full dead-letter table; returns reject counts per feed and reason."""
    _, rejects = stage_lines(spark, read_fix_lines(spark, data_dir))
    kept = _replace(spark, "reject_log", folder, {"rejects": (rejects, "arrival_ts")}).read("rejects")
    return kept.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("count"))


def quote_store_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores accepted typed quotes by UTC date, and the rejected lines."""
    outcomes, rejects = stage_lines(spark, read_fix_lines(spark, data_dir))
    quotes = accepted_rows(outcomes).withColumn("date", bar_ops.utc_date(F.col("ts")))
    return _replace(spark, "quote_store", folder, {"rejects": (rejects, "arrival_ts"), "quotes": (quotes, "ts")}).read("quotes").select(*QUOTE_COLUMNS, "mid", "date")


def snapshot_report_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The whole replay: per-minute bar and curve reports of every key's latest state.

    Stores the dead-letter table, the bar and curve update tables and the
    report lines in ``folder``, and under its ``reports`` one tab-separated
    text per boundary (bars header and lines, then the curves header and
    lines). A rerun replaces the tables at once and each boundary's report as a
    whole; a failed one leaves them.
    """
    raw = read_fix_lines(spark, data_dir)
    outcomes, rejects = stage_lines(spark, raw)
    accepted = accepted_rows(outcomes)
    bar_updates = written(spark, bar_ops.running_ohlc(accepted), "bar_updates")
    curve_updates = written(spark, curve_ops.tenor_curve(accepted), "curve_updates")

    until = snapshot_ops.default_until(raw)
    bar_snaps = snapshot_ops.minute_snapshots(bar_updates, ["instrument", "tenor"], until)
    curve_snaps = snapshot_ops.minute_snapshots(curve_updates, ["instrument"], until)
    lines = report_ops.report_lines(bar_snaps, curve_snaps, carry=["snapshot_ts"])
    tables = {"rejects": (rejects, "arrival_ts"), "bar_updates": (bar_updates, "ts"), "curve_updates": (curve_updates, "ts"), "report_lines": (lines, "snapshot_ts")}
    store = _replace(spark, "snapshot_reports", folder, tables)
    write_boundary_reports(store.read("report_lines"), boundary_table(raw, until), f"{store.folder}/reports")
    return store.read("report_lines").select("snapshot_ts", "report", "key", "text")


def boundary_table(raw: DataFrame, until) -> DataFrame:
    """Every boundary minute from the first after the first arrival through ``until``."""
    first = raw.agg(snapshot_ops.first_visible_boundary(F.min("arrival_ts")).alias("__first"))
    return first.select(
        F.explode(F.sequence("__first", until, snapshot_ops.one_minute())).alias("snapshot_ts")
    )


def write_boundary_reports(lines: DataFrame, boundaries: DataFrame, path: str) -> None:
    """One text report per boundary: bar header, bar lines, curve header, curve lines.

    Header rows are generated per boundary, so a boundary with no bars still
    gets its headers. Rows of a boundary go to one task and are sorted by
    section, so each boundary folder holds one file in report order.
    """
    bar_header = "\t".join(report_ops.BAR_HEADER)
    curve_header = "\t".join(report_ops.CURVE_HEADER)
    headers = boundaries.select(
        "snapshot_ts",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("section"), F.lit(bar_header).alias("value")),
                F.struct(F.lit(2).alias("section"), F.lit(curve_header).alias("value")),
            )
        ).alias("h"),
    ).select("snapshot_ts", "h.section", "h.value")
    body = lines.select(
        "snapshot_ts",
        F.when(F.col("report") == "bars", F.lit(1)).otherwise(F.lit(3)).alias("section"),
        F.col("text").alias("value"),
    )
    (
        headers.unionByName(body)
        .repartition("snapshot_ts")
        .withColumn("boundary", utc_format("snapshot_ts", "yyyyMMdd-HHmm"))
        # Sorted by the folder's column first, or else the writer sorts anew and loses the order.
        .sortWithinPartitions("boundary", "section", "value")
        .select("boundary", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("boundary")
        .text(path)
    )


# Reference SQL (DuckDB), stating what the jobs above return ----------------

REJECT_COUNTS_SQL = pipeline.with_classified(
    """
    SELECT feed, reason, count(*) AS count FROM (
      SELECT feed, reason FROM classified WHERE reason IS NOT NULL
      UNION ALL SELECT feed, 'late' FROM flagged WHERE late
    ) GROUP BY ALL
    """
)
REJECT_ROLLUP_SQL = pipeline.with_classified(
    """
    , r AS (
      SELECT feed, reason FROM classified WHERE reason IS NOT NULL
      UNION ALL SELECT feed, 'late' FROM flagged WHERE late
    )
    SELECT 'feed_reason' AS level, feed, reason, count(*) AS count FROM r GROUP BY feed, reason
    UNION ALL SELECT 'reason', NULL, reason, count(*) FROM r GROUP BY reason
    UNION ALL SELECT 'all', NULL, NULL, count(*) FROM r
    """
)
QUOTE_STORE_SQL = pipeline.with_classified("SELECT *, CAST(ts AS DATE) AS date FROM accepted")
