"""Restartable batch jobs that carry keyed state between runs.

A run reads only its own new lines and the latest bars that the run before it
stored, and commits all its tables at once; a repeated run leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.updates import STATE_COLUMNS
from quoteloom.plans import pipeline
from quoteloom.plans.pricing import price_step
from quoteloom.plans.storage import new_output_dir
from quoteloom.sources.store import Store
from quoteloom.sources.tables import read_fix_lines

EPOCH = dt.datetime(1970, 1, 1)


def run_increment(spark: SparkSession, raw: DataFrame, folder: str, run: int) -> Store:
    """Run number ``run``: prices lines that arrived after those of all earlier runs."""
    return price_step(Store(spark, folder, before=run), run, pipeline.classify_lines(raw))


def arrival_hours(lines: DataFrame) -> Iterator[DataFrame]:
    """The lines of each arrival hour, in order."""
    hour = F.date_trunc("hour", F.col("arrival_ts"))
    for (start,) in lines.select(F.unix_micros(hour).alias("h")).distinct().orderBy("h").collect():
        lo, hi = (F.timestamp_micros(F.lit(us)) for us in (start, start + 3_600_000_000))
        yield lines.where((F.col("arrival_ts") >= lo) & (F.col("arrival_ts") < hi))


def session_cut(lines: DataFrame) -> dt.datetime:
    """A cut time inside the session: the whole minute halfway between first and last arrival."""
    row = lines.agg(
        F.unix_micros(F.min("arrival_ts")).alias("lo"), F.unix_micros(F.max("arrival_ts")).alias("hi")
    ).first()
    mid_us = (row["lo"] + row["hi"]) // 2
    mid_us -= mid_us % 60_000_000
    return EPOCH + dt.timedelta(microseconds=mid_us)


def incremental_bar_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime | None = None) -> DataFrame:
    """Two runs split at a cut in arrival time; the bars table after run 2.

    Run 1 reads lines arriving before the cut; run 2 reads only lines at or
    after it (the filter reaches the Parquet scan) plus run 1's state, and
    upserts bars by (instrument, tenor, minute).
    """
    tables = new_output_dir(spark, "incremental_bars")
    lines = read_fix_lines(spark, data_dir)
    cut_us = ((cut or session_cut(lines)) - EPOCH) // dt.timedelta(microseconds=1)
    cut_lit = F.timestamp_micros(F.lit(cut_us))
    run_increment(spark, lines.where(F.col("arrival_ts") < cut_lit), tables, 0)
    after = run_increment(spark, lines.where(F.col("arrival_ts") >= cut_lit), tables, 1)
    return after.read("bars").select("minute", "instrument", "tenor", "open", "high", "low", "close")


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrival batches processed in order; the latest-bar table after the last one."""
    tables = new_output_dir(spark, "latest_state")
    lines = read_fix_lines(spark, data_dir)
    for run, batch in enumerate(arrival_hours(lines)):
        run_increment(spark, batch, tables, run)
    return Store(spark, tables).read("latest_bars").select(*STATE_COLUMNS)
