"""How rows are dealt out to tasks, on a few made-up lines and quotes."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteloom.operators import scan
from quoteloom.operators.latest import latest_by_seq
from quoteloom.operators.scan import Running, running_extrema
from quoteloom.operators.snapshots import asof_latest
from quoteloom.plans import storage

START = dt.datetime(2026, 3, 2, 6)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df):
    return _plan(df).count("Exchange ")


def test_tasks_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert storage.task_count(spark, 0) == cores
    assert storage.task_count(spark, 1000 * storage.ROWS_PER_TASK + 1) == 1001


def test_scans_deal_rows_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    quotes = spark.range(400).selectExpr("id % 3 AS k", "id DIV 100 AS chunk", "id AS seq", "(id * 37) % 101 AS price")
    scanned = running_extrema(quotes, ["k"], "chunk", ["seq"], [Running("top", "max", F.col("price"))])
    assert scanned.rdd.getNumPartitions() == max(40, spark.sparkContext.defaultParallelism)
    plain = F.max("price").over(Window.partitionBy("k").orderBy("seq"))
    assert scanned.select("seq", "top").exceptAll(quotes.select("seq", plain)).isEmpty()
    assert scanned.count() == 400


def test_rows_are_summed_up_without_sorting(spark, monkeypatch):
    quotes = spark.range(60).selectExpr("id % 3 AS k", "id DIV 20 AS chunk", "id AS seq", "CAST(id * 37 % 11 AS DECIMAL(21, 9)) AS mid")
    summaries = []
    monkeypatch.setattr(scan, "stored", lambda spark, df: summaries.append(df) or df)
    runs = [Running("last", "max", F.when(F.col("mid") > 5, F.struct("seq", "mid"))), Running("first", "min", F.struct("seq", "mid"))]
    scanned = running_extrema(quotes, ["k"], "chunk", ["seq"], runs)
    assert "SortAggregate" not in _plan(summaries[0])
    assert "SortAggregate" not in _plan(latest_by_seq(quotes, ["k"]))
    within = Window.partitionBy("k").orderBy("seq")
    plain = [F.max(runs[0].expr).over(within), F.min(runs[1].expr).over(within)]
    assert scanned.select("seq", "last", "first").exceptAll(quotes.select("seq", *plain)).isEmpty()


def test_lookups_scan_an_instrument_by_the_minute(spark, monkeypatch):
    summaries = []
    monkeypatch.setattr(scan, "stored", lambda spark, df: summaries.append(df) or df)
    facts = spark.range(120).selectExpr("'EURUSD' AS instrument", "id AS seq", "timestamp_seconds(id * 30) AS at", "id * 2 AS price")
    probes = spark.range(3).selectExpr("'EURUSD' AS instrument", "id AS __probe_id", "timestamp_seconds(id * 1000) AS asked")
    found = asof_latest(facts, probes, "instrument", "at", "asked", ["price"])
    assert {r["__probe_id"]: r["__fact"] and r["__fact"].price for r in found.collect()} == {0: None, 1: 66, 2: 132}
    assert summaries[0].agg(F.max("__rows")).first()[0] <= 3
