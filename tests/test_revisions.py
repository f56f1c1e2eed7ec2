"""Bars revised by late or withdrawn lines equal bars built anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quoteloom.plans import jobs, lines, pipeline, revisions
from quoteloom.plans.revisions import BAR_KEYS, CHANGE_COLUMNS, PRICES, late_log_backfill_job, revise
from quoteloom.operators.bars import ohlc_bars
from quoteloom.sources.store import Store
from quoteloom.sources.tables import read_fix_lines

START = dt.datetime(2026, 3, 2, 9, 58)
SCHEMA = "feed string, seq long, arrival_ts timestamp, line string"


def bars_of(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.select(*BAR_KEYS, *PRICES).collect()}


def rejected(df):
    return sorted(map(tuple, df.select("seq", "reason", "detail").collect()), key=str)


def differences(old, new):
    none = (None,) * 4
    kinds = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    return {(*k, kind, *new.get(k, none), *old.get(k, none)) for k, kind in kinds.items()}


def line(seq, second, event, price, instrument="EURUSD"):
    """A made-up quote that arrives ``second`` seconds after the start, with an event time ``event`` seconds after it."""
    ts = (START + dt.timedelta(seconds=event)).strftime("%Y%m%d-%H:%M:%S.000")
    return ("x", seq, START + dt.timedelta(seconds=second), f"52={ts} A55={instrument} A911=SPOT A188_0={price} A190_0={price}")


def test_held_back_hour(spark, sf0001, tmp_path):
    got = late_log_backfill_job(spark, sf0001, str(tmp_path))
    assert got.columns == CHANGE_COLUMNS
    all_lines = read_fix_lines(spark, sf0001)
    rest = all_lines.where("not (feed = 'lp01' and arrival_ts >= '2026-03-02 09:00:00' and arrival_ts < '2026-03-02 10:00:00')")
    old, new = bars_of(ohlc_bars(pipeline.accepted_quotes(rest))), bars_of(jobs.minute_bars_job(spark, sf0001))
    rows = list(map(tuple, got.collect()))
    assert set(rows) == differences(old, new) and len(rows) == len(set(rows)) > 0
    store = Store(spark, str(tmp_path))
    assert bars_of(store.read("bars")) == new
    assert rejected(store.read("rejects")) == rejected(lines.rejected_quotes(spark, sf0001))
    # The same lines once more, as a repeated step and as a step of their own.
    held_back = all_lines.where("feed = 'lp01' and arrival_ts >= '2026-03-02 09:00:00' and arrival_ts < '2026-03-02 10:00:00'")
    assert bars_of(revise(Store(spark, str(tmp_path), before=1), 1, held_back).read("bars")) == new
    after = revise(Store(spark, str(tmp_path)), 2, held_back)
    assert bars_of(after.read("bars")) == new and after.read("changes").isEmpty()
    assert rejected(after.read("rejects")) == rejected(lines.rejected_quotes(spark, sf0001))


def test_bars_vanish_and_return(spark, tmp_path):
    """A fast clock, held back at first, makes the next two minutes' quotes late, also those of the next arrival hour."""
    kept = [line(1, 0, 0, 1), line(3, 61, 61, 2), line(4, 125, 125, 3), line(5, 400, 400, 4), line(6, 70, 70, 9, "GBPUSD"), ("x", 7, START, "broken")]
    fast = [line(2, 1, 200, 5), line(2, 1, 200, 5)]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    store = revise(Store(spark, str(tmp_path)), 0, frame(kept))
    before = bars_of(store.read("bars"))
    files = store.files_of("quotes")
    store = revise(store, 1, frame(fast))
    assert [r.change for r in store.read("changes").orderBy("minute").collect()] == ["removed", "removed", "added"]
    assert bars_of(store.read("bars")) == bars_of(ohlc_bars(pipeline.accepted_quotes(frame(kept + fast))))
    assert [r[:2] for r in rejected(store.read("rejects"))] == [(3, "late"), (4, "late"), (7, "undecodable")]
    store = revise(store, 2, frame([]), F.col("seq") == 2)
    assert bars_of(store.read("bars")) == before
    assert [r[:2] for r in rejected(store.read("rejects"))] == [(2, "withdrawn"), (7, "undecodable")]
    assert store.files_of("quotes").keys() == files.keys()


def test_hours_that_cannot_change_keep_their_files(spark, tmp_path):
    hours = [line(10 * k, 3600 * k, 3600 * k, k) for k in range(5)]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    store = revise(Store(spark, str(tmp_path)), 0, frame(hours))
    files = store.files_of("quotes")
    store = revise(store, 1, frame([line(11, 3601, 3601, 7)]))
    assert [part for part, path in store.files_of("quotes").items() if files.get(part) != path] == ["2026030210"]


def test_nothing_held_back(spark, sf0001, tmp_path):
    assert late_log_backfill_job(spark, sf0001, str(tmp_path), feed="no such feed").count() == 0
