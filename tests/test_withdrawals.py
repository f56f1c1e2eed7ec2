"""Bars, curves and told prices after quotes were withdrawn equal those of a history without them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quoteloom.operators.curves import tenor_curve
from quoteloom.operators.bars import ohlc_bars
from quoteloom.plans import pipeline
from quoteloom.plans.revisions import revise
from quoteloom.plans.withdrawals import CURVE_COLUMNS, WITHDRAWN_PRICES_SQL, revised_curves, withdraw, withdrawn_prices_job
from quoteloom.sources.store import Store
from quoteloom.sources.tables import SNAPSHOT_REQUESTS_SCHEMA, read_fix_lines, read_table
from tests.compare import assert_same_rows
from tests.test_revisions import SCHEMA, START, bars_of, line

HOUR = "feed = 'lp01' and arrival_ts >= '2026-03-02 10:00:00' and arrival_ts < '2026-03-02 11:00:00'"


def curves_of(df):
    return sorted(map(tuple, df.select(CURVE_COLUMNS).collect()))


def test_withdrawn_hour(spark, sf0001, tmp_path):
    told = withdrawn_prices_job(spark, sf0001, str(tmp_path))
    assert_same_rows(told, sf0001, WITHDRAWN_PRICES_SQL)
    assert not told.isEmpty()
    accepted = pipeline.accepted_quotes(read_fix_lines(spark, sf0001).where(f"not ({HOUR})"))
    store, curves, bars = Store(spark, str(tmp_path)), curves_of(tenor_curve(accepted)), bars_of(ohlc_bars(accepted))
    assert curves_of(store.read("curves")) == curves and bars_of(store.read("bars")) == bars
    before = Store(spark, str(tmp_path), before=1)
    assert store.files_of("curves")["2026030209"] == before.files_of("curves")["2026030209"]
    # Withdrawn once more, nothing is left to change.
    again = withdraw(store, 2, F.expr(HOUR), read_table(spark, sf0001, "snapshot_requests"))
    for table in ("curves", "bars", "quotes", "rejects", "told_wrong"):
        assert again.files_of(table) == store.files_of(table)


def test_told_prices_of_small_history(spark, tmp_path):
    """A withdrawn fast clock lets a late quote in; an instrument with withdrawn quotes only has no price left."""
    lines = [line(1, 0, 0, 1), line(2, 1, 200, 5), line(3, 61, 61, 2), line(4, 70, 70, 9, "GBPUSD"), line(5, 7200, 7200, 3)]
    store = revise(Store(spark, str(tmp_path)), 0, spark.createDataFrame(lines, SCHEMA), dependents=revised_curves)
    ask = lambda number, second, name: (number, "desk", START + dt.timedelta(seconds=second), name)
    requests = [ask(1, 1, "EURUSD"), ask(2, 2, "eurusd "), ask(3, 3600, None), ask(4, 7201, "EURUSD")]
    after = withdraw(store, 1, F.col("seq").isin(2, 4), spark.createDataFrame(requests, SNAPSHOT_REQUESTS_SCHEMA))
    got = {(r.request_id, r.instrument, r.tenor, r.told, r.correct) for r in after.read("told_wrong").collect()}
    assert got == {(2, "EURUSD", "SPOT", Decimal(5), Decimal(1)), (3, "EURUSD", "SPOT", Decimal(5), Decimal(2)), (3, "GBPUSD", "SPOT", Decimal(9), Decimal(0))}
    assert after.files_of("curves")["2026030211"] == store.files_of("curves")["2026030211"]
    assert {(r.seq, r.reason) for r in after.read("rejects").collect()} == {(2, "withdrawn"), (4, "withdrawn")}
