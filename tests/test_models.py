"""Forecast and anomaly models on small made-up bars and quotes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from quoteloom.operators.models import anomaly_flags, bar_returns_features, fit_next_minute

T0 = dt.datetime(2026, 3, 2, 6, 0)


def bars_frame(spark, closes, instrument="EURUSD"):
    rows = [
        (T0 + dt.timedelta(minutes=i), instrument, "SPOT", Decimal(str(c)), Decimal(str(c)), Decimal(str(c)),
         Decimal(str(c)))
        for i, c in enumerate(closes)
    ]
    schema = "minute timestamp, instrument string, tenor string, open decimal(21,9), high decimal(21,9), " \
             "low decimal(21,9), close decimal(21,9)"
    return spark.createDataFrame(rows, schema)


def test_forecast_learns_drift_and_scores_held_out(spark):
    closes = [round(1.1 * (1.0001 ** i), 9) for i in range(100)]
    row = fit_next_minute(bars_frame(spark, closes)).collect()[0]
    assert abs(row["drift"] - 0.0001) < 2e-5
    assert abs(row["forecast_close"] - closes[-1] * 1.0001) < 1e-6
    assert row["forecast_minute"] == T0 + dt.timedelta(minutes=100)
    # The no-change error over the held-out bars, computed by hand.
    s = pd.Series(closes)
    nxt = s.shift(-1)
    pos = pd.Series(range(100)) / 99
    held = (pos >= 0.7) & nxt.notna()
    assert abs(row["mae_last_close"] - (nxt[held] - s[held]).abs().mean()) < 1e-12
    assert row["mae_model"] < row["mae_last_close"]


def test_rare_moves_keep_their_size(spark):
    closes = [1.1 if i < 50 else 1.2 for i in range(100)]
    rows = bar_returns_features(bars_frame(spark, closes)).orderBy("minute").collect()
    assert rows[0]["x"] is None and rows[99]["y"] is None
    assert abs(rows[50]["x"] - 0.1 / 1.1) < 1e-9 and abs(rows[49]["y"] - 0.1 / 1.1) < 1e-9


def test_returns_of_a_still_key_are_zero(spark):
    rows = bar_returns_features(bars_frame(spark, [1.1] * 5)).orderBy("minute").collect()
    assert [r["x"] for r in rows] == [None, 0.0, 0.0, 0.0, 0.0]


def test_anomaly_flags_a_jump(spark):
    rows = []
    for i in range(200):
        mid = 1.1 + 0.0001 * (i % 7)
        if i == 150:
            mid = 1.5
        bid = Decimal(str(round(mid - 0.0001, 8)))
        ask = Decimal(str(round(mid + 0.0001, 8)))
        ts = T0 + dt.timedelta(seconds=i)
        rows.append(("lp01", i, ts + dt.timedelta(milliseconds=20 + i % 5), ts, "EURUSD", "SPOT", bid, ask))
    schema = "feed string, seq long, arrival_ts timestamp, ts timestamp, instrument string, tenor string, " \
             "bid decimal(18,8), ask decimal(18,8)"
    quotes = spark.createDataFrame(rows, schema).withColumn(
        "mid", ((F.col("bid") + F.col("ask")) * F.lit(Decimal("0.5"))).cast("decimal(21,9)")
    )
    flagged = {r["seq"] for r in anomaly_flags(quotes).where("price_jump").collect()}
    assert {150, 151} <= flagged
