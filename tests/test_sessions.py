"""Sessions split at a gap of exactly the given length."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quoteloom.operators.analytics import quote_sessions

START = dt.datetime(2026, 3, 2, 10, 0)


def test_gap_of_thirty_seconds_starts_a_session(spark):
    after = [0, 29_999, 59_999, 59_999, 300_000]  # milliseconds: gaps of 29.999 s, 30.000 s, none, 240.001 s
    rows = [("EURUSD", "SPOT", i, START + dt.timedelta(milliseconds=ms), START + dt.timedelta(milliseconds=ms), Decimal(i)) for i, ms in enumerate(after)]
    quotes = spark.createDataFrame(rows, "instrument string, tenor string, seq long, ts timestamp, arrival_ts timestamp, mid decimal(21,9)")
    got = quote_sessions(quotes).orderBy("session_start").collect()
    assert [(r.quotes, int(r.first_mid), int(r.last_mid)) for r in got] == [(2, 0, 1), (2, 2, 3), (1, 4, 4)]
    assert [(r.session_end - r.session_start).total_seconds() for r in got] == [59.999, 30.0, 30.0]
