"""The line queries agree with independently written DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from quoteloom.plans import lines
from tests.compare import assert_same_rows

CASES = [
    ("validate_quotes", lines.validate_quotes, lines.VALIDATE_QUOTES_SQL),
    ("mid_prices", lines.mid_prices, lines.MID_PRICES_SQL),
    ("drop_late_quotes", lines.drop_late_quotes, lines.DROP_LATE_QUOTES_SQL),
    ("ohlc_bars", lines.ohlc_bars, lines.OHLC_BARS_SQL),
    ("running_ohlc", lines.running_ohlc, lines.RUNNING_OHLC_SQL),
    ("tenor_curve", lines.tenor_curve, lines.TENOR_CURVE_SQL),
    ("latest_bars", lines.latest_bars, lines.LATEST_BARS_SQL),
    ("latest_curves", lines.latest_curves, lines.LATEST_CURVES_SQL),
    ("bar_snapshots", lines.bar_snapshots, lines.BAR_SNAPSHOTS_SQL),
    ("curve_snapshots", lines.curve_snapshots, lines.CURVE_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_reject_reasons(spark, sf001):
    df = lines.rejected_quotes(spark, sf001)
    assert_same_rows(df, sf001, lines.REJECT_REASONS_SQL, ["feed", "seq", "arrival_ts", "reason"])


def test_dead_letter_rows_with_detail(spark, sf001):
    assert_same_rows(lines.rejected_quotes(spark, sf001), sf001, lines.REJECTED_QUOTES_SQL)


def test_raw_line_readers(spark, sf001):
    assert_same_rows(lines.ingest_feed_lines(spark, sf001), sf001, lines.INGEST_FEED_LINES_SQL)
    assert_same_rows(lines.merge_feeds(spark, sf001), sf001, lines.MERGE_FEEDS_SQL)
