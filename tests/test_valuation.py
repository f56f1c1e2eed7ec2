"""Currency values against a plain least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from quoteloom.operators.valuation import currency_values, pair_links
from quoteloom.plans.lines import curve_snapshots

NOON = dt.datetime(2026, 3, 2, 12)


def values_of(spark, spots, pairs):
    curves = spark.createDataFrame([(at, name, spot) for at, name, spot in spots], "snapshot_ts timestamp, instrument string, spot double")
    listed = spark.createDataFrame([(base + quote, base, quote) for base, quote in pairs], "instrument string, base_ccy string, quote_ccy string")
    return {(r.snapshot_ts, r.currency): (r.usd_value, r.pairs) for r in currency_values(pair_links(curves, listed)).collect()}


def plain_fit(rows):
    """Least squares over one equation per price; currencies without a link to the dollar are left out."""
    linked, size = {"USD"}, 0
    while size < len(linked):
        size = len(linked)
        linked |= {c for base, quote, _ in rows if {base, quote} & linked for c in (base, quote)}
    if not any("USD" in row[:2] for row in rows):
        return {}
    names = sorted(linked - {"USD"})
    rows = [row for row in rows if row[0] in linked]
    matrix = np.array([[(c == base) - (c == quote) for c in names] for base, quote, _ in rows], float)
    logs = np.linalg.lstsq(matrix, np.log([float(spot) for *_, spot in rows]), rcond=None)[0]
    return {"USD": 1.0} | dict(zip(names, np.exp(logs)))


def test_agreeing_spots_are_met(spark):
    got = values_of(spark, [(NOON, "EURUSD", 1.2), (NOON, "USDJPY", 150.0), (NOON, "EURJPY", 180.0)], [("EUR", "USD"), ("USD", "JPY"), ("EUR", "JPY")])
    assert got == {(NOON, "USD"): (1.0, 2), (NOON, "EUR"): (pytest.approx(1.2), 2), (NOON, "JPY"): (pytest.approx(1 / 150), 2)}


def test_unlinked_and_unquoted(spark):
    """Islands, zero prices, unlisted names, pairs of one currency and minutes without the dollar."""
    later = NOON + dt.timedelta(minutes=1)
    spots = [(NOON, "EURUSD", 1.2), (NOON, "NOKSEK", 1.1), (NOON, "GBPUSD", 0.0), (NOON, "eurusd", 9.0), (NOON, "USDUSD", 2.0), (later, "NOKSEK", 1.1)]
    got = values_of(spark, spots, [("EUR", "USD"), ("NOK", "SEK"), ("GBP", "USD"), ("USD", "USD")])
    assert got == {(NOON, "USD"): (1.0, 1), (NOON, "EUR"): (pytest.approx(1.2), 1)}
    assert values_of(spark, [], [("EUR", "USD")]) == {}
