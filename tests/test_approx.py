"""Approximate statistics stay within their stated error bounds (checked by brute force)."""

from __future__ import annotations

import math

from quoteloom.plans import analytics, lines
from quoteloom.plans.pipeline import with_classified
from tests.compare import duck_rows


def test_distinct_instruments_within_five_percent(spark, sf001):
    exact = dict(
        duck_rows(
            sf001,
            with_classified(
                "SELECT n.feed, count(DISTINCT t.instrument) FROM nonblank n JOIN tag_texts t USING (seq) "
                "WHERE n.decodable AND t.instrument IS NOT NULL GROUP BY n.feed"
            ),
        )[1]
    )
    got = {r["feed"]: r["est_instruments"] for r in analytics.approx_distinct_instruments(spark, sf001).collect()}
    assert set(got) == set(exact)
    for feed, n in exact.items():
        assert abs(got[feed] - n) <= 0.05 * n, feed


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_spread_quantiles_ranks(spark, sf001):
    acc = lines.drop_late_quotes(spark, sf001)
    spreads = {}
    for r in acc.select("instrument", "tenor", "bid", "ask").collect():
        spreads.setdefault((r["instrument"], r["tenor"]), []).append(float(r["ask"] - r["bid"]))
    got = analytics.approx_spread_quantiles(spark, sf001).collect()
    assert len(got) == len(spreads)
    for r in got:
        values = spreads[(r["instrument"], r["tenor"])]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q), (r["instrument"], r["tenor"], col)


def test_heavy_hitters_bounds(spark, sf001):
    acc = lines.drop_late_quotes(spark, sf001)
    counts = {r["instrument"]: r["count"] for r in acc.groupBy("instrument").count().collect()}
    total = sum(counts.values())
    got = {r["instrument"]: r["est_quotes"] for r in analytics.approx_heavy_instruments(spark, sf001).collect()}
    for inst, n in counts.items():
        if n >= 0.05 * total:
            assert inst in got
        if n < 0.04 * total:
            assert inst not in got
    for inst, est in got.items():
        assert abs(est - counts[inst]) <= 0.01 * total
