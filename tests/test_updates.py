"""Updates of quotes in several runs equal those of one run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteloom.operators.latest import latest_by_seq
from quoteloom.operators.updates import UPDATE_COLUMNS, latest_bars_of, price_updates
from quoteloom.plans import lines
from quoteloom.plans.storage import stored
from tests.compare import duck_rows, _norm


@pytest.mark.parametrize("runs", [1, 4])
def test_runs_continue_each_other(spark, sf0001, runs):
    valid = stored(spark, lines.mid_prices(spark, sf0001))
    lo, hi = valid.agg(F.min("seq"), F.max("seq")).first()
    state, got = None, []
    for k in range(runs):
        first, last = lo + (hi + 1 - lo) * k // runs, lo + (hi + 1 - lo) * (k + 1) // runs
        updates = stored(spark, price_updates(valid.where((F.col("seq") >= first) & (F.col("seq") < last)), state))
        assert updates.columns == UPDATE_COLUMNS
        new = latest_bars_of(updates)
        state = stored(spark, latest_by_seq(state.unionByName(new) if state else new, ["instrument", "tenor"]))
        got += updates.drop("feed", "lag_ms").collect()
    columns, want = duck_rows(sf0001, lines.PRICE_UPDATES_SQL)
    assert {tuple(_norm(r[c]) for c in columns) for r in got} == {tuple(map(_norm, row)) for row in want} and len(got) == len(want)
