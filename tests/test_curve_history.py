"""Curve periods equal independent SQL, and answer requests like the as-of scan."""

from __future__ import annotations

from quoteloom.plans.analytics import snapshot_requests_asof
from quoteloom.plans.curve_history import COLUMNS, CURVE_HISTORY_SQL, curve_history_job
from quoteloom.sources.store import Store
from tests.compare import assert_same_rows


def test_periods_and_answers(spark, sf0001, tmp_path):
    got = curve_history_job(spark, sf0001, str(tmp_path))
    assert got.columns == COLUMNS
    assert_same_rows(got, sf0001, CURVE_HISTORY_SQL)
    store = Store(spark, f"{tmp_path}/history")
    assert len(store.parts("ended")) > 5  # each hour's ended periods were written once
    columns = ["request_id", "desk", "requested_ts", "instrument", "spot", "m1", "m2", "m3", "y1"]
    answers = [sorted(map(tuple, df.select(*columns).collect())) for df in (store.read("answers"), snapshot_requests_asof(spark, sf0001))]
    assert answers[0] == answers[1] and answers[0]


def test_no_lines(spark, sf0001, tmp_path):
    spark.createDataFrame([], "feed string, seq long, arrival_ts timestamp, line string").write.parquet(f"{tmp_path}/fix_lines.parquet")
    spark.read.parquet(f"{sf0001}/snapshot_requests.parquet").write.parquet(f"{tmp_path}/snapshot_requests.parquet")
    assert curve_history_job(spark, str(tmp_path)).count() == 0
