"""The chunked prefix scan equals a brute-force running max/min, whatever the chunking."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.operators.scan import Running, running_extrema

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(-50, 50), st.integers(0, 5)),
    min_size=1,
    max_size=40,
)


def brute(rows, inclusive):
    out = {}
    for i, (key, value, _) in enumerate(rows):
        earlier = [v for j, (k, v, _) in enumerate(rows) if k == key and (j < i or (inclusive and j == i))]
        out[i] = (max(earlier) if earlier else None, min(earlier) if earlier else None)
    return out


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, inclusive=st.booleans())
def test_running_extrema_matches_brute_force(spark, rows, inclusive):
    # seq is the position; chunks never decrease along seq within a key
    chunks, last = [], {}
    for i, (key, _, step) in enumerate(rows):
        last[key] = last.get(key, 0) + (step % 2)
        chunks.append(last[key])
    data = [(i, key, value, chunks[i]) for i, (key, value, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, value long, chunk long")
    out = running_extrema(
        df, ["key"], "chunk", ["seq"],
        [Running("hi", "max", F.col("value")), Running("lo", "min", F.col("value"))],
        inclusive=inclusive,
    )
    got = {r["seq"]: (r["hi"], r["lo"]) for r in out.collect()}
    assert got == brute(rows, inclusive)


def test_hot_key_split_by_chunks_keeps_late_rule(spark):
    from quoteloom.operators.late import flag_late

    # Made-up quotes: one key holds most rows; event times jitter backwards.
    rows = []
    for i in range(600):
        key = "EURUSD" if i % 3 else f"K{i % 7}"
        ts_ms = 1_700_000_000_000 + i * 500 - (7_000 if i % 11 == 0 else 0)
        rows.append((i, key, "SPOT", ts_ms, 1_700_000_000_000 + i * 500))
    df = spark.createDataFrame(rows, "seq long, instrument string, tenor string, t long, a long").select(
        "seq", "instrument", "tenor",
        F.timestamp_millis("t").alias("ts"), F.timestamp_millis("a").alias("arrival_ts"),
    )
    fine = {r["seq"]: r["late"] for r in flag_late(df, chunk="1 second").collect()}
    coarse = {r["seq"]: r["late"] for r in flag_late(df, chunk="1 hour").collect()}
    expected, high = {}, {}
    for seq, inst, tenor, t, _ in rows:
        key = (inst, tenor)
        expected[seq] = key in high and t < high[key]
        high[key] = max(high.get(key, t), t)
    assert fine == coarse == expected
