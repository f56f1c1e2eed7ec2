"""Stored tables change as a whole, part by part."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteloom.sources.store import Store

SCHEMA = "part string, k int, seq long, v string"


def rows(store, table, parts=None):
    return sorted(map(tuple, store.read(table, parts).collect()))


def test_steps_replace_parts(spark, tmp_path):
    frame = lambda data: spark.createDataFrame(data, SCHEMA)
    first = Store(spark, str(tmp_path)).commit(0, {"t": frame([("a", 1, 1, "x"), ("b", 2, 1, "y")]), "u": frame([("a", 9, 1, "z")])})
    files = first.files_of("t")
    second = first.commit(1, {"t": frame([("b", 3, 2, "new"), ("c", 4, 2, "c")])})
    assert rows(second, "t") == [(1, 1, "x"), (3, 2, "new"), (4, 2, "c")] and rows(second, "u") == [(9, 1, "z")]
    assert second.files_of("t")["a"] == files["a"] and rows(second, "t", ["c", "none"]) == [(4, 2, "c")]
    third = second.commit(2, {"t": frame([])}, {"t": ["a", "c"]})
    assert rows(third, "t") == [(3, 2, "new")] and rows(third.commit(3, {"t": frame([])}, {"t": ["*"]}), "t") == []
    again = Store(spark, str(tmp_path), before=1).commit(1, {"t": frame([("a", 5, 5, "redo")])})
    assert rows(again, "t") == [(2, 1, "y"), (5, 5, "redo")]


def test_failed_step_leaves_everything(spark, tmp_path):
    frame = spark.createDataFrame([("a", 1, 1, "x")], SCHEMA)
    store = Store(spark, str(tmp_path)).commit(0, {"t": frame, "u": frame})
    broken = frame.withColumn("v", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        store.commit(1, {"t": frame.withColumn("v", F.lit("new")), "u": broken})
    after = Store(spark, str(tmp_path))
    assert after.step == 0 and not after.has(1) and rows(after, "t") == rows(after, "u") == [(1, 1, "x")]


def test_upsert_touches_only_its_groups_of_keys(spark, tmp_path):
    table = spark.range(200).select(F.col("id").cast("int").alias("k"), F.lit(1).cast("long").alias("seq"), F.lit("old").alias("v"))
    store = Store(spark, str(tmp_path))
    store = store.commit(0, {"t": store.upserted("t", table, ["k"])})
    files = store.files_of("t")
    change = spark.createDataFrame([(7, 2, "new"), (8, 0, "stale")], "k int, seq long, v string")
    store = store.commit(1, {"t": store.upserted("t", change, ["k"])})
    assert rows(store, "t") == sorted((k, 2, "new") if k == 7 else (k, 1, "old") for k in range(200))
    assert sum(store.files_of("t")[part] != path for part, path in files.items()) <= 2 < len(files)
