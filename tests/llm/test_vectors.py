"""Vectors and queries that reach a search in many small batches, and none at all."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quoteloom.llm.vectors import nearest_of_every_hundredth, top_products

SCHEMA = "vec_id long, embedding array<double>, score string, shard int"


def test_small_batches(spark):
    """A shard's vectors and queries spread over batches of seven rows; vectors differ in length, one column clashes."""
    draw = random.Random(5)
    rows = [(i, [float(draw.randint(-9, 9)) for _ in range(draw.choice([3, 5]))], "x", 1) for i in range(150)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = sorted(map(tuple, top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, k=4, shard=40).collect()))
    finally:
        spark.conf.set(size, before)
    want = []
    for q, a, *_ in rows[::3]:
        scores = sorted((-sum(x * y for x, y in zip(a, b)) * 1024**2, i) for i, b, *_ in rows if i != q)[:4]
        want += [(q, rank, i, -int(score)) for rank, (score, i) in enumerate(scores, 1)]
    assert got == want


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = nearest_of_every_hundredth(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.isEmpty()
