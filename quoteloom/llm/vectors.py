"""Exact nearest vectors by inner product, with a ball tree per shard.

Vectors are dealt to shards of bounded size. Each shard's tree is built once
and the queries stream past it. A first pass searches one shard for every
query; its k-th score is a floor that the search of all other shards shares, so
that they skip whole branches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.plans.storage import written

SCALE = 1024
SHARD = 20_000  # vectors in a shard, about
LEAF = 256
NONE = np.iinfo(np.int64).min
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Halves vectors until LEAF are left; each node has a centre and a radius."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.centre = rows.mean(axis=0)
        away = np.sqrt(((rows - self.centre) ** 2).sum(axis=1))
        self.radius, self.ids, self.rows, self.parts = float(away.max()), ids, rows, []
        if len(rows) > LEAF and self.radius > 0:
            side = rows @ (rows[away.argmax()] - self.centre)
            order = np.argpartition(side, len(rows) // 2)
            self.parts = [BallTree(ids[half], rows[half]) for half in (order[: len(rows) // 2], order[len(rows) // 2 :])]

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No vector of this node has a larger product; the last term covers rounding."""
        reach = norms * self.radius
        return queries @ self.centre + reach + 1e-9 * (norms * np.linalg.norm(self.centre) + reach) + 1e-6


class Search:
    """The best ``k`` of a block of queries so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.query_ids, self.queries, self.floors = query_ids, queries.astype(np.float64), floors.copy()
        self.norms = np.linalg.norm(self.queries, axis=1)
        self.scores, self.ids = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, node: BallTree, active: np.ndarray) -> None:
        if node.parts:
            bounds = [part.bound(self.queries[active], self.norms[active]) for part in node.parts]
            for i in np.argsort([-b.sum() for b in bounds]):
                open_ = bounds[i] >= self.floors[active]  # equal scores may still win by their id
                if open_.any():
                    self.visit(node.parts[i], active[open_])
            return
        exact = self.norms.max(initial=0) * np.linalg.norm(node.rows, axis=1).max() < 2**52
        q = self.queries[active]
        scores = (q @ node.rows.T if exact else q.astype(np.int64) @ node.rows.T.astype(np.int64)).astype(np.int64)
        own = self.query_ids[active][:, None] == node.ids
        scores[own] = NONE
        ids = np.where(own, np.iinfo(np.int64).max, node.ids)
        scores, ids = np.hstack([self.scores[active], scores]), np.hstack([self.ids[active], ids])
        best = np.lexsort((ids, -scores.astype(np.float64) if exact else ~scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[active], self.ids[active] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.floors[active] = np.maximum(self.floors[active], self.scores[active, -1])


def _padded(rows: pd.Series, width: int) -> np.ndarray:
    """One row per vector; components beyond ``width`` are dropped and missing ones 0."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row[:width]
    return out


def _searched(vectors: DataFrame, queries: DataFrame, shards: int, k: int) -> DataFrame:
    """The best ``k`` of each query within each shard that a row of ``queries`` names."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, tree = None, [], None
        for batch in batches:
            for (number, asks), part in batch.groupby(["shard", "asks"]):
                if number != shard:
                    shard, held, tree = number, [], None
                if not asks:
                    held.append(part)
                    continue
                if held:
                    rows = pd.concat(held)
                    tree, held = BallTree(rows["id"].to_numpy(), _padded(rows["v"], max(map(len, rows["v"])))), []
                if tree is not None:
                    # Components that no vector of the shard has can't change a product.
                    search = Search(part["id"].to_numpy(), _padded(part["v"], len(tree.centre)), part["floor"].to_numpy(), k)
                    search.visit(tree, np.arange(len(part)))
                    found = pd.DataFrame({"query_id": np.repeat(search.query_ids, k), "vec_id": search.ids.ravel(), "score": search.scores.ravel()})
                    yield found[found["score"] != NONE]

    held = vectors.select("shard", F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "v", F.lit(NONE).alias("floor"))
    asked = queries.select("shard", F.lit(True).alias("asks"), F.col("query_id").alias("id"), "v", "floor")
    # Sorted, each shard's vectors come before the queries for it.
    return held.union(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks").mapInPandas(run, FOUND)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, shard: int = SHARD) -> DataFrame:
    """Returns query_id, rank, vec_id and score: each query's ``k`` largest integer inner products.

    Components count as floor(1024 x). Equal scores rank by the smaller vec_id,
    and a query's own vec_id is no candidate. Vectors that are null, hold a
    null or non-finite component, or have no vec_id take no part; shorter ones
    count as filled with zeros. Repeated rows are candidates each, and of rows
    that share a query's vec_id the smallest vector asks. An empty table gives no
    row; other columns are left out, whatever their names.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = written(spark, vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), whole.alias("v")), "vectors")
    queries = rows.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v"))
    shards = max(1, -(-rows.count() // shard))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "v"), F.lit(shards)).cast("int"))
    queries = queries.withColumn("home", F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int"))
    first = _searched(rows, queries.select("*", F.col("home").alias("shard"), F.lit(NONE).alias("floor")), shards, k)
    first = written(spark, first, "vectors_first")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(NONE)))
    elsewhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != F.col("home"))
    rest = _searched(rows, elsewhere, shards, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for each vector whose id is divisible by 100."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
