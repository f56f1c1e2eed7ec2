"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.plans.storage import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, root.

    ``links`` has columns a and b (long, never null). Large-star and small-star
    steps in turn hang every node on ever smaller neighbours until all hang on
    their component's smallest; the number of rounds grows with the logarithm
    of a chain's length. A node with many neighbours is met only in sums that
    combine before the shuffle and in joins that Spark can split.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root"))
        near = both.join(least, "a")
        if large:  # larger neighbours move to the node's smallest
            return near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        return near.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least).distinct()

    def kept(edges: DataFrame) -> DataFrame:
        # Nodes linked to themselves go only after writing: a filter on columns that derive
        # from each other sends Spark's optimizer in circles.
        return written(spark, edges, "links").where("a > b")

    # An edge leads from the larger node to the smaller.
    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Stable once every node has one neighbour and no neighbour has one itself.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        edges = kept(star(star(edges, True), False))
