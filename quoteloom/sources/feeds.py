"""Per-feed inputs and their union.

A feed is one source of raw lines. Stored feeds are tables or files; live
feeds are streams. Each reader stamps rows with the feed name so that a
union of feeds keeps where every line came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.sources.tables import FIX_LINES_SCHEMA, table_path


def read_feed(
    spark: SparkSession,
    fmt: str,
    path: str,
    feed: str,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Raw lines (feed, seq, arrival_ts, line) of one feed.

    ``parquet`` reads a stored line table and keeps the feed's rows (the
    filter reaches the Parquet reader). Any other format (``text``,
    ``socket``, ...) is passed through to Spark; its rows must carry ``seq``
    and ``arrival_ts`` or the caller adds them.
    """
    reader = spark.readStream if streaming else spark.read
    if fmt == "parquet":
        df = reader.schema(FIX_LINES_SCHEMA).options(**options).parquet(path)
        return df.where(F.col("feed") == F.lit(feed))
    df = reader.format(fmt).options(**options).load(path) if path else reader.format(fmt).options(**options).load()
    if "value" in df.columns and "line" not in df.columns:
        df = df.withColumnRenamed("value", "line")
    return df.withColumn("feed", F.lit(feed))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of feeds by column name; duplicates and the feed column are kept."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def feed_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the feeds present in the stored line table (a small list of names)."""
    path = table_path(data_dir, "fix_lines")
    names = spark.read.schema(FIX_LINES_SCHEMA).parquet(path).select("feed").distinct()
    return sorted(r["feed"] for r in names.collect())


def read_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed of the stored line table read as its own input, then united."""
    path = table_path(data_dir, "fix_lines")
    feeds = [read_feed(spark, "parquet", path, name) for name in feed_names(spark, data_dir)]
    return merge_feeds(*feeds).select("feed", "seq", "arrival_ts", "line")
