"""Declared schemas and readers for the stored quote tables.

Tables are read with their declared schema (no inference), so a scan only
decodes the columns a plan needs and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIX_LINES_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

QUOTE_TICKS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("tenor", T.StringType()),
        T.StructField("bid", T.DecimalType(18, 8)),
        T.StructField("ask", T.DecimalType(18, 8)),
    ]
)

SNAPSHOT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("desk", T.StringType()),
        T.StructField("requested_ts", T.TimestampType()),
        T.StructField("instrument", T.StringType()),
    ]
)

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("instrument", T.StringType()),
        T.StructField("base_ccy", T.StringType()),
        T.StructField("quote_ccy", T.StringType()),
        T.StructField("price_decimals", T.IntegerType()),
        T.StructField("tenors", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("listed_ts", T.TimestampType()),
    ]
)

FEEDS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("conflate_ms", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "fix_lines": FIX_LINES_SCHEMA,
    "quote_ticks": QUOTE_TICKS_SCHEMA,
    "snapshot_requests": SNAPSHOT_REQUESTS_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "feeds": FEEDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_fix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw captured feed lines: feed, seq, arrival_ts, line (replayed copies included)."""
    return read_table(spark, data_dir, "fix_lines")


def read_quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ECN quotes (replayed copies included)."""
    return read_table(spark, data_dir, "quote_ticks")


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are identical replayed copies.

    Planned as an aggregate on seq with a map-side partial step, so even a
    seq replayed many times is collapsed before the shuffle. The other
    columns come out as aggregate results, which also keeps later filters on
    derived columns (such as a reject reason) from being pushed below the
    de-duplication and re-evaluating the whole decode inside the filter.
    Apply it to a narrow projection (typed columns) rather than to raw text
    where possible.
    """
    return df.dropDuplicates(["seq"])
