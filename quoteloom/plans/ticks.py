"""Queries over the typed ECN quotes and over both quote sources together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import bars as bar_ops
from quoteloom.operators.late import flag_late
from quoteloom.operators.quotes import QUOTE_COLUMNS, classify_ticks, mid_prices
from quoteloom.plans.pipeline import with_classified
from quoteloom.plans.storage import new_output_dir
from quoteloom.sources.tables import distinct_by_seq, read_quote_ticks

TICK_COLUMNS = QUOTE_COLUMNS + ["mid", "reason"]


def tick_outcomes(ticks: DataFrame) -> DataFrame:
    """One row per distinct tick: input columns, ``mid`` (accepted only) and ``reason``."""
    classified = classify_ticks(distinct_by_seq(ticks))
    valid = flag_late(mid_prices(classified.where(F.col("reason").isNull())))
    accepted = valid.select(
        *QUOTE_COLUMNS,
        F.when(~F.col("late"), F.col("mid")).alias("mid"),
        F.when(F.col("late"), F.lit("late")).alias("reason"),
    )
    invalid = classified.where(F.col("reason").isNotNull()).select(
        *QUOTE_COLUMNS, F.lit(None).cast("decimal(21,9)").alias("mid"), "reason"
    )
    return accepted.unionByName(invalid)


def valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ticks passing the checks (late ones included), with mid."""
    classified = classify_ticks(distinct_by_seq(read_quote_ticks(spark, data_dir)))
    return mid_prices(classified.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS))


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tick with its mid (if accepted) or reject reason; rejects are stored."""
    out = new_output_dir(spark, "tick_validation")
    outcomes = tick_outcomes(read_quote_ticks(spark, data_dir))
    outcomes.write.mode("overwrite").parquet(f"{out}/ticks")
    stored = spark.read.parquet(f"{out}/ticks")
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/rejects")
    return stored


def tick_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of the accepted ECN quotes; writes the bars table."""
    out = new_output_dir(spark, "tick_bars")
    outcomes = tick_outcomes(read_quote_ticks(spark, data_dir))
    accepted = outcomes.where(F.col("reason").isNull())
    bar_ops.ohlc_bars(accepted).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes of both sources with a ``source`` column, before the late rule."""
    from quoteloom.plans.lines import mid_prices as line_mid_prices

    lines = line_mid_prices(spark, data_dir).withColumn("source", F.lit("lines"))
    ticks = valid_ticks(spark, data_dir).withColumn("source", F.lit("ticks"))
    return lines.unionByName(ticks)


def merge_quote_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes of both sources with the late rule applied across both."""
    flagged = flag_late(merged_quotes(spark, data_dir))
    return flagged.where(~F.col("late")).select(*QUOTE_COLUMNS, "mid", "source")


def merged_source_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars over both sources, with quote counts."""
    merged = merge_quote_sources(spark, data_dir)
    bars = (
        merged.withColumn("minute", bar_ops.utc_minute(F.col("ts")))
        .groupBy("instrument", "tenor", "minute")
        .agg(
            *bar_ops.ohlc_aggs(),
            F.count(F.lit(1)).alias("quote_count"),
            F.count(F.when(F.col("source") == "lines", 1)).alias("line_quotes"),
        )
    )
    return bars.select(
        "minute", "instrument", "tenor", "open", "high", "low", "close", "quote_count", "line_quotes"
    )


# Reference SQL (DuckDB), stating what the queries above return -------------

TICK_VALIDATION_SQL = with_classified(
    """
    SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask,
           CASE WHEN NOT late THEN mid END AS mid, CASE WHEN late THEN 'late' END AS reason
    FROM tick_flagged
    UNION ALL
    SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask, NULL, reason
    FROM tick_classified WHERE reason IS NOT NULL
    """
)
TICK_MINUTE_BARS_SQL = with_classified(
    """
    SELECT date_trunc('minute', ts) AS minute, instrument, tenor,
           CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
           CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close
    FROM tick_accepted GROUP BY ALL
    """
)
_MERGED = """
    , merged AS (
      SELECT *, 'lines' AS source FROM valid UNION ALL SELECT *, 'ticks' FROM tick_valid
    ), merged_accepted AS (
      SELECT * FROM (SELECT *, ts < max(ts) OVER (PARTITION BY instrument, tenor ORDER BY seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late
                     FROM merged)
      WHERE NOT late
    )"""
MERGE_QUOTE_SOURCES_SQL = with_classified(
    _MERGED + "\nSELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask, mid, source FROM merged_accepted"
)
MERGED_SOURCE_BARS_SQL = with_classified(
    _MERGED
    + """
    SELECT date_trunc('minute', ts) AS minute, instrument, tenor,
           CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
           CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close,
           count(*) AS quote_count, count(*) FILTER (WHERE source = 'lines') AS line_quotes
    FROM merged_accepted GROUP BY ALL
    """
)
