"""Conflated mode: one packet per feed and arrival interval.

All decodable lines of a feed within one interval merge into a single
packet (the last value of each tag wins), which is then typed, checked,
priced and put through the late rule by packet seq. Feeds that publish
partial updates rely on this to form complete quotes.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import bars as bar_ops
from quoteloom.operators.late import flag_late
from quoteloom.operators.packets import conflate_packets
from quoteloom.operators.quotes import QUOTE_COLUMNS, mid_prices, typed_packets
from quoteloom.plans import pipeline
from quoteloom.plans.pipeline import with_classified
from quoteloom.plans.storage import new_output_dir
from quoteloom.sources.tables import read_fix_lines, read_table


def conflated_outcomes(
    raw: DataFrame, interval: str = "1 second", bucket: Column | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(packets, classified packets, valid packets with mid and late flag)."""
    packets, classified, _ = pipeline.conflated_classified(raw, interval, bucket)
    valid = mid_prices(classified.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS))
    return packets, classified, flag_late(valid)


def conflated_rejects(raw: DataFrame, interval: str = "1 second", bucket: Column | None = None) -> DataFrame:
    """Undecodable lines plus invalid or late packets, with reasons."""
    _, classified, undecodable = pipeline.conflated_classified(raw, interval, bucket)
    valid = mid_prices(classified.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS))
    invalid = classified.where(F.col("reason").isNotNull()).select(*pipeline.REJECT_COLUMNS)
    return undecodable.unionByName(invalid).unionByName(pipeline.late_rejects(flag_late(valid)))


def packet_outcomes(packets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(classified packets, valid packets with mid and late flag) of stored packets."""
    classified = pipeline.classify_typed(typed_packets(packets))
    valid = mid_prices(classified.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS))
    return classified, flag_late(valid)


def _packet_job(spark: SparkSession, raw: DataFrame, out: str, bucket: Column | None = None) -> DataFrame:
    """Store packets once, then the late-rule outcome once; cut rejects and bars from those."""
    conflate_packets(raw, "1 second", bucket).write.mode("overwrite").parquet(f"{out}/packets")
    packets = spark.read.parquet(f"{out}/packets")
    classified, flagged = packet_outcomes(packets)
    flagged.write.mode("overwrite").parquet(f"{out}/packet_outcomes")
    flagged = spark.read.parquet(f"{out}/packet_outcomes")
    _, _, undecodable = pipeline.conflated_classified(raw, "1 second", bucket)
    rejects = (
        undecodable.unionByName(classified.where(F.col("reason").isNotNull()).select(*pipeline.REJECT_COLUMNS))
        .unionByName(pipeline.late_rejects(flagged))
    )
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    bar_ops.ohlc_bars(flagged.where(~F.col("late"))).write.mode("overwrite").parquet(f"{out}/bars")
    return spark.read.parquet(f"{out}/bars")


def conflated_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflate each feed per arrival second, then build one-minute bars.

    Writes the packets (with their seq), the dead-letter rows and the bars;
    the packets are stored once and both later outputs are read from them.
    """
    out = new_output_dir(spark, "conflated_minute_bars")
    return _packet_job(spark, read_fix_lines(spark, data_dir), out)


def conflated_reject_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter table in conflated mode; returns the stored rows."""
    out = new_output_dir(spark, "conflated_rejects")
    conflated_rejects(read_fix_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def configured_buckets(raw: DataFrame, feeds: DataFrame) -> DataFrame:
    """``raw`` plus ``__bucket``: the feed's configured conflation window, or the line itself.

    A feed with ``conflate_ms`` c merges lines over [k c, (k+1) c) ms since
    the epoch; other feeds (and unregistered ones) give one packet per line,
    which is a bucket of its own (the seq).
    """
    conf = feeds.select("feed", "conflate_ms")
    joined = raw.join(conf, on="feed", how="left")
    window = F.floor(F.unix_millis(F.col("arrival_ts")) / F.col("conflate_ms")).cast("bigint")
    return joined.withColumn(
        "__bucket", F.when(F.col("conflate_ms").isNotNull(), window).otherwise(F.col("seq"))
    ).drop("conflate_ms")


def configured_conflation_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars with each feed conflated by its configured interval; writes rejects."""
    out = new_output_dir(spark, "configured_conflation")
    raw = configured_buckets(read_fix_lines(spark, data_dir), read_table(spark, data_dir, "feeds"))
    return _packet_job(spark, raw, out, F.col("__bucket"))


# Reference SQL (DuckDB), stating what the conflated jobs return -------------

_PACKETS_SQL = (Path(__file__).with_name("conflated_packets.sql")).read_text(encoding="utf-8")
SECOND_BUCKET = "epoch_us(l.arrival_ts) // 1000000"
CONFIGURED_BUCKET = (
    "CASE WHEN f.conflate_ms IS NOT NULL THEN epoch_ms(l.arrival_ts) // f.conflate_ms ELSE l.seq END"
)
_BARS_OF_ACCEPTED = """
SELECT date_trunc('minute', ts) AS minute, instrument, tenor,
       CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
       CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close
FROM caccepted GROUP BY ALL
"""


def with_packets(bucket: str, select: str) -> str:
    """A full DuckDB query: the conflated packets' CTEs followed by ``select``."""
    return with_classified(_PACKETS_SQL.replace("{bucket}", bucket) + select)


CONFLATED_MINUTE_BARS_SQL = with_packets(SECOND_BUCKET, _BARS_OF_ACCEPTED)
CONFIGURED_CONFLATION_BARS_SQL = with_packets(CONFIGURED_BUCKET, _BARS_OF_ACCEPTED)
CONFLATION_LOSS_SQL = with_packets(
    SECOND_BUCKET,
    """
    , per AS (
      SELECT feed, 1 AS lines, 0 AS packets, 0 AS valid_lines, 0 AS valid_packets, 0 AS accepted_lines,
             0 AS accepted_packets FROM nonblank WHERE decodable
      UNION ALL SELECT feed, 0, 1, 0, 0, 0, 0 FROM cpackets
      UNION ALL SELECT feed, 0, 0, 1, 0, 0, 0 FROM valid
      UNION ALL SELECT feed, 0, 0, 0, 1, 0, 0 FROM cclassified WHERE reason IS NULL
      UNION ALL SELECT feed, 0, 0, 0, 0, 1, 0 FROM accepted
      UNION ALL SELECT feed, 0, 0, 0, 0, 0, 1 FROM caccepted
    )
    SELECT feed, sum(lines) AS lines, sum(packets) AS packets, sum(valid_lines) AS valid_lines,
           sum(valid_packets) AS valid_packets, sum(accepted_lines) AS accepted_lines,
           sum(accepted_packets) AS accepted_packets
    FROM per GROUP BY feed HAVING sum(lines) > 0
    """,
)
CONFLATED_REJECTS_SQL = with_packets(
    SECOND_BUCKET, (Path(__file__).with_name("conflated_rejects.sql")).read_text(encoding="utf-8")
)
