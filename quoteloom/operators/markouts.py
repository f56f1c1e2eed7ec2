"""How the rest of the market moved after each feed's quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.bars import BAR_KEYS
from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, running_extrema

HORIZONS = (1, 10, 60)


def with_latest_other(quotes: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``other``: the latest earlier quote (seq, feed, mid) of the same key from another feed.

    Where the quote just before came from another feed, it is that one, and it
    stays so for all quotes that the same feed sends in a row.
    """
    staged = quotes.withColumn("__chunk", chunk_of(F.col("arrival_ts"), chunk))
    before = running_extrema(staged, BAR_KEYS, "__chunk", ["seq"], [Running("__before", "max", F.struct("seq", "feed", "mid"))], inclusive=False)
    handover = F.when(F.col("__before.feed") != F.col("feed"), F.col("__before"))
    return running_extrema(before, BAR_KEYS, "__chunk", ["seq"], [Running("other", "max", handover)]).drop("__before", "__chunk")


def later_prices(quotes: DataFrame, horizons: Sequence[int] = HORIZONS, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Each quote and horizon in seconds with ``later``: the mid that other feeds quoted last by then.

    Quotes that no other feed followed in time have no row. Every quote asks
    for the latest quote at its horizon and for the latest one from another
    feed than that, so one running maximum answers all feeds.
    """
    known = F.struct("seq", "feed", "mid", "other")
    facts = with_latest_other(quotes, chunk).select(*BAR_KEYS, F.col("arrival_ts").alias("__at"), known.alias("__known"))
    asked = quotes.select(*BAR_KEYS, "seq", "feed", "mid", "arrival_ts", F.explode(F.array(*map(F.lit, horizons))).alias("horizon_s"))
    asked = asked.withColumn("__at", F.timestamp_micros(F.unix_micros("arrival_ts") + F.col("horizon_s") * F.lit(1_000_000).cast("long"))).drop("arrival_ts")
    moments = facts.unionByName(asked, allowMissingColumns=True).withColumn("__chunk", chunk_of(F.col("__at"), chunk))
    # Quotes come first (no horizon), so one that arrives just at the horizon counts.
    order = ["__at", F.asc_nulls_first("horizon_s")]
    scanned = running_extrema(moments, BAR_KEYS, "__chunk", order, [Running("__latest", "max", F.col("__known"))]).where("horizon_s is not null")
    latest = F.col("__latest")
    others = F.when(latest["feed"] != F.col("feed"), F.struct(latest["seq"].alias("seq"), latest["mid"].alias("mid"))).otherwise(
        F.struct(latest["other"]["seq"].alias("seq"), latest["other"]["mid"].alias("mid"))
    )
    found = scanned.select(*BAR_KEYS, "seq", "feed", "mid", "horizon_s", others.alias("__later"))
    return found.where(F.col("__later.seq") > F.col("seq")).select(*BAR_KEYS, "seq", "feed", "mid", "horizon_s", F.col("__later.mid").alias("later"))


def quote_markouts(quotes: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per feed, instrument, tenor and horizon: how often and how far other feeds stood away from its quotes later.

    A feed whose quotes the market leaves soon shows large moves. Quotes with a
    mid of 0 have no relative move and take no part.
    """
    priced = later_prices(quotes.where(F.col("mid") != 0), horizons)
    move = F.abs(F.col("later").cast("double") / F.col("mid").cast("double") - 1) * 10000
    return priced.groupBy("feed", *BAR_KEYS, "horizon_s").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(F.col("later") > F.col("mid")).alias("higher"),
        F.count_if(F.col("later") < F.col("mid")).alias("lower"), F.avg(move).alias("avg_move_bp"),
    )
