"""Price updates of new quotes, continuing from the stored latest bars.

The latest running bar of each (instrument, tenor) is all that the rules need
from the past: its event time is the one that the late rule compares with, its
open, high and low continue the bar still open, and the closes of an
instrument's tenors are its curve. Runs over new quotes therefore read only
these quotes and that small table. All running values are chunked scans, so an
instrument with most of the quotes is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.bars import PRICE, utc_minute
from quoteloom.operators.quotes import TENOR_COLUMNS
from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, running_extrema
from quoteloom.plans.storage import stored

BAR_PRICES = ["open", "high", "low", "close"]
CURVE_PRICES = list(TENOR_COLUMNS.values())
UPDATE_COLUMNS = ["seq", "arrival_ts", "ts", "minute", "instrument", "tenor", "late", *BAR_PRICES, *CURVE_PRICES, "feed", "lag_ms"]
STATE_COLUMNS = ["seq", "arrival_ts", "ts", "minute", "instrument", "tenor", *BAR_PRICES]


def price_updates(valid: DataFrame, state: DataFrame | None = None, by: Sequence[str] = (), chunk: Column | None = None) -> DataFrame:
    """One row per valid quote (with ``mid``): late, or with its running bar and curve.

    ``state`` holds the latest running bar per key from before these quotes
    (``STATE_COLUMNS``). Columns in ``by``, such as the feed, are priced apart.
    ``chunk`` never decreases along ``seq``; by default it is the arrival
    minute. Late quotes have ``lag_ms``, how far they are behind, and no prices.
    """
    spark, by = valid.sparkSession, list(by)
    keys = [*by, "instrument", "tenor"]
    staged = valid.withColumn("__chunk", chunk_of(F.col("arrival_ts"), DEFAULT_CHUNK) if chunk is None else chunk)
    if state is None:
        state = spark.createDataFrame([], staged.select(*keys, F.col("ts"), F.col("ts").alias("minute"), *(F.col("mid").cast(PRICE).alias(c) for c in BAR_PRICES)).schema)
    seeds = state.select(*keys, *(F.col(c).alias(f"__{c}") for c in ("ts", "minute", "open", "high", "low")))

    scanned = running_extrema(staged, keys, "__chunk", ["seq"], [Running("__run", "max", F.col("ts"))]).join(seeds, keys, "left")
    latest = F.greatest("__run", "__ts")
    flagged = scanned.withColumn("late", F.col("ts") < latest).withColumn("lag_ms", F.when(F.col("late"), F.unix_millis(latest) - F.unix_millis("ts")))
    flagged = stored(spark, flagged.withColumn("minute", utc_minute(F.col("ts"))).drop("__run", "__ts"))

    accepted = flagged.where(~F.col("late"))
    bars = running_extrema(
        accepted, [*keys, "minute"], "__chunk", ["seq"],
        [Running("__first", "min", F.struct("seq", "mid")), Running("__top", "max", F.col("mid")), Running("__bottom", "min", F.col("mid"))],
    )
    open_bar = F.col("minute") == F.col("__minute")
    bars = bars.select(
        *flagged.columns,
        F.when(open_bar, F.col("__open")).otherwise(F.col("__first.mid").cast(PRICE)).alias("open"),
        F.greatest(F.when(open_bar, F.col("__high")), F.col("__top").cast(PRICE)).alias("high"),
        F.least(F.when(open_bar, F.col("__low")), F.col("__bottom").cast(PRICE)).alias("low"),
        F.col("mid").cast(PRICE).alias("close"),
    ).drop("__minute", "__open", "__high", "__low")

    closes = state.groupBy(*by, "instrument").agg(*(F.max(F.when(F.col("tenor") == t, F.col("close"))).alias(f"__{c}") for t, c in TENOR_COLUMNS.items()))
    runs = [Running(f"__new_{c}", "max", F.when(F.col("tenor") == t, F.struct("seq", "mid"))) for t, c in TENOR_COLUMNS.items()]
    curves = running_extrema(bars, [*by, "instrument"], "__chunk", ["seq"], runs, plain=accepted).join(closes, [*by, "instrument"], "left")
    none = F.lit(0).cast(PRICE)
    priced = curves.select(*bars.columns, *(F.coalesce(F.col(f"__new_{c}.mid").cast(PRICE), f"__{c}", none).alias(c) for c in CURVE_PRICES))
    return priced.unionByName(flagged.where("late"), allowMissingColumns=True).select(*UPDATE_COLUMNS)


def latest_bars_of(updates: DataFrame, *by: str) -> DataFrame:
    """The accepted updates as rows of the state table."""
    return updates.where(~F.col("late")).select(*by, *(c for c in STATE_COLUMNS if c in updates.columns))


def late_rows(updates: DataFrame) -> DataFrame:
    """Dead-letter rows of the late quotes among the updates."""
    detail = F.concat(F.lit("behind by "), F.col("lag_ms").cast("string"), F.lit(" ms"))
    return updates.where("late").select("feed", "seq", *(["arrival_ts"] if "arrival_ts" in updates.columns else []), F.lit("late").alias("reason"), detail.alias("detail"))
