"""Stored bars that stay right when past lines turn up afterwards or are withdrawn.

A line's place is its ``seq``, so lines that come afterwards can make quotes
late that were accepted, and withdrawn ones can make late quotes acceptable
again. Which quotes these are follows from a small table: the highest and
lowest event time of each key and arrival minute. Only arrival hours where an
outcome can differ are read and written again, and only bars with a quote
there are built anew, from the pieces that each arrival minute adds to a bar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.operators.bars import PRICE, utc_minute
from quoteloom.operators.quotes import QUOTE_COLUMNS
from quoteloom.operators.scan import chunk_of
from quoteloom.operators.updates import late_rows
from quoteloom.plans import pipeline
from quoteloom.plans.storage import new_output_dir, stored
from quoteloom.sources.store import Store, hour_part
from quoteloom.sources.tables import read_fix_lines

KEYS = ["instrument", "tenor"]
PRICES = ["open", "high", "low", "close"]
BAR_KEYS = [*KEYS, "minute"]
# More tables that follow from the quotes: (store, quotes, their hours) -> (rows, replaced parts) as a commit takes them.
Dependents = Callable[[Store, DataFrame, list[str]], tuple[dict[str, DataFrame], dict[str, list[str]]]]
CHANGE_COLUMNS = [*BAR_KEYS, "change", *PRICES, *(f"old_{c}" for c in PRICES)]
PRICED_COLUMNS = [*QUOTE_COLUMNS, "mid", "chunk"]


def _values(df: DataFrame, column: Column | str = "part") -> list[str]:
    """The distinct parts in ``column``: hours, so their number follows the time span, not the rows."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def _highs(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("part", *KEYS, "chunk").agg(F.max("ts").alias("high"), F.min("ts").alias("low"))


def _pieces(quotes: DataFrame) -> DataFrame:
    """What the accepted quotes of each arrival minute add to each bar."""
    return quotes.where(~F.col("late")).groupBy("part", *KEYS, "chunk", utc_minute(F.col("ts")).alias("minute")).agg(
        F.min(F.struct("seq", "mid")).alias("first"), F.max("mid").alias("high"), F.min("mid").alias("low"), F.max(F.struct("seq", "mid")).alias("last")
    )


def _bars(pieces: DataFrame) -> DataFrame:
    bars = pieces.groupBy(*BAR_KEYS).agg(F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"))
    prices = (F.col("first.mid"), F.col("high"), F.col("low"), F.col("last.mid"))
    return bars.select(*BAR_KEYS, *(price.cast(PRICE).alias(name) for price, name in zip(prices, PRICES)))


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per bar whose prices differ."""
    both = new.join(old.select(*BAR_KEYS, *(F.col(c).alias(f"old_{c}") for c in PRICES)), BAR_KEYS, "full")
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in PRICES]
    change = F.when(F.col("old_open").isNull(), "added").when(F.col("open").isNull(), "removed").otherwise("changed")
    return both.where(~(same[0] & same[1] & same[2] & same[3])).withColumn("change", change).select(CHANGE_COLUMNS)


def _with_seeds(highs: DataFrame, name: str) -> DataFrame:
    """Adds the key's highest event time from all earlier arrival minutes."""
    earlier = Window.partitionBy(*KEYS).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return highs.withColumn(name, F.max("high").over(earlier))


def revise(store: Store, step: int, lines: DataFrame, withdrawn: Column | None = None, dependents: Dependents | None = None) -> Store:
    """Adds ``lines`` to the priced history in ``store`` and takes out stored quotes for which ``withdrawn`` holds.

    The first step builds the tables: ``bars``, ``quotes`` (valid ones, with
    ``late``), ``rejects`` and what later steps need. A later one reads its own
    lines and the stored tables. Lines whose seq is stored already change
    nothing, so a repeated step leaves all as it is. ``changes`` lists the bars
    that the step added, changed or removed. ``dependents`` gets the store and
    the quotes of the arrival hours in question, and returns more tables to
    change in the same step.
    """
    spark, first = store.spark, "quotes" not in store.tables
    classified = stored(spark, pipeline.classify_lines(lines).withColumn("part", hour_part("arrival_ts")))
    hours = _values(classified)
    if not first:
        if withdrawn is not None:
            hours = sorted({*hours, *_values(store.read("quotes").where(withdrawn), hour_part("arrival_ts"))})
        known = store.read("quotes", hours).select("seq").union(store.read("rejects", hours).select("seq"))
        classified = classified.join(known, "seq", "left_anti")
    valid = pipeline.valid_quotes(classified).withColumn("chunk", chunk_of(F.col("arrival_ts")))
    invalid = classified.where(F.col("reason").isNotNull()).select(*pipeline.REJECT_COLUMNS)
    part = hour_part("arrival_ts").alias("part")

    def quotes_of(parts: list[str]) -> DataFrame:
        """All quotes of some arrival hours, as they are after this step but for their outcome."""
        new = valid.select(*PRICED_COLUMNS)
        if first:
            return new.select("*", part)
        old = store.read("quotes", parts)
        kept = old if withdrawn is None else old.where(~F.coalesce(withdrawn, F.lit(False)))
        return kept.select(*PRICED_COLUMNS).unionByName(new).select("*", part)

    highs = _highs(quotes_of(hours))
    if first:
        seeds, touched = _with_seeds(stored(spark, highs), "seed"), hours
    else:
        before = store.read("highs").withColumn("part", _part_of_chunk())
        after = before.where(~F.col("part").isin(hours)).unionByName(highs) if hours else before
        seeds = stored(spark, _with_seeds(after, "seed").join(_with_seeds(before, "old_seed").select(*KEYS, "chunk", "old_seed"), [*KEYS, "chunk"], "left"))
        differs = ~F.col("seed").eqNullSafe(F.col("old_seed")) & (F.col("low") < F.greatest("seed", "old_seed"))
        touched = sorted({*hours, *_values(seeds.where(differs))})

    within = Window.partitionBy(*KEYS, "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    ruled = quotes_of(touched).join(seeds.select(*KEYS, "chunk", "seed"), [*KEYS, "chunk"])
    latest = F.greatest("seed", F.max("ts").over(within))
    quotes = stored(spark, ruled.select(*PRICED_COLUMNS, "part", (F.col("ts") < latest).alias("late"), (F.unix_millis(latest) - F.unix_millis("ts")).alias("lag_ms")))
    pieces, rejects = stored(spark, _pieces(quotes)), invalid.unionByName(late_rows(quotes))
    if first:
        bars = _bars(pieces)
        changes, bar_hours = bars.limit(0).select(*BAR_KEYS, F.lit("").alias("change"), *PRICES, *(F.col(c).alias(f"old_{c}") for c in PRICES)), []
    else:
        rejects = rejects.unionByName(store.read("rejects", touched).where("reason <> 'late'"))
        if withdrawn is not None:
            gone = store.read("quotes", hours).where(withdrawn).select("feed", "seq", "arrival_ts", F.lit("withdrawn").alias("reason"), F.lit(None).cast("string").alias("detail"))
            rejects = rejects.unionByName(gone)
        old_pieces = store.read("pieces", touched)
        minutes = stored(spark, old_pieces.select(BAR_KEYS).union(pieces.select(BAR_KEYS)).distinct())
        bar_hours = _values(minutes, hour_part("minute"))
        others = store.read("pieces", set(store.parts("pieces")) - set(touched))
        rebuilt = stored(spark, _bars(others.unionByName(pieces.drop("part")).join(minutes, BAR_KEYS, "left_semi")))
        changes = stored(spark, _changes(store.read("bars", bar_hours).join(minutes, BAR_KEYS, "left_semi"), rebuilt))
        bar_hours = _values(changes, hour_part("minute"))
        old_bars, rebuilt = store.read("bars", bar_hours), rebuilt.where(hour_part("minute").isin(bar_hours))
        bars = old_bars.join(minutes, BAR_KEYS, "left_anti").unionByName(rebuilt)
    tables, replaced = dependents(store, quotes, touched) if dependents else ({}, {})
    return store.commit(
        step,
        tables
        | {
            "quotes": quotes, "highs": seeds.where(F.col("part").isin(hours)).select("part", *KEYS, "chunk", "high", "low"), "pieces": pieces,
            "rejects": rejects.withColumn("part", part), "bars": bars.withColumn("part", hour_part("minute")), "changes": changes.withColumn("part", F.lit("last")),
        },
        replaced | {"quotes": touched, "highs": hours, "pieces": touched, "rejects": touched, "bars": bar_hours, "changes": ["*"]},
    )


def _part_of_chunk() -> Column:
    return hour_part(F.timestamp_seconds(F.col("chunk") * 60))


def late_log_backfill_job(
    spark: SparkSession, data_dir: str, folder: str | None = None, feed: str = "lp01",
    start: dt.datetime = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc), end: dt.datetime = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Bars that change when a feed's lines of some hours turn up after the bars were stored.

    The first run prices all other lines, the second gets only those held
    back. Both write to ``folder``, by default a new one.
    """
    folder = folder or new_output_dir(spark, "late_log_backfill")
    lines = read_fix_lines(spark, data_dir)
    held_back = (F.col("feed") == feed) & (F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(end))
    revise(Store(spark, folder, before=0), 0, lines.where(~held_back))
    return revise(Store(spark, folder, before=1), 1, lines.where(held_back)).read("changes")
