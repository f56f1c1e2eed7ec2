"""Prices that a feed takes back after they were stored and told to desks.

Beside the bars, the store keeps the tenor curve after each accepted quote and,
much smaller, each tenor's last price per instrument and arrival minute. From
these last prices follows where a curve differs once quotes are gone, so only
those hours of curves are built again. Desk requests are answered from the
curves before and after to find the prices that were told wrong.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.operators.bars import PRICE, utc_minute
from quoteloom.operators.quotes import TENOR_COLUMNS
from quoteloom.operators.snapshots import asof_latest
from quoteloom.plans.analytics import SNAPSHOT_REQUESTS_ASOF_SQL, matched_requests
from quoteloom.plans.revisions import revise
from quoteloom.plans.storage import new_output_dir, stored
from quoteloom.sources.store import Store, hour_part
from quoteloom.sources.tables import FIX_LINES_SCHEMA, read_fix_lines, read_table

TENORS = list(TENOR_COLUMNS.values())
CURVE_COLUMNS = ["seq", "arrival_ts", "ts", "minute", "instrument", *TENORS]


def _latest(tenor: str) -> Column:
    return F.max(F.when(F.col("tenor") == tenor, F.struct("seq", F.col("mid").cast(PRICE).alias("mid"))))


def _seeds(lasts: DataFrame, prefix: str) -> DataFrame:
    """The last price of each tenor from before each instrument's arrival minute."""
    earlier = Window.partitionBy("instrument").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return lasts.select("part", "instrument", "chunk", *(F.max(c).over(earlier).alias(prefix + c) for c in TENORS))


def _curves(quotes: DataFrame, seeds: DataFrame) -> DataFrame:
    """The curve after each accepted quote, continued from the prices before its arrival minute."""
    within = Window.partitionBy("instrument", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    runs = quotes.join(seeds.drop("part"), ["instrument", "chunk"]).withColumn("minute", utc_minute(F.col("ts")))
    prices = [F.coalesce(F.greatest(f"seed_{c}", _latest(t).over(within))["mid"], F.lit(0).cast(PRICE)).alias(c) for t, c in TENOR_COLUMNS.items()]
    return runs.select(*CURVE_COLUMNS[:5], *prices, hour_part("arrival_ts").alias("part"))


def revised_curves(store: Store, quotes: DataFrame, hours: list[str]) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """The ``curves`` that change when ``quotes`` are all quotes of some arrival hours; for :func:`revise`."""
    spark = store.spark
    accepted = quotes.where(~F.col("late"))
    new = stored(spark, accepted.groupBy("part", "instrument", "chunk").agg(*(_latest(t).alias(c) for t, c in TENOR_COLUMNS.items())))
    if "curves" not in store.tables:
        return {"curves": _curves(accepted, _seeds(new, "seed_")), "lasts": new}, {}
    kept_hours = set(store.parts("lasts")) - set(hours)
    part = hour_part(F.timestamp_seconds(F.col("chunk") * 60)).alias("part")
    before = store.read("lasts").select("*", part)
    seeds = stored(spark, _seeds(before.where(F.col("part").isin(sorted(kept_hours))).unionByName(new), "seed_"))
    both = seeds.join(_seeds(before, "old_").drop("part"), ["instrument", "chunk"], "left")
    differs = F.lit(False)
    for c in TENORS:
        differs = differs | ~F.col(f"seed_{c}.mid").eqNullSafe(F.col(f"old_{c}.mid"))
    moved = {r.part for r in both.where(differs).select("part").distinct().collect()}
    others = store.read("quotes", moved - set(hours)).where(~F.col("late"))
    columns = ["seq", "arrival_ts", "ts", "instrument", "tenor", "mid", "chunk"]
    rebuilt = stored(spark, _curves(accepted.select(columns).unionByName(others.select(columns)), seeds))
    old = store.read("curves", moved | set(hours)).withColumn("part", hour_part("arrival_ts"))
    # Hours whose curves come out as they were keep their files.
    unlike = rebuilt.select(old.columns).subtract(old).union(old.subtract(rebuilt.select(old.columns)))
    changed = sorted(r.part for r in unlike.select("part").distinct().collect())
    return {"curves": rebuilt.where(F.col("part").isin(changed)), "lasts": new}, {"curves": changed, "lasts": hours}


def told_wrong(requests: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Every price told to a desk from the curves ``before`` that differs in the curves ``after``.

    A desk is told the curves that arrived before its request; an instrument
    without one counts as priced 0.
    """
    names = before.select("instrument").union(after.select("instrument")).distinct()
    asked = stored(requests.sparkSession, matched_requests(requests, names).select(F.struct("request_id", "instrument").alias("__probe_id"), "*"))

    def answers(curves: DataFrame, name: str) -> DataFrame:
        found = asof_latest(curves, asked.select("instrument", "requested_ts", "__probe_id"), "instrument", "arrival_ts", "requested_ts", TENORS)
        return found.select("__probe_id", F.array(*(F.coalesce(F.col("__fact")[c], F.lit(0).cast(PRICE)) for c in TENORS)).alias(name))

    both = asked.join(answers(before, "told"), "__probe_id").join(answers(after, "correct"), "__probe_id")
    prices = F.arrays_zip(F.array(*map(F.lit, TENOR_COLUMNS)).alias("tenor"), "told", "correct")
    return both.select("request_id", "desk", "requested_ts", "instrument", F.inline(prices).alias("tenor", "told", "correct")).where("told <> correct")


def curves_since(store: Store, hour: str) -> DataFrame:
    """The stored curves that arrived from ``hour`` on, after one per instrument with its prices from before."""
    earlier = store.read("lasts", [part for part in store.parts("lasts") if part < hour]).groupBy("instrument").agg(F.max("chunk").alias("chunk"), *(F.max(c).alias(c) for c in TENORS))
    opening = earlier.select(
        "instrument", F.greatest(*(F.col(c)["seq"] for c in TENORS)).alias("seq"), F.timestamp_seconds(F.col("chunk") * 60).alias("arrival_ts"),
        *(F.coalesce(F.col(c)["mid"], F.lit(0).cast(PRICE)).alias(c) for c in TENORS),
    )
    later = store.read("curves", [part for part in store.parts("curves") if part >= hour])
    return later.select(opening.columns).unionByName(opening)


def withdraw(store: Store, step: int, quotes: Column, requests: DataFrame) -> Store:
    """Takes the stored quotes for which ``quotes`` holds out of bars and curves, and lists what desks were told wrong.

    The quotes stay among the ``rejects`` as ``withdrawn``. All tables change
    in one step or not at all. Where nothing is left to withdraw, no row changes.
    """

    def dependents(old: Store, kept: DataFrame, hours: list[str]) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
        tables, replaced = revised_curves(old, kept, hours)
        changed = replaced["curves"]
        first = min(changed, default="")
        before = stored(old.spark, curves_since(old, first))
        asked = requests.where(hour_part("requested_ts") >= first) if changed else requests.limit(0)
        same = before.where(~hour_part("arrival_ts").isin(changed))
        told = told_wrong(asked, before, same.unionByName(tables["curves"].select(same.columns)))
        return tables | {"told_wrong": told.withColumn("part", F.lit(f"{step:012d}"))}, replaced

    nothing = store.spark.createDataFrame([], FIX_LINES_SCHEMA)
    return revise(store, step, nothing, quotes, dependents)


def withdrawn_prices_job(
    spark: SparkSession, data_dir: str, folder: str | None = None, feed: str = "lp01",
    start: dt.datetime = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc), end: dt.datetime = dt.datetime(2026, 3, 2, 11, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Stores bars and curves, withdraws a feed's lines of some hours, and returns the prices that desks were told wrong.

    ``folder``, by default a new one, has the tables ``bars``, ``curves``, ``rejects`` and ``told_wrong``.
    """
    folder = folder or new_output_dir(spark, "withdrawn_prices")
    first = revise(Store(spark, folder, before=0), 0, read_fix_lines(spark, data_dir), dependents=revised_curves)
    withdrawn = (F.col("feed") == feed) & (F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(end))
    after = withdraw(first, 1, withdrawn, read_table(spark, data_dir, "snapshot_requests"))
    return after.read("told_wrong", [f"{1:012d}"])


WITHDRAWN_PRICES_SQL = f"""
    WITH kept_lines AS (
      SELECT * FROM fix_lines
      WHERE NOT (feed = 'lp01' AND arrival_ts >= '2026-03-02 10:00:00+00' AND arrival_ts < '2026-03-02 11:00:00+00')
    ),
    answers AS (
      SELECT true AS before, * FROM ({SNAPSHOT_REQUESTS_ASOF_SQL})
      UNION ALL SELECT false, * FROM ({SNAPSHOT_REQUESTS_ASOF_SQL.replace("FROM fix_lines", "FROM kept_lines")})
    ),
    prices AS (
      SELECT before, request_id, desk, requested_ts, instrument, unnest(['SPOT', '1M', '2M', '3M', '1Y']) AS tenor,
             unnest([spot, m1, m2, m3, y1]) AS price
      FROM answers
    )
    SELECT request_id, desk, requested_ts, instrument, tenor, coalesce(max(price) FILTER (before), 0) AS told,
           coalesce(max(price) FILTER (NOT before), 0) AS correct
    FROM prices GROUP BY ALL HAVING told <> correct
"""
