"""Quote analytics: activity, spreads, latency, lateness, gaps and sessions.

All are hash aggregates (with map-side partial steps) or chunked scans, so
a hot instrument or feed never lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.prices import spread
from quoteloom.operators.bars import PRICE, utc_minute
from quoteloom.operators.late import late_lag_ms
from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, interval_micros, running_extrema


def latency_ms(arrival_ts: Column, ts: Column) -> Column:
    """arrival - event time in milliseconds, as a double (fractional below 1 ms)."""
    return (F.unix_micros(arrival_ts) - F.unix_micros(ts)) / F.lit(1000.0)


def quote_sessions(accepted: DataFrame, gap: str = "30 seconds", chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Runs of quotes per (instrument, tenor) separated by event-time gaps of ``gap`` or more.

    Event times of accepted quotes never fall in arrival order, so the time
    before a quote is the running maximum before it, and its session starts at
    the latest quote so far that follows such a gap. Both are chunked scans.
    """
    keys = ["instrument", "tenor"]
    staged = accepted.select(*keys, "seq", "ts", "mid", chunk_of(F.col("arrival_ts"), chunk).alias("__chunk"))
    timed = running_extrema(staged, keys, "__chunk", ["seq"], [Running("__prev", "max", F.col("ts"))], inclusive=False)
    silence = F.unix_micros("ts") - F.unix_micros("__prev")
    opens = F.when(F.col("__prev").isNull() | (silence >= interval_micros(gap)), F.col("ts"))
    placed = running_extrema(timed, keys, "__chunk", ["seq"], [Running("session_start", "max", opens)])
    return (
        placed.groupBy(*keys, "session_start")
        .agg(
            F.timestamp_micros(F.unix_micros(F.max("ts")) + interval_micros(gap)).alias("session_end"),
            F.count(F.lit(1)).alias("quotes"),
            F.min_by("mid", "seq").cast(PRICE).alias("first_mid"),
            F.max_by("mid", "seq").cast(PRICE).alias("last_mid"),
        )
        .select(*keys, "session_start", "session_end", "quotes", "first_mid", "last_mid")
    )


def quote_counts_per_minute(accepted: DataFrame) -> DataFrame:
    """Accepted quotes and distinct feeds per (instrument, tenor, minute)."""
    return (
        accepted.withColumn("minute", utc_minute(F.col("ts")))
        .groupBy("instrument", "tenor", "minute")
        .agg(F.count(F.lit(1)).alias("quotes"), F.count_distinct("feed").alias("feeds"))
    )


def spread_stats(accepted: DataFrame) -> DataFrame:
    """Exact min/max spread, mean spread, crossed and locked counts per (instrument, tenor)."""
    s = spread(F.col("bid"), F.col("ask"))
    return accepted.groupBy("instrument", "tenor").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min(s).alias("min_spread"),
        F.max(s).alias("max_spread"),
        F.avg(s.cast("double")).alias("avg_spread"),
        F.count(F.when(F.col("ask") < F.col("bid"), 1)).alias("crossed"),
        F.count(F.when(F.col("ask") == F.col("bid"), 1)).alias("locked"),
    )


def coverage_per_feed(valid: DataFrame) -> DataFrame:
    """Distinct instruments, distinct (instrument, tenor) keys and quotes per feed."""
    return valid.groupBy("feed").agg(
        F.count_distinct("instrument").alias("instruments"),
        F.count_distinct("instrument", "tenor").alias("keys"),
        F.count(F.lit(1)).alias("quotes"),
    )


def reject_rollup(rejects: DataFrame) -> DataFrame:
    """Reject counts by (feed, reason), by reason, and overall (always one overall row)."""
    by_both = rejects.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("count"))
    by_reason = by_both.groupBy("reason").agg(F.sum("count").cast("bigint").alias("count"))
    overall = rejects.agg(F.count(F.lit(1)).alias("count"))
    return (
        by_both.select(F.lit("feed_reason").alias("level"), "feed", "reason", "count")
        .unionByName(
            by_reason.select(
                F.lit("reason").alias("level"), F.lit(None).cast("string").alias("feed"), "reason", "count"
            )
        )
        .unionByName(
            overall.select(
                F.lit("all").alias("level"),
                F.lit(None).cast("string").alias("feed"),
                F.lit(None).cast("string").alias("reason"),
                "count",
            )
        )
    )


def top_instruments(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` instruments with most accepted quotes, with their share of all quotes.

    Per-instrument counts are a partial aggregate; the top ``k`` is a
    take-ordered (per-partition top-k, then merge), never a global sort.
    """
    counts = accepted.groupBy("instrument").agg(F.count(F.lit(1)).alias("quotes"))
    total = accepted.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("quotes"), F.asc("instrument")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("quotes"), F.asc("instrument")))
    return top.select(
        rank.cast("int").alias("rank"),
        "instrument",
        "quotes",
        (F.col("quotes") / total).cast("double").alias("share"),
    )


def missing_minutes(bars: DataFrame) -> DataFrame:
    """Minutes without a bar strictly between a key's first and last bar."""
    w = Window.partitionBy("instrument", "tenor").orderBy("minute")
    nxt = F.lead("minute").over(w)
    one = F.expr("INTERVAL 1 MINUTE")
    gaps = bars.select("instrument", "tenor", "minute", nxt.alias("__next")).where(
        F.col("__next") > F.col("minute") + one
    )
    return gaps.select(
        "instrument",
        "tenor",
        F.explode(F.sequence(F.col("minute") + one, F.col("__next") - one, one)).alias("minute"),
    )


def bar_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close change and return against the key's previous bar."""
    w = Window.partitionBy("instrument", "tenor").orderBy("minute")
    prev = bars.select(
        "instrument",
        "tenor",
        "minute",
        "close",
        F.lag("minute").over(w).alias("prev_minute"),
        F.lag("close").over(w).alias("__prev_close"),
    ).where(F.col("prev_minute").isNotNull())
    change = (F.col("close") - F.col("__prev_close")).cast("decimal(22,9)")
    ret = F.when(
        F.col("__prev_close") != 0,
        F.col("close").cast("double") / F.col("__prev_close").cast("double") - 1.0,
    )
    return prev.select("instrument", "tenor", "minute", "prev_minute", change.alias("change"), ret.alias("ret"))


def quote_latency(valid: DataFrame) -> DataFrame:
    """Latency (arrival - event time, ms) statistics per feed."""
    lat = latency_ms(F.col("arrival_ts"), F.col("ts"))
    return valid.groupBy("feed").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min(lat).alias("min_ms"),
        F.max(lat).alias("max_ms"),
        F.avg(lat).alias("avg_ms"),
        F.count(F.when(lat < 0, 1)).alias("ahead"),
    )


def late_quote_profile(flagged: DataFrame) -> DataFrame:
    """Valid and late counts, largest lag and feeds of late quotes per (instrument, tenor)."""
    late = F.col("late")
    return flagged.groupBy("instrument", "tenor").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count(F.when(late, 1)).alias("late"),
        F.max(F.when(late, late_lag_ms())).alias("max_lag_ms"),
        F.count_distinct(F.when(late, F.col("feed"))).alias("late_feeds"),
    )


def best_quote_per_second(accepted: DataFrame) -> DataFrame:
    """Best bid and ask across feeds per (instrument, tenor, arrival second).

    Each feed counts with its latest (highest-seq) quote in the second; ties
    of price go to the smallest feed name.
    """
    per_feed = (
        accepted.withColumn("second", F.date_trunc("second", F.col("arrival_ts")))
        .groupBy("instrument", "tenor", "second", "feed")
        .agg(F.max(F.struct("seq", "bid", "ask")).alias("q"))
    )
    best = per_feed.groupBy("instrument", "tenor", "second").agg(
        F.min(F.struct((-F.col("q.bid")).alias("nb"), F.col("feed").alias("f"))).alias("b"),
        F.min(F.struct(F.col("q.ask").alias("a"), F.col("feed").alias("f"))).alias("a"),
        F.count(F.lit(1)).alias("feeds"),
    )
    best_bid = (-F.col("b.nb")).cast("decimal(18,8)")
    return best.select(
        "instrument",
        "tenor",
        "second",
        best_bid.alias("best_bid"),
        F.col("b.f").alias("bid_feed"),
        F.col("a.a").alias("best_ask"),
        F.col("a.f").alias("ask_feed"),
        "feeds",
        (best_bid > F.col("a.a")).alias("crossed"),
    )


def feed_gaps(lines: DataFrame, gap_seconds: int = 30, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Arrival gaps of ``gap_seconds`` or more between consecutive lines of a feed.

    The previous line of each line is a chunked exclusive scan, so a busy
    feed is spread over many tasks.
    """
    staged = lines.select("feed", "seq", "arrival_ts").withColumn(
        "__chunk", chunk_of(F.col("arrival_ts"), chunk)
    )
    scanned = running_extrema(
        staged,
        ["feed"],
        "__chunk",
        ["seq"],
        [Running("__prev", "max", F.struct("seq", "arrival_ts"))],
        inclusive=False,
    )
    gap_us = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("__prev.arrival_ts"))
    return scanned.where(gap_us >= gap_seconds * 1_000_000).select(
        "feed",
        F.col("__prev.arrival_ts").alias("gap_start"),
        F.col("arrival_ts").alias("gap_end"),
        F.floor(gap_us / 1000).cast("bigint").alias("gap_ms"),
    )


def duplicate_seqs(rows: DataFrame, source: str) -> DataFrame:
    """Each seq occurring more than once, with its feed, arrival time and copy count."""
    return (
        rows.groupBy("seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("feed").alias("feed"),
            F.max("arrival_ts").alias("arrival_ts"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(source).alias("source"), "seq", "feed", "arrival_ts", "copies")
    )


def tag_frequency(pairs_per_line: DataFrame) -> DataFrame:
    """Lines carrying each tag, total occurrences and lines repeating it.

    Per-line tag counts come from the line's own pair list (no shuffle);
    only the per-tag totals are aggregated.
    """
    per_line = pairs_per_line.where(F.col("pairs").isNotNull()).select(
        F.explode(
            F.transform(
                F.array_distinct(F.col("pairs.tag")),
                lambda t: F.struct(
                    t.alias("tag"),
                    F.size(F.filter(F.col("pairs"), lambda p: p["tag"] == t)).alias("n"),
                ),
            )
        ).alias("t")
    )
    return per_line.groupBy(F.col("t.tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("t.n").cast("bigint").alias("occurrences"),
        F.count(F.when(F.col("t.n") > 1, 1)).alias("repeated"),
    )


def time_weighted_mid(accepted: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Time-weighted mean mid per (instrument, tenor, minute).

    A quote stands from its time until the next quote's (by seq) or the end
    of the minute. The next quote is a chunked scan run backwards (order and
    chunks negated), so hot keys stay parallel.
    """
    staged = accepted.select(
        "instrument",
        "tenor",
        "seq",
        "ts",
        "mid",
        utc_minute(F.col("ts")).alias("minute"),
        (-chunk_of(F.col("arrival_ts"), chunk)).alias("__rchunk"),
        (-F.col("seq")).alias("__rseq"),
    )
    scanned = running_extrema(
        staged,
        ["instrument", "tenor", "minute"],
        "__rchunk",
        ["__rseq"],
        [Running("__next", "min", F.struct("seq", "ts"))],
        inclusive=False,
    )
    end_us = F.unix_micros(F.col("minute")) + 60_000_000
    stop_us = F.least(F.coalesce(F.unix_micros(F.col("__next.ts")), end_us), end_us)
    weight = ((stop_us - F.unix_micros(F.col("ts"))) / 1000).cast("bigint")
    weighted = scanned.select("instrument", "tenor", "minute", "mid", weight.alias("w"))
    return weighted.groupBy("instrument", "tenor", "minute").agg(
        (F.sum(F.col("mid").cast("double") * F.col("w")) / F.sum("w")).alias("twap"),
        F.sum("w").cast("bigint").alias("span_ms"),
    )


def mid_jumps(accepted: DataFrame, threshold: float = 0.01, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Quotes whose mid moves more than ``threshold`` from the key's previous accepted mid."""
    staged = accepted.withColumn("__chunk", chunk_of(F.col("arrival_ts"), chunk))
    scanned = running_extrema(
        staged,
        ["instrument", "tenor"],
        "__chunk",
        ["seq"],
        [Running("__prev", "max", F.struct("seq", "mid"))],
        inclusive=False,
    )
    prev = F.col("__prev.mid")
    jump = F.col("mid").cast("double") / prev.cast("double") - 1.0
    moved = F.abs(F.col("mid") - prev) > F.abs(prev) * F.lit(Decimal(str(threshold)))
    return scanned.where(prev.isNotNull() & (prev != 0) & moved).select(
        "seq", "instrument", "tenor", "ts", "mid", prev.cast(PRICE).alias("prev_mid"), jump.alias("jump")
    )
