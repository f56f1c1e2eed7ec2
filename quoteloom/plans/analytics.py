"""Analytical queries over the line feeds, the ECN ticks and reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.decode import decode_pairs, is_space_only, is_undecodable, line_tag_value
from quoteloom.operators import analytics as ops
from quoteloom.operators import approx as approx_ops
from quoteloom.operators import bars as bar_ops
from quoteloom.operators import curves as curve_ops
from quoteloom.operators import reference as ref_ops
from quoteloom.operators.snapshots import asof_latest
from quoteloom.plans import lines as L
from quoteloom.plans import pipeline
from quoteloom.plans.ticks import valid_ticks
from quoteloom.sources.tables import distinct_by_seq, read_fix_lines, read_quote_ticks, read_table

# Request instruments match curve instruments ignoring ASCII case only.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLC bars over tumbling five-minute windows aligned to the hour."""
    return bar_ops.window_bars(L.accepted(spark, data_dir), "5 minutes")


def sliding_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLC bars over five-minute windows sliding every minute."""
    return bar_ops.window_bars(L.accepted(spark, data_dir), "5 minutes", "1 minute")


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC bars with quote and active-minute counts."""
    return bar_ops.daily_bars(L.accepted(spark, data_dir))


def quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions split by event-time gaps of 30 seconds or more."""
    return ops.quote_sessions(L.accepted(spark, data_dir))


def quote_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted quotes and distinct feeds per key and minute."""
    return ops.quote_counts_per_minute(L.accepted(spark, data_dir))


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread statistics per instrument and tenor."""
    return ops.spread_stats(L.accepted(spark, data_dir))


def distinct_instruments_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instruments and keys with valid quotes per feed."""
    return ops.coverage_per_feed(L.validate_quotes(spark, data_dir))


def reject_reason_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject counts by feed and reason, by reason, and overall."""
    return ops.reject_rollup(L.rejected_quotes(spark, data_dir))


def top_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most quoted instruments."""
    return ops.top_instruments(L.accepted(spark, data_dir), 10)


def missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes without a bar inside each key's bar history."""
    return ops.missing_minutes(L.ohlc_bars(spark, data_dir))


def crossed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes with bid above ask, with their late flag."""
    flagged = L.outcomes(spark, data_dir)
    return flagged.where(F.col("bid") > F.col("ask")).select(
        "feed", "seq", "ts", "instrument", "tenor", "bid", "ask", "late"
    )


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close changes between consecutive bars of each key."""
    return ops.bar_returns(L.ohlc_bars(spark, data_dir))


def approx_distinct_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct instrument strings per feed, in one pass over the lines.

    Replayed copies cannot change a distinct count, so no de-duplication runs.
    """
    lines = read_fix_lines(spark, data_dir)
    line = F.col("line")
    decodable = lines.where(~is_space_only(line) & ~is_undecodable(line))
    est = approx_ops.approx_distinct(decodable, "feed", line_tag_value(line, "A55"))
    return est.select("feed", F.col("est").alias("est_instruments"))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile spread per key."""
    acc = L.accepted(spark, data_dir)
    return approx_ops.approx_quantiles(
        acc, ["instrument", "tenor"], F.col("ask") - F.col("bid"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile feed latency per feed."""
    valid = L.validate_quotes(spark, data_dir)
    return approx_ops.approx_quantiles(
        valid, ["feed"], ops.latency_ms(F.col("arrival_ts"), F.col("ts")), [0.5, 0.99], ["p50_ms", "p99_ms"]
    )


def approx_heavy_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments with at least 5% of accepted quotes, from Misra-Gries summaries."""
    acc = L.accepted(spark, data_dir)
    total = acc.agg(F.count(F.lit(1))).scalar()
    hh = approx_ops.heavy_hitters(acc, F.col("instrument"), k=100)
    return hh.where(F.col("est") >= total * F.lit(0.04)).select(
        F.col("item").alias("instrument"), F.col("est").cast("bigint").alias("est_quotes")
    )


def quote_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency statistics per feed over valid quotes."""
    return ops.quote_latency(L.validate_quotes(spark, data_dir))


def late_quote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and by how much quotes are late, per key."""
    return ops.late_quote_profile(L.outcomes(spark, data_dir))


def best_quote_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated best bid and ask per key and arrival second."""
    return ops.best_quote_per_second(L.accepted(spark, data_dir))


def forward_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward points of every curve update with a spot."""
    return curve_ops.forward_points(L.tenor_curve(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival silences of 30 seconds or more per feed."""
    lines = distinct_by_seq(read_fix_lines(spark, data_dir).select("feed", "seq", "arrival_ts"))
    return ops.feed_gaps(lines)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed rows of both quote tables: seqs occurring more than once."""
    lines = read_fix_lines(spark, data_dir).select("feed", "seq", "arrival_ts")
    ticks = read_quote_ticks(spark, data_dir).select("feed", "seq", "arrival_ts")
    return ops.duplicate_seqs(lines, "lines").unionByName(ops.duplicate_seqs(ticks, "ticks"))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: lines carrying it, occurrences, and lines repeating it."""
    lines = distinct_by_seq(read_fix_lines(spark, data_dir))
    return ops.tag_frequency(lines.select(decode_pairs(F.col("line")).alias("pairs")))


def time_weighted_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted mean mid per key and minute."""
    return ops.time_weighted_mid(L.accepted(spark, data_dir))


def mid_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted quotes moving more than 1% from the previous accepted mid."""
    return ops.mid_jumps(L.accepted(spark, data_dir))


def unknown_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted quotes of unlisted instruments per instrument and feed."""
    unknown = ref_ops.unknown_only(L.accepted(spark, data_dir), read_table(spark, data_dir, "instruments"))
    return unknown.groupBy("instrument", "feed").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("seq").alias("first_seq")
    )


def bars_with_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bars of listed instruments with currency data and a listed-tenor flag."""
    return ref_ops.with_reference(L.ohlc_bars(spark, data_dir), read_table(spark, data_dir, "instruments"))


def unregistered_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic from feeds missing from the registry or registered inactive."""
    lines = read_fix_lines(spark, data_dir).select("feed", "seq", "arrival_ts")
    ticks = read_quote_ticks(spark, data_dir).select("feed", "seq", "arrival_ts")
    rows = distinct_by_seq(lines).unionByName(distinct_by_seq(ticks))
    flagged = ref_ops.feed_status(rows, read_table(spark, data_dir, "feeds"))
    return (
        flagged.where(F.col("status").isNotNull())
        .groupBy("feed", "status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments quoted validly by the line feeds, the ECN feeds, or both."""
    line_counts = L.validate_quotes(spark, data_dir).groupBy("instrument").agg(
        F.count(F.lit(1)).alias("line_quotes")
    )
    tick_counts = valid_ticks(spark, data_dir).groupBy("instrument").agg(F.count(F.lit(1)).alias("tick_quotes"))
    both = line_counts.join(tick_counts, on="instrument", how="full_outer").fillna(
        0, subset=["line_quotes", "tick_quotes"]
    )
    side = (
        F.when((F.col("line_quotes") > 0) & (F.col("tick_quotes") > 0), F.lit("both"))
        .when(F.col("line_quotes") > 0, F.lit("lines_only"))
        .otherwise(F.lit("ticks_only"))
    )
    return both.select("instrument", side.alias("side"), "line_quotes", "tick_quotes")


def matched_requests(requests: DataFrame, names: DataFrame) -> DataFrame:
    """A row per desk request and ``instrument`` in ``names`` that it asks for.

    A request matches instruments equal to it after trimming spaces and
    ignoring ASCII case; a null instrument matches all. Matching is an
    equi-join on a normalised key, with the "all" requests joined through a
    wildcard key that every instrument also carries.
    """
    wildcard = F.lit("\u0000*")

    def norm(c):
        return F.translate(F.btrim(c, F.lit(" ")), ASCII_UPPER, ASCII_LOWER)

    name_keys = names.select(
        "instrument", F.explode(F.array(norm(F.col("instrument")), wildcard)).alias("__match")
    )
    req_keys = requests.select(
        "request_id",
        "desk",
        "requested_ts",
        F.coalesce(norm(F.col("instrument")), wildcard).alias("__match"),
    )
    return req_keys.join(name_keys, on="__match", how="inner").select("request_id", "desk", "requested_ts", "instrument")


def snapshot_requests_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each desk request with the matching curves as of its time."""
    curves = L.tenor_curve(spark, data_dir)
    matched = matched_requests(read_table(spark, data_dir, "snapshot_requests"), curves.select("instrument").distinct())
    probes = matched.select(F.struct("request_id", "instrument").alias("__probe_id"), "*")
    payload = ["ts", "spot", "m1", "m2", "m3", "y1"]
    found = asof_latest(
        curves,
        probes.select("instrument", "requested_ts", "__probe_id"),
        key="instrument",
        fact_time="arrival_ts",
        probe_time="requested_ts",
        payload=payload,
    ).where(F.col("__fact").isNotNull())
    return probes.join(found.drop("__key"), on="__probe_id").select(
        "request_id",
        "desk",
        "requested_ts",
        "instrument",
        F.col("__fact.seq").alias("seq"),
        *[F.col(f"__fact.{c}").alias(c) for c in payload],
    )


def conflation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: what one-second conflation merges away and loses against per-line packets."""
    from quoteloom.plans.conflated import conflated_outcomes

    c = L.classified(spark, data_dir)
    line_out = pipeline.quote_outcomes(c)
    lines = c.where(F.col("reason").isNull() | (F.col("reason") != "undecodable")).groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines")
    )
    valid_lines = c.where(F.col("reason").isNull()).groupBy("feed").agg(F.count(F.lit(1)).alias("valid_lines"))
    accepted_lines = line_out.where(~F.col("late")).groupBy("feed").agg(F.count(F.lit(1)).alias("accepted_lines"))
    packets, classified_packets, packet_out = conflated_outcomes(read_fix_lines(spark, data_dir))
    n_packets = packets.groupBy("feed").agg(F.count(F.lit(1)).alias("packets"))
    valid_packets = classified_packets.where(F.col("reason").isNull()).groupBy("feed").agg(
        F.count(F.lit(1)).alias("valid_packets")
    )
    accepted_packets = packet_out.where(~F.col("late")).groupBy("feed").agg(
        F.count(F.lit(1)).alias("accepted_packets")
    )
    out = lines
    for part in (n_packets, valid_lines, valid_packets, accepted_lines, accepted_packets):
        out = out.join(part, on="feed", how="left")
    cols = ["lines", "packets", "valid_lines", "valid_packets", "accepted_lines", "accepted_packets"]
    return out.fillna(0, subset=cols).select("feed", *[F.col(c).cast("bigint") for c in cols])


def implied_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted non-dollar spot closes against the rate implied by the two dollar legs."""
    instruments = (
        read_table(spark, data_dir, "instruments").select("instrument", "base_ccy", "quote_ccy")
    )
    spot = L.ohlc_bars(spark, data_dir).where(F.col("tenor") == "SPOT").select("instrument", "minute", "close")
    listed_spot = spot.join(instruments.select("instrument"), on="instrument", how="left_semi")
    crosses = spot.join(
        instruments.where((F.col("base_ccy") != "USD") & (F.col("quote_ccy") != "USD")), on="instrument"
    )

    def leg(df, name, instrument_expr):
        legs = listed_spot.select(
            F.col("instrument").alias(f"{name}_i"),
            F.col("minute").alias(f"{name}_m"),
            F.col("close").alias(f"{name}_c"),
        )
        cond = (instrument_expr == F.col(f"{name}_i")) & (F.col("minute") == F.col(f"{name}_m"))
        return df.join(legs, on=cond, how="left").drop(f"{name}_i", f"{name}_m")

    x, y = F.col("base_ccy"), F.col("quote_ccy")
    out = crosses
    out = leg(out, "xu", F.concat(x, F.lit("USD")))
    out = leg(out, "ux", F.concat(F.lit("USD"), x))
    out = leg(out, "uy", F.concat(F.lit("USD"), y))
    out = leg(out, "yu", F.concat(y, F.lit("USD")))

    def rate(direct, inverse):
        d, i = F.col(direct).cast("double"), F.col(inverse).cast("double")
        return F.when(F.col(direct).isNotNull(), d).when(i != 0, 1.0 / i)

    r1 = rate("xu_c", "ux_c")
    r2 = rate("uy_c", "yu_c")
    implied = r1 * r2
    quoted = F.col("close").cast("double")
    return out.where(r1.isNotNull() & r2.isNotNull() & (r1 != 0) & (r2 != 0)).select(
        "instrument",
        "minute",
        quoted.alias("quoted"),
        implied.alias("implied"),
        ((quoted / implied - 1.0) * 10000.0).alias("diff_bp"),
    )


# Reference SQL (DuckDB), stating what some of the queries above return ----

QUOTE_COUNTS_PER_MINUTE_SQL = pipeline.with_classified(
    """
    SELECT instrument, tenor, date_trunc('minute', ts) AS minute, count(*) AS quotes,
           count(DISTINCT feed) AS feeds
    FROM accepted GROUP BY ALL
    """
)
SPREAD_STATS_SQL = pipeline.with_classified(
    """
    SELECT instrument, tenor, count(*) AS quotes,
           CAST(min(ask - bid) AS DECIMAL(19, 8)) AS min_spread, CAST(max(ask - bid) AS DECIMAL(19, 8)) AS max_spread,
           avg(CAST(ask - bid AS DOUBLE)) AS avg_spread,
           count(*) FILTER (WHERE ask < bid) AS crossed, count(*) FILTER (WHERE ask = bid) AS locked
    FROM accepted GROUP BY ALL
    """
)
FIVE_MINUTE_BARS_SQL = pipeline.with_classified(
    """
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, instrument, tenor,
           CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
           CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close,
           count(*) AS quotes
    FROM accepted GROUP BY ALL
    """
)


def next_minute_mid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: next-minute close forecast from a ridge AR(1) on bar returns, with held-out errors.

    The model is fitted on each key's earliest 70% of one-minute bars and
    scored on the rest against the no-change forecast (last close).
    """
    from quoteloom.operators.models import fit_next_minute

    return fit_next_minute(L.ohlc_bars(spark, data_dir))


def quote_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted quotes with unusual mid moves, spreads or latencies for their key."""
    from quoteloom.operators.models import anomaly_flags

    return anomaly_flags(L.accepted(spark, data_dir))

_BARS = """
    bars AS (
      SELECT date_trunc('minute', ts) AS minute, instrument, tenor,
             CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
             CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close
      FROM accepted GROUP BY ALL
    )"""

DAILY_BARS_SQL = pipeline.with_classified(
    """
    SELECT CAST(ts AS DATE) AS date, instrument, tenor,
           CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
           CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close,
           count(*) AS quotes, count(DISTINCT date_trunc('minute', ts)) AS minutes
    FROM accepted GROUP BY ALL
    """
)
SLIDING_BARS_SQL = pipeline.with_classified(
    """
    SELECT window_start, instrument, tenor,
           CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS open, CAST(max(mid) AS DECIMAL(21, 9)) AS high,
           CAST(min(mid) AS DECIMAL(21, 9)) AS low, CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS close,
           count(*) AS quotes
    FROM (SELECT *, date_trunc('minute', ts) - to_minutes(k) AS window_start
          FROM accepted, range(5) r(k))
    GROUP BY ALL
    """
)
MISSING_MINUTES_SQL = pipeline.with_classified(
    f""", {_BARS.strip()},
    spans AS (SELECT instrument, tenor, min(minute) AS lo, max(minute) AS hi FROM bars GROUP BY ALL),
    every AS (
      SELECT instrument, tenor, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM spans
    )
    SELECT e.instrument, e.tenor, e.minute FROM every e
    ANTI JOIN bars b ON b.instrument = e.instrument AND b.tenor = e.tenor AND b.minute = e.minute
    """
)
BAR_RETURNS_SQL = pipeline.with_classified(
    f""", {_BARS.strip()}
    SELECT instrument, tenor, minute, prev_minute, CAST(close - prev_close AS DECIMAL(22, 9)) AS change,
           CASE WHEN prev_close <> 0 THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS ret
    FROM (SELECT *, lag(minute) OVER w AS prev_minute, lag(close) OVER w AS prev_close FROM bars
          WINDOW w AS (PARTITION BY instrument, tenor ORDER BY minute))
    WHERE prev_minute IS NOT NULL
    """
)
CROSSED_QUOTES_SQL = pipeline.with_classified(
    "SELECT feed, seq, ts, instrument, tenor, bid, ask, late FROM flagged WHERE bid > ask"
)
QUOTE_LATENCY_SQL = pipeline.with_classified(
    """
    SELECT feed, count(*) AS quotes, min(lat) AS min_ms, max(lat) AS max_ms, avg(lat) AS avg_ms,
           count(*) FILTER (WHERE lat < 0) AS ahead
    FROM (SELECT feed, (epoch_us(arrival_ts) - epoch_us(ts)) / 1000.0 AS lat FROM valid)
    GROUP BY feed
    """
)
LATE_QUOTE_PROFILE_SQL = pipeline.with_classified(
    """
    SELECT instrument, tenor, count(*) AS valid, count(*) FILTER (WHERE late) AS late,
           max(epoch_ms(ts_high) - epoch_ms(ts)) FILTER (WHERE late) AS max_lag_ms,
           count(DISTINCT feed) FILTER (WHERE late) AS late_feeds
    FROM flagged GROUP BY ALL
    """
)
DISTINCT_INSTRUMENTS_PER_FEED_SQL = pipeline.with_classified(
    """
    SELECT feed, count(DISTINCT instrument) AS instruments, count(DISTINCT (instrument, tenor)) AS keys,
           count(*) AS quotes
    FROM valid GROUP BY feed
    """
)
TOP_INSTRUMENTS_SQL = pipeline.with_classified(
    """
    SELECT CAST(rank AS INTEGER) AS rank, instrument, quotes, quotes / total AS share
    FROM (SELECT instrument, count(*) AS quotes, sum(count(*)) OVER () AS total,
                 row_number() OVER (ORDER BY count(*) DESC, instrument) AS rank
          FROM accepted GROUP BY instrument)
    WHERE rank <= 10
    """
)
MID_JUMPS_SQL = pipeline.with_classified(
    """
    SELECT seq, instrument, tenor, ts, mid, prev_mid,
           CAST(mid AS DOUBLE) / CAST(prev_mid AS DOUBLE) - 1 AS jump
    FROM (SELECT *, lag(mid) OVER (PARTITION BY instrument, tenor ORDER BY seq) AS prev_mid FROM accepted)
    WHERE prev_mid IS NOT NULL AND prev_mid <> 0 AND abs(mid - prev_mid) > abs(prev_mid) * 0.01
    """
)
TIME_WEIGHTED_MID_SQL = pipeline.with_classified(
    """
    SELECT instrument, tenor, minute, sum(CAST(mid AS DOUBLE) * w) / sum(w) AS twap, sum(w) AS span_ms
    FROM (SELECT instrument, tenor, minute, mid,
                 (epoch_us(least(coalesce(next_ts, minute + INTERVAL 1 MINUTE), minute + INTERVAL 1 MINUTE))
                  - epoch_us(ts)) // 1000 AS w
          FROM (SELECT *, date_trunc('minute', ts) AS minute,
                       lead(ts) OVER (PARTITION BY instrument, tenor, date_trunc('minute', ts) ORDER BY seq) AS next_ts
                FROM accepted))
    GROUP BY ALL
    """
)
BEST_QUOTE_PER_SECOND_SQL = pipeline.with_classified(
    """
    , latest AS (
      SELECT instrument, tenor, date_trunc('second', arrival_ts) AS second, feed,
             arg_max(bid, seq) AS bid, arg_max(ask, seq) AS ask
      FROM accepted GROUP BY ALL
    ), best AS (
      SELECT instrument, tenor, second, max(bid) AS best_bid, min(ask) AS best_ask, count(*) AS feeds
      FROM latest GROUP BY ALL
    )
    SELECT b.instrument, b.tenor, b.second, b.best_bid,
           (SELECT min(l.feed) FROM latest l WHERE l.instrument = b.instrument AND l.tenor = b.tenor
              AND l.second = b.second AND l.bid = b.best_bid) AS bid_feed,
           b.best_ask,
           (SELECT min(l.feed) FROM latest l WHERE l.instrument = b.instrument AND l.tenor = b.tenor
              AND l.second = b.second AND l.ask = b.best_ask) AS ask_feed,
           b.feeds, b.best_bid > b.best_ask AS crossed
    FROM best b
    """
)
QUOTE_SESSIONS_SQL = pipeline.with_classified(
    """
    SELECT instrument, tenor, min(ts) AS session_start, max(ts) + INTERVAL 30 SECOND AS session_end,
           count(*) AS quotes, CAST(arg_min(mid, seq) AS DECIMAL(21, 9)) AS first_mid,
           CAST(arg_max(mid, seq) AS DECIMAL(21, 9)) AS last_mid
    FROM (SELECT *, sum(CASE WHEN gap THEN 1 ELSE 0 END) OVER (PARTITION BY instrument, tenor ORDER BY ts, seq
                                                              ROWS UNBOUNDED PRECEDING) AS session
          FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY instrument, tenor ORDER BY ts, seq)
                          >= INTERVAL 30 SECOND AS gap
                FROM accepted))
    GROUP BY instrument, tenor, session
    """
)
UNKNOWN_INSTRUMENTS_SQL = pipeline.with_classified(
    """
    SELECT instrument, feed, count(*) AS quotes, min(seq) AS first_seq
    FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.instrument = a.instrument)
    GROUP BY ALL
    """
)
BARS_WITH_REFERENCE_SQL = pipeline.with_classified(
    f""", {_BARS.strip()}
    SELECT b.*, i.base_ccy, i.quote_ccy, i.status, coalesce(list_contains(i.tenors, b.tenor), false) AS listed_tenor
    FROM bars b JOIN instruments i ON i.instrument = b.instrument
    """
)
FORWARD_POINTS_SQL = pipeline.with_classified(
    f""", curves AS ({L.TENOR_CURVE_SELECT})
    SELECT seq, ts, instrument, spot,
           CASE WHEN m1 <> 0 THEN CAST(m1 - spot AS DECIMAL(22, 9)) END AS fp_1m,
           CASE WHEN m2 <> 0 THEN CAST(m2 - spot AS DECIMAL(22, 9)) END AS fp_2m,
           CASE WHEN m3 <> 0 THEN CAST(m3 - spot AS DECIMAL(22, 9)) END AS fp_3m,
           CASE WHEN y1 <> 0 THEN CAST(y1 - spot AS DECIMAL(22, 9)) END AS fp_1y
    FROM curves WHERE spot <> 0
    """
)
FEED_GAPS_SQL = pipeline.with_classified(
    """
    SELECT feed, prev AS gap_start, arrival_ts AS gap_end, (epoch_us(arrival_ts) - epoch_us(prev)) // 1000 AS gap_ms
    FROM (SELECT feed, arrival_ts, lag(arrival_ts) OVER (PARTITION BY feed ORDER BY seq) AS prev FROM lines)
    WHERE epoch_us(arrival_ts) - epoch_us(prev) >= 30000000
    """
)
DUPLICATE_ROWS_SQL = """
SELECT 'lines' AS source, seq, max(feed) AS feed, max(timezone('UTC', arrival_ts)) AS arrival_ts, count(*) AS copies
FROM fix_lines GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'ticks', seq, max(feed), max(timezone('UTC', arrival_ts)), count(*)
FROM quote_ticks GROUP BY seq HAVING count(*) > 1
"""
TAG_FREQUENCY_SQL = pipeline.with_classified(
    """
    SELECT tag, count(*) AS lines, sum(n) AS occurrences, count(*) FILTER (WHERE n > 1) AS repeated
    FROM (SELECT seq, split_part(tok, '=', 1) AS tag, count(*) AS n FROM tokens GROUP BY ALL)
    GROUP BY tag
    """
)
UNREGISTERED_FEED_LINES_SQL = pipeline.with_classified(
    """
    SELECT r.feed, CASE WHEN f.feed IS NULL THEN 'unregistered' ELSE 'inactive' END AS status,
           count(*) AS rows, min(r.arrival_ts) AS first_arrival, max(r.arrival_ts) AS last_arrival
    FROM (SELECT feed, seq, arrival_ts FROM lines UNION SELECT feed, seq, arrival_ts FROM ticks) r
    LEFT JOIN feeds f ON f.feed = r.feed
    WHERE f.feed IS NULL OR NOT f.active
    GROUP BY ALL
    """
)
SOURCE_OVERLAP_SQL = pipeline.with_classified(
    """
    SELECT coalesce(l.instrument, t.instrument) AS instrument,
           CASE WHEN l.n > 0 AND t.n > 0 THEN 'both' WHEN l.n > 0 THEN 'lines_only' ELSE 'ticks_only' END AS side,
           coalesce(l.n, 0) AS line_quotes, coalesce(t.n, 0) AS tick_quotes
    FROM (SELECT instrument, count(*) AS n FROM valid GROUP BY instrument) l
    FULL OUTER JOIN (SELECT instrument, count(*) AS n FROM tick_valid GROUP BY instrument) t
      ON l.instrument = t.instrument
    """
)
SNAPSHOT_REQUESTS_ASOF_SQL = pipeline.with_classified(
    f""", curves AS ({L.TENOR_CURVE_SELECT})
    SELECT r.request_id, r.desk, timezone('UTC', r.requested_ts) AS requested_ts, c.instrument, c.seq, c.ts,
           c.spot, c.m1, c.m2, c.m3, c.y1
    FROM snapshot_requests r JOIN curves c
      ON (r.instrument IS NULL
          OR translate(trim(r.instrument, ' '), '{ASCII_UPPER}', '{ASCII_LOWER}')
             = translate(trim(c.instrument, ' '), '{ASCII_UPPER}', '{ASCII_LOWER}'))
     AND c.arrival_ts < timezone('UTC', r.requested_ts)
    QUALIFY row_number() OVER (PARTITION BY r.request_id, c.instrument ORDER BY c.seq DESC) = 1
    """
)
IMPLIED_CROSS_RATES_SQL = pipeline.with_classified(
    f""", {_BARS.strip()},
    spot AS (SELECT b.instrument, b.minute, b.close FROM bars b
             JOIN instruments i ON i.instrument = b.instrument WHERE b.tenor = 'SPOT'),
    legs AS (
      SELECT s.instrument, s.minute, CAST(s.close AS DOUBLE) AS quoted,
             CASE WHEN xu.close IS NOT NULL THEN CAST(xu.close AS DOUBLE)
                  WHEN ux.close <> 0 THEN 1.0 / CAST(ux.close AS DOUBLE) END AS r1,
             CASE WHEN uy.close IS NOT NULL THEN CAST(uy.close AS DOUBLE)
                  WHEN yu.close <> 0 THEN 1.0 / CAST(yu.close AS DOUBLE) END AS r2
      FROM spot s JOIN instruments i ON i.instrument = s.instrument
      LEFT JOIN spot xu ON xu.instrument = i.base_ccy || 'USD' AND xu.minute = s.minute
      LEFT JOIN spot ux ON ux.instrument = 'USD' || i.base_ccy AND ux.minute = s.minute
      LEFT JOIN spot uy ON uy.instrument = 'USD' || i.quote_ccy AND uy.minute = s.minute
      LEFT JOIN spot yu ON yu.instrument = i.quote_ccy || 'USD' AND yu.minute = s.minute
      WHERE i.base_ccy <> 'USD' AND i.quote_ccy <> 'USD'
    )
    SELECT instrument, minute, quoted, r1 * r2 AS implied, (quoted / (r1 * r2) - 1) * 10000 AS diff_bp
    FROM legs WHERE r1 IS NOT NULL AND r2 IS NOT NULL AND r1 <> 0 AND r2 <> 0
    """
)
