"""Building blocks shared by the jobs: from raw lines to classified quotes.

Every line is decoded, typed and checked in one narrow projection next to
the scan; only then are replayed copies removed, so the de-duplicating
shuffle moves a few typed columns instead of the raw text. Valid quotes go
through the late rule; everything else carries its reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.decode import is_space_only, is_undecodable, line_tag_value
from quoteloom.operators.late import flag_late, late_lag_ms
from quoteloom.operators.packets import conflate_packets
from quoteloom.operators.quotes import (
    DEFAULT_TAGS,
    QUOTE_COLUMNS,
    mid_prices,
    reject_reason,
    typed_packets,
    typed_texts,
)
from quoteloom.operators.scan import DEFAULT_CHUNK
from quoteloom.plans.storage import task_count
from quoteloom.sources.tables import distinct_by_seq

REJECT_COLUMNS = ["feed", "seq", "arrival_ts", "reason", "detail"]
CLASSIFIED_COLUMNS = QUOTE_COLUMNS + ["reason", "detail"]


def _first_bad_token(line: Column) -> Column:
    tokens = F.split(F.rtrim(line), " ")
    bad = F.filter(tokens, lambda t: ~t.rlike("=[^=]"))
    return F.concat(F.lit("token='"), F.coalesce(F.element_at(bad, 1), F.lit("")), F.lit("'"))


def classify_typed(typed: DataFrame) -> DataFrame:
    """Typed packets -> quote columns + reason + detail (null reason = valid)."""
    reason, detail = reject_reason(typed)
    return typed.select(*QUOTE_COLUMNS, reason.alias("reason"), detail.alias("detail"))


def classify_lines(raw: DataFrame) -> DataFrame:
    """``classify_each_line`` with replayed copies removed (one row per seq).

    Lines are dealt out by seq before they are compared: copies are rare, so
    looking for them in each part of the input first would sort all rows of a
    whole file for nothing.
    """
    tasks = task_count(raw.sparkSession, raw.count())
    return distinct_by_seq(classify_each_line(raw).repartition(tasks, "seq"))


def classify_each_line(raw: DataFrame, *keep: str) -> DataFrame:
    """One row per non-space-only line: typed quote columns, ``reason`` and ``detail``.

    ``reason`` is null for a valid quote, else undecodable, bad_tenor,
    bad_date, incomplete or bad_price (the first failed check). The five
    quote tags are read from the line with code-generated regular
    expressions; a line is a packet of its own, so its last value per tag is
    the packet's value. ``keep`` names further columns to carry along.
    """
    line = F.col("line")
    texts = raw.where(~is_space_only(line)).select(
        "feed",
        "seq",
        "arrival_ts",
        "line",
        *keep,
        is_undecodable(line).alias("__undecodable"),
        line_tag_value(line, DEFAULT_TAGS["ts"]).alias("ts_text"),
        line_tag_value(line, DEFAULT_TAGS["bid"]).alias("bid_text"),
        line_tag_value(line, DEFAULT_TAGS["ask"]).alias("ask_text"),
        line_tag_value(line, DEFAULT_TAGS["instrument"]).alias("instrument"),
        line_tag_value(line, DEFAULT_TAGS["tenor"]).alias("tenor"),
    )
    typed = typed_texts(texts)
    reason, detail = reject_reason(typed)
    classified = typed.select(
        *QUOTE_COLUMNS,
        *keep,
        F.when(F.col("__undecodable"), F.lit("undecodable")).otherwise(reason).alias("reason"),
        F.when(F.col("__undecodable"), _first_bad_token(F.col("line"))).otherwise(detail).alias("detail"),
    )
    return classified


def valid_quotes(classified: DataFrame) -> DataFrame:
    """Valid quotes with their exact mid."""
    return mid_prices(classified.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS))


def quote_outcomes(classified: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Valid quotes with mid, ``late`` and ``ts_high`` (the key's running max event time)."""
    return flag_late(valid_quotes(classified), chunk=chunk)


def accepted_of(outcomes: DataFrame) -> DataFrame:
    """Accepted (not late) quotes with mid."""
    return outcomes.where(~F.col("late")).select(*QUOTE_COLUMNS, "mid")


def late_rejects(outcomes: DataFrame) -> DataFrame:
    """Reject rows for late quotes, with how far behind they were."""
    return outcomes.where(F.col("late")).select(
        "feed",
        "seq",
        "arrival_ts",
        F.lit("late").alias("reason"),
        F.concat(F.lit("behind by "), late_lag_ms().cast("string"), F.lit(" ms")).alias("detail"),
    )


def rejects_of(classified: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Dead-letter rows: invalid lines with their reason, plus late quotes."""
    invalid = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return invalid.unionByName(late_rejects(outcomes))


def accepted_quotes(raw: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Raw lines -> accepted per-line quotes with mid."""
    return accepted_of(quote_outcomes(classify_lines(raw), chunk))


# Conflated mode ----------------------------------------------------------


def undecodable_lines(raw: DataFrame) -> DataFrame:
    """Reject rows of the lines that don't decode, one per seq."""
    return distinct_by_seq(
        raw.where(is_undecodable(F.col("line"))).select(
            "feed",
            "seq",
            "arrival_ts",
            F.lit("undecodable").alias("reason"),
            _first_bad_token(F.col("line")).alias("detail"),
        )
    )


def conflated_classified(
    raw: DataFrame, interval: str = "1 second", bucket: Column | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(packets, classified packets, undecodable line rejects) in conflated mode.

    Replayed copies do not change a conflated packet (the same tag values
    with the same seq), so packets need no de-duplication; the undecodable
    line rejects do.
    """
    packets = conflate_packets(raw, interval, bucket)
    classified = classify_typed(typed_packets(packets))
    return packets, classified, undecodable_lines(raw)


# Reference SQL (DuckDB) ----------------------------------------------------
#
# The same classification written independently in DuckDB SQL over a view
# named fix_lines; tests compare the Spark jobs with it. It states what the
# jobs return, not how they run.

CLASSIFIED_LINES_SQL = r"""
lines AS (
  SELECT DISTINCT feed, seq, timezone('UTC', arrival_ts) AS arrival_ts, line FROM fix_lines
),
nonblank AS (
  SELECT *, regexp_full_match(rtrim(line, ' '), '[^ ]*=[^ =][^ ]*( [^ ]*=[^ =][^ ]*)*') AS decodable
  FROM lines WHERE NOT regexp_full_match(line, ' +')
),
tokens AS (
  SELECT seq, unnest(string_split(rtrim(line, ' '), ' ')) AS tok,
         unnest(range(len(string_split(rtrim(line, ' '), ' ')))) AS pos
  FROM nonblank WHERE decodable
),
last_values AS (
  SELECT seq, split_part(tok, '=', 1) AS tag, arg_max(split_part(tok, '=', 2), pos) AS value
  FROM tokens GROUP BY seq, split_part(tok, '=', 1)
),
tag_texts AS (
  SELECT seq,
         max(CASE WHEN tag = '52' THEN value END) AS ts_text,
         max(CASE WHEN tag = 'A55' THEN value END) AS instrument,
         max(CASE WHEN tag = 'A911' THEN value END) AS tenor,
         max(CASE WHEN tag = 'A188_0' THEN value END) AS bid_text,
         max(CASE WHEN tag = 'A190_0' THEN value END) AS ask_text
  FROM last_values GROUP BY seq
),
typed AS (
  SELECT n.feed, n.seq, n.arrival_ts, n.line, n.decodable, t.instrument, t.tenor, t.ts_text, t.bid_text, t.ask_text,
         CASE WHEN regexp_full_match(t.ts_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN try_strptime(t.ts_text, '%Y%m%d-%H:%M:%S.%g') END AS ts,
         CASE WHEN regexp_full_match(t.bid_text, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(regexp_extract(t.bid_text, '^([+-]?[0-9]+(\.[0-9]{0,9})?)', 1)
                                  AS DECIMAL(38, 9)), 8) AS DECIMAL(18, 8)) END AS bid,
         CASE WHEN regexp_full_match(t.ask_text, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(regexp_extract(t.ask_text, '^([+-]?[0-9]+(\.[0-9]{0,9})?)', 1)
                                  AS DECIMAL(38, 9)), 8) AS DECIMAL(18, 8)) END AS ask
  FROM nonblank n LEFT JOIN tag_texts t USING (seq)
),
classified AS (
  SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask,
         CASE WHEN NOT decodable THEN 'undecodable'
              WHEN tenor IS NULL OR tenor NOT IN ('SPOT', '1M', '2M', '3M', '1Y') THEN 'bad_tenor'
              WHEN ts IS NULL THEN 'bad_date'
              WHEN instrument IS NULL OR bid_text IS NULL OR ask_text IS NULL THEN 'incomplete'
              WHEN bid IS NULL OR ask IS NULL THEN 'bad_price' END AS reason
  FROM typed
),
valid AS (
  SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask,
         CAST((bid + ask) * 0.5 AS DECIMAL(21, 9)) AS mid
  FROM classified WHERE reason IS NULL
),
flagged AS (
  SELECT *, ts < ts_high AS late
  FROM (SELECT *, max(ts) OVER (PARTITION BY instrument, tenor ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_high
        FROM valid)
),
accepted AS (
  SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask, mid FROM flagged WHERE NOT late
),
ticks AS (
  SELECT DISTINCT feed, seq, timezone('UTC', arrival_ts) AS arrival_ts, timezone('UTC', ts) AS ts,
         instrument, tenor, bid, ask
  FROM quote_ticks
),
tick_classified AS (
  SELECT *, CASE WHEN tenor IS NULL OR tenor NOT IN ('SPOT', '1M', '2M', '3M', '1Y') THEN 'bad_tenor'
                 WHEN ts IS NULL THEN 'bad_date'
                 WHEN instrument IS NULL OR bid IS NULL OR ask IS NULL THEN 'incomplete' END AS reason
  FROM ticks
),
tick_valid AS (
  SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask,
         CAST((bid + ask) * 0.5 AS DECIMAL(21, 9)) AS mid
  FROM tick_classified WHERE reason IS NULL
),
tick_flagged AS (
  SELECT *, ts < max(ts) OVER (PARTITION BY instrument, tenor ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late
  FROM tick_valid
),
tick_accepted AS (
  SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask, mid FROM tick_flagged WHERE NOT late
)"""


def with_classified(select: str) -> str:
    """A full DuckDB query: the classification CTEs followed by ``select``."""
    return "WITH " + CLASSIFIED_LINES_SQL.strip() + "\n" + select.strip()
