-- Conflated packets and their outcomes. Continues the classification CTEs of
-- pipeline.CLASSIFIED_LINES_SQL; {bucket} is the interval index of a line
-- (columns l.feed, l.seq, l.arrival_ts and f.conflate_ms are in scope).
, ctok AS (
  SELECT l.feed, t.seq, l.arrival_ts, {bucket} AS bucket,
         split_part(t.tok, '=', 1) AS tag, split_part(t.tok, '=', 2) AS value, t.pos
  FROM tokens t JOIN lines l USING (seq) LEFT JOIN feeds f ON f.feed = l.feed
), cpackets AS (
  SELECT feed, bucket, max(seq) AS seq, max(arrival_ts) AS arrival_ts FROM ctok GROUP BY feed, bucket
), clast AS (
  SELECT feed, bucket, tag, value FROM ctok
  QUALIFY row_number() OVER (PARTITION BY feed, bucket, tag ORDER BY seq DESC, pos DESC) = 1
), ctexts AS (
  SELECT p.feed, p.seq, p.arrival_ts,
         max(CASE WHEN c.tag = '52' THEN c.value END) AS ts_text,
         max(CASE WHEN c.tag = 'A55' THEN c.value END) AS instrument,
         max(CASE WHEN c.tag = 'A911' THEN c.value END) AS tenor,
         max(CASE WHEN c.tag = 'A188_0' THEN c.value END) AS bid_text,
         max(CASE WHEN c.tag = 'A190_0' THEN c.value END) AS ask_text
  FROM cpackets p JOIN clast c USING (feed, bucket) GROUP BY p.feed, p.seq, p.arrival_ts
), ctyped AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN try_strptime(ts_text, '%Y%m%d-%H:%M:%S.%g') END AS ts,
         CASE WHEN regexp_full_match(bid_text, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(regexp_extract(bid_text, '^([+-]?[0-9]+(\.[0-9]{0,9})?)', 1)
                                  AS DECIMAL(38, 9)), 8) AS DECIMAL(18, 8)) END AS bid,
         CASE WHEN regexp_full_match(ask_text, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(regexp_extract(ask_text, '^([+-]?[0-9]+(\.[0-9]{0,9})?)', 1)
                                  AS DECIMAL(38, 9)), 8) AS DECIMAL(18, 8)) END AS ask
  FROM ctexts
), cclassified AS (
  SELECT *,
         CASE WHEN tenor IS NULL OR tenor NOT IN ('SPOT', '1M', '2M', '3M', '1Y') THEN 'bad_tenor'
              WHEN ts IS NULL THEN 'bad_date'
              WHEN instrument IS NULL OR bid_text IS NULL OR ask_text IS NULL THEN 'incomplete'
              WHEN bid IS NULL OR ask IS NULL THEN 'bad_price' END AS reason
  FROM ctyped
), cflagged AS (
  SELECT *, ts < ts_high AS late
  FROM (SELECT feed, seq, arrival_ts, ts, instrument, tenor, bid, ask,
               CAST((bid + ask) * 0.5 AS DECIMAL(21, 9)) AS mid,
               max(ts) OVER (PARTITION BY instrument, tenor ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_high
        FROM cclassified WHERE reason IS NULL)
), caccepted AS (
  SELECT * FROM cflagged WHERE NOT late
)
