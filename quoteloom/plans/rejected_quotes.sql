-- Dead-letter rows of the per-line pipeline: every line with no accepted quote,
-- its reason (first failed check, or late) and the detail text the jobs write.
-- Continues the classification CTEs of pipeline.CLASSIFIED_LINES_SQL.
, details AS (
  SELECT feed, seq, arrival_ts,
         CASE WHEN NOT decodable THEN 'undecodable'
              WHEN tenor IS NULL OR tenor NOT IN ('SPOT', '1M', '2M', '3M', '1Y') THEN 'bad_tenor'
              WHEN ts IS NULL THEN 'bad_date'
              WHEN instrument IS NULL OR bid_text IS NULL OR ask_text IS NULL THEN 'incomplete'
              WHEN bid IS NULL OR ask IS NULL THEN 'bad_price' END AS reason,
         CASE WHEN NOT decodable
                THEN 'token=''' || coalesce(list_filter(string_split(rtrim(line, ' '), ' '),
                                                     lambda x: NOT regexp_matches(x, '=[^=]'))[1], '') || ''''
              WHEN tenor IS NULL OR tenor NOT IN ('SPOT', '1M', '2M', '3M', '1Y')
                THEN 'tenor=' || coalesce(tenor, '<absent>')
              WHEN ts IS NULL THEN 'time=' || coalesce(ts_text, '<absent>')
              WHEN instrument IS NULL OR bid_text IS NULL OR ask_text IS NULL
                THEN concat_ws(',', CASE WHEN instrument IS NULL THEN 'instrument' END,
                               CASE WHEN bid_text IS NULL THEN 'bid' END,
                               CASE WHEN ask_text IS NULL THEN 'ask' END)
              WHEN bid IS NULL OR ask IS NULL
                THEN 'bid=' || coalesce(bid_text, '') || ' ask=' || coalesce(ask_text, '') END AS detail
  FROM typed
)
SELECT feed, seq, arrival_ts, reason, detail FROM details WHERE reason IS NOT NULL
UNION ALL
SELECT feed, seq, arrival_ts, 'late', 'behind by ' || CAST(epoch_ms(ts_high) - epoch_ms(ts) AS VARCHAR) || ' ms'
FROM flagged WHERE late
