-- Dead letters in conflated mode: undecodable lines, then packets that fail a
-- check (first failure wins) or are late by packet seq, with the jobs' detail text.
, cdetails AS (
  SELECT feed, seq, arrival_ts, reason,
         CASE reason
           WHEN 'bad_tenor' THEN 'tenor=' || coalesce(tenor, '<absent>')
           WHEN 'bad_date' THEN 'time=' || coalesce(ts_text, '<absent>')
           WHEN 'incomplete' THEN concat_ws(',', CASE WHEN instrument IS NULL THEN 'instrument' END,
                                            CASE WHEN bid_text IS NULL THEN 'bid' END,
                                            CASE WHEN ask_text IS NULL THEN 'ask' END)
           WHEN 'bad_price' THEN 'bid=' || coalesce(bid_text, '') || ' ask=' || coalesce(ask_text, '') END AS detail
  FROM cclassified WHERE reason IS NOT NULL
)
SELECT feed, seq, arrival_ts, 'undecodable' AS reason,
       'token=''' || coalesce(list_filter(string_split(rtrim(line, ' '), ' '),
                                          lambda x: NOT regexp_matches(x, '=[^=]'))[1], '') || '''' AS detail
FROM nonblank WHERE NOT decodable
UNION ALL
SELECT feed, seq, arrival_ts, reason, detail FROM cdetails
UNION ALL
SELECT feed, seq, arrival_ts, 'late', 'behind by ' || CAST(epoch_ms(ts_high) - epoch_ms(ts) AS VARCHAR) || ' ms'
FROM cflagged WHERE late
