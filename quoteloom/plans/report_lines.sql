-- Report lines of bar rows (table rbars) and curve rows (table rcurves), as written:
-- time cut to the minute like "Tue Dec 16 10:00:00 UTC 2014", decimals without
-- trailing zeros, fields joined by tabs. {carry} lists extra leading columns.
SELECT {carry} 'bars' AS report, instrument || chr(9) || tenor AS key,
       concat_ws(chr(9), strftime(date_trunc('minute', ts), '%a %b %d %H:%M:%S UTC %Y'), instrument, tenor,
                 plain(open), plain(high), plain(low), plain(close)) AS text
FROM rbars
UNION ALL
SELECT {carry} 'curves', instrument,
       concat_ws(chr(9), strftime(date_trunc('minute', ts), '%a %b %d %H:%M:%S UTC %Y'), instrument,
                 plain(spot), plain(m1), plain(m2), plain(m3), plain(y1))
FROM rcurves
