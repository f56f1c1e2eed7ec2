"""Queries with array and map columns agree with DuckDB, compared as Python values (sf0.01)."""

from __future__ import annotations

from quoteloom.plans import lines
from quoteloom.plans.pipeline import with_classified
from tests.compare import duck_rows

DECODE_SQL = with_classified(
    """
    SELECT seq,
           CASE WHEN regexp_full_match(line, ' +') THEN []
                WHEN regexp_full_match(rtrim(line, ' '), '[^ ]*=[^ =][^ ]*( [^ ]*=[^ =][^ ]*)*')
                THEN list_transform(string_split(rtrim(line, ' '), ' '),
                                    lambda t: [split_part(t, '=', 1), split_part(t, '=', 2)])
           END AS pairs
    FROM lines
    """
)
PACKET_SQL = with_classified("SELECT seq, tag, value FROM last_values")
CONFLATED_SQL = with_classified(
    """
    , ctok AS (
      SELECT l.feed, t.seq, l.arrival_ts, epoch_us(l.arrival_ts) // 1000000 AS bucket,
             split_part(t.tok, '=', 1) AS tag, split_part(t.tok, '=', 2) AS value, t.pos
      FROM tokens t JOIN lines l USING (seq)
    )
    SELECT feed, max(seq) OVER w AS pseq, tag, value FROM ctok
    WINDOW w AS (PARTITION BY feed, bucket)
    QUALIFY row_number() OVER (PARTITION BY feed, bucket, tag ORDER BY seq DESC, pos DESC) = 1
    """
)


def test_decode_messages(spark, sf001):
    want = {seq: (None if pairs is None else [tuple(p) for p in pairs]) for seq, pairs in duck_rows(sf001, DECODE_SQL)[1]}
    got = {
        r["seq"]: (None if r["pairs"] is None else [(p["tag"], p["value"]) for p in r["pairs"]])
        for r in lines.decode_messages(spark, sf001).collect()
    }
    assert got == want


def test_assemble_packets(spark, sf001):
    want: dict[int, dict[str, str]] = {}
    for seq, tag, value in duck_rows(sf001, PACKET_SQL)[1]:
        want.setdefault(seq, {})[tag] = value
    got = {r["seq"]: dict(r["tags"]) for r in lines.assemble_packets(spark, sf001).collect()}
    assert got == want


def test_conflate_packets(spark, sf001):
    want: dict[tuple[str, int], dict[str, str]] = {}
    for feed, pseq, tag, value in duck_rows(sf001, CONFLATED_SQL)[1]:
        want.setdefault((feed, pseq), {})[tag] = value
    got = {(r["feed"], r["seq"]): dict(r["tags"]) for r in lines.conflate_packets(spark, sf001).collect()}
    assert got == want
