"""Golden cases for decoding, validation, bars, curves, snapshots and conflation.

All lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quoteloom.operators import bars as bar_ops
from quoteloom.operators import curves as curve_ops
from quoteloom.operators import latest as latest_ops
from quoteloom.operators import reports as report_ops
from quoteloom.operators import snapshots as snapshot_ops
from quoteloom.plans import pipeline
from quoteloom.sources.tables import FIX_LINES_SCHEMA

DAY = dt.datetime(2014, 12, 16, 10, 0, 0)


def line(ts: str, inst: str, tenor: str, bid: str, ask: str) -> str:
    return f"52=20141216-{ts} A55={inst} A911={tenor} A188_0={bid} A190_0={ask}"


def frame(spark, rows):
    """rows: (seq, arrival seconds after 10:00, line[, feed])."""
    data = [
        (r[3] if len(r) > 3 else "a", r[0], DAY + dt.timedelta(seconds=r[1]), r[2]) for r in rows
    ]
    return spark.createDataFrame(data, FIX_LINES_SCHEMA)


def test_validation_first_failure_wins(spark):
    base = "10:00:01.000", "EURUSD", "SPOT", "1.2000", "1.2002"
    variants = {
        "ok": line(*base),
        "extra": line(*base) + " 35=S",
        "crossed": line(base[0], "EURUSD", "SPOT", "1.3000", "1.2002"),
        "6M": line(base[0], "EURUSD", "6M", "1.2000", "1.2002"),
        "spot": line(base[0], "EURUSD", "spot", "1.2000", "1.2002"),
        "6M+baddate": line("baddate", "EURUSD", "6M", "1.2000", "1.2002").replace("20141216-baddate", "baddate"),
        "baddate": "52=baddate A55=EURUSD A911=SPOT A188_0=1.2000 A190_0=1.2002",
        "nomillis": "52=20141216-10:00:01 A55=EURUSD A911=SPOT A188_0=1.2000 A190_0=1.2002",
        "day32": "52=20141232-10:00:01.000 A55=EURUSD A911=SPOT A188_0=1.2000 A190_0=1.2002",
        "onedigit": "52=20141216-10:00:01.5 A55=EURUSD A911=SPOT A188_0=1.2000 A190_0=1.2002",
        "noinst": "52=20141216-10:00:01.000 A911=SPOT A188_0=1.2000 A190_0=1.2002",
        "noask": "52=20141216-10:00:01.000 A55=EURUSD A911=SPOT A188_0=1.2000",
        "abc": line(base[0], "EURUSD", "SPOT", "abc", "1.2002"),
        "junk": line(*base) + " junk",
    }
    expected = {
        "ok": None, "extra": None, "crossed": None, "6M": "bad_tenor", "spot": "bad_tenor",
        "6M+baddate": "bad_tenor", "baddate": "bad_date", "nomillis": "bad_date", "day32": "bad_date",
        "onedigit": "bad_date", "noinst": "incomplete", "noask": "incomplete", "abc": "bad_price",
        "junk": "undecodable",
    }
    names = list(variants)
    rows = [(i, i, variants[n]) for i, n in enumerate(names)]
    got = {r["seq"]: r for r in pipeline.classify_lines(frame(spark, rows)).collect()}
    for i, n in enumerate(names):
        assert got[i]["reason"] == expected[n], n
    mids = {r["seq"]: r["mid"] for r in pipeline.valid_quotes(pipeline.classify_lines(frame(spark, rows))).collect()}
    assert mids[names.index("ok")] == Decimal("1.200100000")
    assert mids[names.index("crossed")] == Decimal("1.250100000")


QUOTE_SEQUENCE = [
    (1, 1, line("10:00:01.000", "EURUSD", "SPOT", "1.2000", "1.2002")),
    (2, 10, line("10:00:10.000", "EURUSD", "SPOT", "1.2010", "1.2013")),
    (3, 20, line("10:00:20.000", "EURUSD", "SPOT", "1.1990", "1.1992")),
    (4, 21, line("10:00:15.000", "EURUSD", "SPOT", "1.3000", "1.3002")),
    (5, 22, line("10:00:20.000", "EURUSD", "SPOT", "1.2004", "1.2006")),
    (6, 23, line("10:00:05.000", "EURUSD", "1M", "1.2100", "1.2102")),
    (7, 30, line("10:00:30.000", "USDJPY", "1Y", "118.10", "118.14")),
    (8, 60, line("10:01:00.000", "EURUSD", "SPOT", "1.2020", "1.2022")),
    (9, 61, line("10:00:59.999", "EURUSD", "SPOT", "1.1000", "1.1002")),
    (10, 62, line("10:00:59.999", "EURUSD", "SPOT", "1.1000", "1.1002")),
]


def d(x):
    return Decimal(x)


def test_bars_curves_and_late_rule(spark):
    outcomes = pipeline.quote_outcomes(pipeline.classify_lines(frame(spark, QUOTE_SEQUENCE)))
    late = sorted(r["seq"] for r in outcomes.where("late").collect())
    assert late == [4, 9, 10]
    accepted = pipeline.accepted_of(outcomes)
    running = {r["seq"]: r for r in bar_ops.running_ohlc(accepted).collect()}
    curve = {r["seq"]: r for r in curve_ops.tenor_curve(accepted).collect()}
    want = {
        1: ("1.2001", "1.2001", "1.2001", "1.2001", "1.2001", "0", "0", "0", "0"),
        2: ("1.2001", "1.20115", "1.2001", "1.20115", "1.20115", "0", "0", "0", "0"),
        3: ("1.2001", "1.20115", "1.1991", "1.1991", "1.1991", "0", "0", "0", "0"),
        5: ("1.2001", "1.20115", "1.1991", "1.2005", "1.2005", "0", "0", "0", "0"),
        6: ("1.2101", "1.2101", "1.2101", "1.2101", "1.2005", "1.2101", "0", "0", "0"),
        7: ("118.12", "118.12", "118.12", "118.12", "0", "0", "0", "0", "118.12"),
        8: ("1.2021", "1.2021", "1.2021", "1.2021", "1.2021", "1.2101", "0", "0", "0"),
    }
    assert sorted(running) == sorted(want)
    for seq, w in want.items():
        r, c = running[seq], curve[seq]
        got = (r["open"], r["high"], r["low"], r["close"], c["spot"], c["m1"], c["m2"], c["m3"], c["y1"])
        assert got == tuple(d(x) for x in w), seq
    finals = bar_ops.ohlc_bars(accepted).collect()
    assert len(finals) == 4


def test_snapshots_and_report(spark):
    accepted = pipeline.accepted_quotes(frame(spark, QUOTE_SEQUENCE))
    running = bar_ops.running_ohlc(accepted)
    curves = curve_ops.tenor_curve(accepted)
    until = F.lit(DAY + dt.timedelta(minutes=2)).cast("timestamp")
    bars = snapshot_ops.minute_snapshots(running, ["instrument", "tenor"], until)
    crv = snapshot_ops.minute_snapshots(curves, ["instrument"], until)
    at = {}
    for r in bars.collect():
        at.setdefault(r["snapshot_ts"], set()).add(r["seq"])
    assert at[DAY + dt.timedelta(minutes=1)] == {5, 6, 7}
    assert at[DAY + dt.timedelta(minutes=2)] == {8, 6, 7}
    cat = {}
    for r in crv.collect():
        cat.setdefault(r["snapshot_ts"], set()).add(r["seq"])
    assert cat[DAY + dt.timedelta(minutes=1)] == {6, 7}
    assert cat[DAY + dt.timedelta(minutes=2)] == {8, 7}
    first = bars.where(F.col("snapshot_ts") == F.lit(DAY + dt.timedelta(minutes=1)).cast("timestamp"))
    firstc = crv.where(F.col("snapshot_ts") == F.lit(DAY + dt.timedelta(minutes=1)).cast("timestamp"))
    text = {r["text"] for r in report_ops.report_lines(first, firstc).collect()}
    assert text == {
        "Tue Dec 16 10:00:00 UTC 2014\tEURUSD\tSPOT\t1.2001\t1.20115\t1.1991\t1.2005",
        "Tue Dec 16 10:00:00 UTC 2014\tEURUSD\t1M\t1.2101\t1.2101\t1.2101\t1.2101",
        "Tue Dec 16 10:00:00 UTC 2014\tUSDJPY\t1Y\t118.12\t118.12\t118.12\t118.12",
        "Tue Dec 16 10:00:00 UTC 2014\tEURUSD\t1.2005\t1.2101\t0\t0\t0",
        "Tue Dec 16 10:00:00 UTC 2014\tUSDJPY\t0\t0\t0\t0\t118.12",
    }
    latest = latest_ops.latest_bars(running).collect()
    assert sorted(r["seq"] for r in latest) == [6, 7, 8]


E = line("10:00:01.000", "EURUSD", "SPOT", "1.2000", "1.2002")
J = line("10:00:30.000", "USDJPY", "1Y", "118.10", "118.14")


def conflated_instruments(spark, rows):
    _, classified, _ = pipeline.conflated_classified(frame(spark, rows))
    return sorted((r["instrument"], r["reason"], r["mid"] if "mid" in r else None)
                  for r in classified.collect())


def test_conflation(spark):
    same = conflated_instruments(spark, [(1, 1, E), (2, 1.5, J)])
    assert [x[0] for x in same] == ["USDJPY"]
    apart = conflated_instruments(spark, [(1, 1, E, "a"), (2, 1.5, J, "b")])
    assert [x[0] for x in apart] == ["EURUSD", "USDJPY"]
    tokens = E.split(" ")
    split = conflated_instruments(spark, [(1, 1, " ".join(tokens[:3])), (2, 1.2, " ".join(tokens[3:]))])
    assert split == [("EURUSD", None, None)]
    no_ask = J.rsplit(" ", 1)[0]
    _, classified, _ = pipeline.conflated_classified(frame(spark, [(1, 1, E), (2, 1.5, no_ask)]))
    valid = pipeline.valid_quotes(classified).collect()
    assert [(r["instrument"], r["mid"]) for r in valid] == [("USDJPY", Decimal("59.650100000"))]
    bad = conflated_instruments(spark, [(1, 1, E), (2, 1.5, J.replace("A911=1Y", "A911=6M"))])
    assert [x[1] for x in bad] == ["bad_tenor"]


def test_late_rule_is_idempotent_and_order_free(spark):
    raw = frame(spark, QUOTE_SEQUENCE)
    once = pipeline.accepted_quotes(raw)
    twice = pipeline.accepted_of(pipeline.quote_outcomes(once.withColumn("reason", F.lit(None).cast("string"))))
    assert sorted(r["seq"] for r in once.collect()) == sorted(r["seq"] for r in twice.collect())
    shuffled = pipeline.accepted_quotes(raw.repartition(5).union(raw.limit(3)))
    assert sorted(r["seq"] for r in shuffled.collect()) == sorted(r["seq"] for r in once.collect())
