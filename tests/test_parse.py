"""Strict parsing and report text, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteloom.functions.decode import decode_pairs, is_undecodable, last_tag_value, line_tag_value
from quoteloom.functions.parse import parse_event_time, parse_price
from quoteloom.functions.text import minute_text, plain_decimal
from quoteloom.operators.bars import utc_date

PRICES = {
    "1.2": Decimal("1.20000000"),
    "+1.5": Decimal("1.50000000"),
    "-0.123456785": Decimal("-0.12345679"),
    "0.1234567849999": Decimal("0.12345678"),
    "0.123456785": Decimal("0.12345679"),
    "007": Decimal("7.00000000"),
    "9999999999.99999999": Decimal("9999999999.99999999"),
    "9999999999.999999995": None,
    "10000000000": None,
    "abc": None,
    "1,0842": None,
    "NaN": None,
    ".5": None,
    "5.": None,
    "１.２": None,
    "1e3": None,
    "": None,
}

TIMES = {
    "20141216-10:00:01.000": dt.datetime(2014, 12, 16, 10, 0, 1),
    "20240229-23:59:59.999": dt.datetime(2024, 2, 29, 23, 59, 59, 999000),
    "20230229-00:00:00.000": None,
    "20141232-10:00:01.000": None,
    "20141216-10:00:01": None,
    "20141216-10:00:01.5": None,
    "20141216-24:00:00.000": None,
    "2014-12-16T10:00:01.000": None,
    "1418724001000": None,
    "baddate": None,
}


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_prices(spark):
    df = spark.createDataFrame([(k,) for k in PRICES], "v string").select("v", parse_price(F.col("v")).alias("p"))
    got = {r["v"]: r["p"] for r in df.collect()}
    assert got == PRICES


def test_event_times_are_utc_in_any_session_zone(new_york):
    df = new_york.createDataFrame([(k,) for k in TIMES], "v string").select(
        "v", F.unix_micros(parse_event_time(F.col("v"))).alias("us")
    )
    epoch = dt.datetime(1970, 1, 1)
    want = {k: None if v is None else (v - epoch) // dt.timedelta(microseconds=1) for k, v in TIMES.items()}
    assert {r["v"]: r["us"] for r in df.collect()} == want


def test_report_text_and_dates_are_utc(new_york):
    row = new_york.range(1).select(
        minute_text(F.timestamp_micros(F.lit(1418724021000000))).alias("t"),
        utc_date(F.timestamp_micros(F.lit(1418774400000000 - 1))).alias("d"),
        plain_decimal(F.lit(Decimal("1.200100000")).cast("decimal(21,9)")).alias("a"),
        plain_decimal(F.lit(Decimal("0")).cast("decimal(21,9)")).alias("b"),
        plain_decimal(F.lit(Decimal("-118.120000000")).cast("decimal(21,9)")).alias("c"),
    ).first()
    assert row["t"] == "Tue Dec 16 10:00:00 UTC 2014"
    assert row["d"] == dt.date(2014, 12, 16)
    assert (row["a"], row["b"], row["c"]) == ("1.2001", "0", "-118.12")


def test_tag_values_are_found_by_text_search(spark):
    texts = ["A55=x", "A55=x A55=y", "A55==b=c", "xA55=1 B=2", "A55=a=b B=1", "B=1  A55=2", "A55=", "A55=\t\u00e9\n B=A55=3", "=b A55=q  "]
    line = F.col("line")
    found = spark.createDataFrame([(t,) for t in texts], "line string").where(~is_undecodable(line))
    value = line_tag_value(line, "A55")
    assert [r[0] for r in found.select(value).collect()] == ["x", "y", "", None, "a", "\t\u00e9\n", "q"]
    assert found.where(~value.eqNullSafe(last_tag_value(decode_pairs(line), "A55"))).count() == 0
    assert "regexp_extract" not in str(value)
