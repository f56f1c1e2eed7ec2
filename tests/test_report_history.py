"""Bar and curve history from made-up report texts, some of them damaged."""

from __future__ import annotations

import datetime as dt

from quoteloom.operators.reports import BAR_HEADER, CURVE_HEADER
from quoteloom.plans.report_history import load_report_history
from quoteloom.sources.store import Store

BARS, CURVES = "\t".join(BAR_HEADER), "\t".join(CURVE_HEADER)
TEN = "Mon Mar 02 10:00:00 UTC 2026"
REPORTS = {
    "20260302-1001": ["before any header", BARS, f"{TEN}\tEURUSD\tSPOT\t1.1\t1.2\t1\t1.15", f"{TEN}\t eurusd \tSPOT\t1\t1\t1\t1", CURVES, f"{TEN}\tEURUSD\t1.15\t0\t0\t0\t0"],
    "20260302-1002": [
        BARS, f"{TEN}\tEURUSD\tSPOT\t1.1\t1.3\t1\t-1.123456789", "Tue Mar 02 10:00:00 UTC 2026\tX\tSPOT\t1\t1\t1\t1", f"{TEN}\tX\tSPOT\t1\t1\t1,5\t1", f"{TEN}\tX\tSPOT\t1\t1\t1",
        "", f"{TEN}\tX\tSPOT\t1\t1\t1\t1\r", "Mon Mar 02 10:00:07 UTC 2026\tX\tSPOT\t1\t1\t1\t1", CURVES, f"{TEN}\tEURUSD\t2\t0\t0\t0\t3.5", f"{TEN}\tEURUSD\tSPOT\t1\t1\t1\t1",
    ],
    "20260302-1003": [BARS, CURVES],
}


def test_history_of_damaged_reports(spark, tmp_path):
    for name, lines in REPORTS.items():
        (tmp_path / "in" / f"boundary={name}").mkdir(parents=True)
        (tmp_path / "in" / f"boundary={name}" / "part-0.txt").write_text("".join(line + "\n" for line in lines), newline="")
    # Splits of a few lines: what a line means is told by a header in another split.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = load_report_history(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    at = lambda minute: dt.datetime(2026, 3, 2, 10, minute)
    assert sorted((r.instrument, r.tenor, r.minute, str(r.high), str(r.close), r.first_report, r.last_report, r.reports) for r in got) == [
        (" eurusd ", "SPOT", at(0), "1.000000000", "1.000000000", at(1), at(1), 1),
        ("EURUSD", "SPOT", at(0), "1.300000000", "-1.123456789", at(1), at(2), 2),
    ]
    store = Store(spark, str(tmp_path / "out"))
    assert [(r.instrument, int(r.spot), float(r.y1), r.reports) for r in store.read("curves").collect()] == [("EURUSD", 2, 3.5, 2)]
    assert sorted((r.file[9:22], r.line_no, r.reason) for r in store.read("unread").collect()) == [
        ("20260302-1001", 1, "no header above"), ("20260302-1002", 3, "unreadable time"), ("20260302-1002", 4, "unreadable price"), ("20260302-1002", 5, "not seven fields"),
        ("20260302-1002", 6, "not seven fields"), ("20260302-1002", 7, "unreadable price"), ("20260302-1002", 8, "unreadable time"), ("20260302-1002", 11, "unreadable price"),
    ]
