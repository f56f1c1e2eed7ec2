"""Written reports read back as exactly the returned lines plus headers."""

from __future__ import annotations

import glob
import os

from quoteloom.operators import reports as report_ops
from quoteloom.plans import jobs, lines
from quoteloom.plans.storage import new_output_dir


def read_lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder.removeprefix("file:"), "part-*"))):
        with open(path, encoding="utf-8") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def test_publish_round_trip(spark, sf0001):
    folder = new_output_dir(spark, "report_test")
    bars = lines.latest_bars(spark, sf0001)
    curves = lines.latest_curves(spark, sf0001)
    returned = report_ops.publish(bars, curves, folder).collect()
    bar_header = "\t".join(report_ops.BAR_HEADER)
    curve_header = "\t".join(report_ops.CURVE_HEADER)
    written_bars = [x for x in read_lines(f"{folder}/bars") if x != bar_header]
    written_curves = [x for x in read_lines(f"{folder}/curves") if x != curve_header]
    assert bar_header in read_lines(f"{folder}/bars")
    assert sorted(written_bars) == sorted(r["text"] for r in returned if r["report"] == "bars")
    assert sorted(written_curves) == sorted(r["text"] for r in returned if r["report"] == "curves")
    assert len(written_bars) == bars.count()


def test_empty_report_keeps_header(spark, sf0001):
    folder = new_output_dir(spark, "report_empty")
    bars = lines.latest_bars(spark, sf0001).limit(0)
    curves = lines.latest_curves(spark, sf0001).limit(0)
    report_ops.publish(bars, curves, folder)
    assert read_lines(f"{folder}/bars") == ["\t".join(report_ops.BAR_HEADER)]


def test_boundary_reports_are_ordered(spark, sf0001):
    rows = jobs.snapshot_report_job(spark, sf0001)
    first = rows.agg({"snapshot_ts": "min"}).first()[0]
    returned = rows.where(rows.snapshot_ts == first).collect()
    root = glob.glob(os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""),
                                  "quoteloom", "snapshot_reports", "*", "reports"))
    newest = max(root, key=os.path.getmtime)
    folder = os.path.join(newest, "boundary=" + first.strftime("%Y%m%d-%H%M"))
    text = read_lines(folder)
    bar_header = "\t".join(report_ops.BAR_HEADER)
    curve_header = "\t".join(report_ops.CURVE_HEADER)
    assert text[0] == bar_header
    split = text.index(curve_header)
    bar_part, curve_part = text[1:split], text[split + 1:]
    assert sorted(bar_part) == sorted(r["text"] for r in returned if r["report"] == "bars")
    assert sorted(curve_part) == sorted(r["text"] for r in returned if r["report"] == "curves")
    assert all(line.count("\t") == 6 for line in bar_part + curve_part)
