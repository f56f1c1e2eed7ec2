"""The streamed service: its reports don't depend on batches or restarts, and equal independent SQL."""

from __future__ import annotations

from pathlib import Path

from quoteloom.plans import jobs


def reports(folder: str) -> dict[str, str]:
    """The text of each boundary's report."""
    found = {p.name: [f.read_text() for f in p.glob("part-*")] for p in Path(folder, "reports").glob("boundary=*")}
    assert all(len(texts) == 1 for texts in found.values())
    return {name: texts[0] for name, texts in found.items()}


def test_rerun_replaces_reports(spark, sf0001, tmp_path):
    first = set(map(tuple, jobs.snapshot_report_job(spark, sf0001, str(tmp_path)).collect()))
    texts = reports(str(tmp_path))
    again = jobs.snapshot_report_job(spark, sf0001, str(tmp_path)).collect()
    assert set(map(tuple, again)) == first and len(again) == len(first)
    assert reports(str(tmp_path)) == texts and len(texts) > 400
