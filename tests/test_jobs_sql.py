"""Ticks, jobs and decoding queries agree with independently written DuckDB SQL (sf0.01)."""

from __future__ import annotations

import pytest

from quoteloom.plans import analytics, conflated, jobs, lines, ticks
from tests.compare import assert_same_rows

CASES = [
    ("tick_validation", ticks.tick_validation, ticks.TICK_VALIDATION_SQL),
    ("tick_minute_bars_job", ticks.tick_minute_bars_job, ticks.TICK_MINUTE_BARS_SQL),
    ("merge_quote_sources", ticks.merge_quote_sources, ticks.MERGE_QUOTE_SOURCES_SQL),
    ("merged_source_bars", ticks.merged_source_bars, ticks.MERGED_SOURCE_BARS_SQL),
    ("reject_log_job", jobs.reject_log_job, jobs.REJECT_COUNTS_SQL),
    ("reject_reason_rollup", analytics.reject_reason_rollup, jobs.REJECT_ROLLUP_SQL),
    ("quote_store_job", jobs.quote_store_job, jobs.QUOTE_STORE_SQL),
    ("message_tag_pairs", lines.message_tag_pairs, lines.MESSAGE_TAG_PAIRS_SQL),
    ("extract_quotes", lines.extract_quotes, lines.EXTRACT_QUOTES_SQL),
    ("conflated_minute_bars_job", conflated.conflated_minute_bars_job, conflated.CONFLATED_MINUTE_BARS_SQL),
    ("configured_conflation_bars", conflated.configured_conflation_bars, conflated.CONFIGURED_CONFLATION_BARS_SQL),
    ("conflation_loss", analytics.conflation_loss, conflated.CONFLATION_LOSS_SQL),
    ("implied_cross_rates", analytics.implied_cross_rates, analytics.IMPLIED_CROSS_RATES_SQL),
    ("publish_reports", lines.publish_reports, lines.PUBLISH_REPORTS_SQL),
    ("conflated_reject_log_job", conflated.conflated_reject_log_job, conflated.CONFLATED_REJECTS_SQL),
    ("snapshot_report_job", jobs.snapshot_report_job, lines.SNAPSHOT_REPORT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)
