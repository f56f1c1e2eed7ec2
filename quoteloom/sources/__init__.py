"""Readers for stored tables, per-feed inputs, text logs and streams."""

from quoteloom.sources.tables import (
    FEEDS_SCHEMA,
    FIX_LINES_SCHEMA,
    INSTRUMENTS_SCHEMA,
    QUOTE_TICKS_SCHEMA,
    SNAPSHOT_REQUESTS_SCHEMA,
    distinct_by_seq,
    read_fix_lines,
    read_quote_ticks,
    read_table,
    table_path,
)

__all__ = [
    "FEEDS_SCHEMA",
    "FIX_LINES_SCHEMA",
    "INSTRUMENTS_SCHEMA",
    "QUOTE_TICKS_SCHEMA",
    "SNAPSHOT_REQUESTS_SCHEMA",
    "distinct_by_seq",
    "read_fix_lines",
    "read_quote_ticks",
    "read_table",
    "table_path",
]
