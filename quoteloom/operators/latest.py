"""Keyed upserts: the last-arrived row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_seq(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The highest-seq row per key, all columns unchanged.

    Aggregated column by column with a map-side partial step, so a hot key
    costs one row per map task in the shuffle. Without text columns beside the
    keys that is a hash aggregate, which sorts no rows.
    """
    keys = list(keys)
    rest = [c for c in updates.columns if c not in keys]
    if "seq" not in rest:
        raise ValueError("latest_by_seq needs a seq column")
    return updates.groupBy(*keys).agg(*[F.max_by(c, "seq").alias(c) for c in rest]).select(*updates.columns)


def latest_bars(bar_updates: DataFrame) -> DataFrame:
    """Last-arrived running bar per (instrument, tenor)."""
    return latest_by_seq(bar_updates, ["instrument", "tenor"])


def latest_curves(curve_updates: DataFrame) -> DataFrame:
    """Last-arrived tenor curve per instrument."""
    return latest_by_seq(curve_updates, ["instrument"])


def upsert_latest(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge new rows into a latest-per-key table, keeping the higher seq per key.

    Replaying the same changes leaves the result unchanged.
    """
    return latest_by_seq(current.unionByName(changes), keys)
