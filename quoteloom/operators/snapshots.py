"""As-of state: minute snapshots and as-of lookups.

A snapshot at boundary ``T`` holds, for every key, its highest-seq row with
``arrival_ts < T``. Rather than re-scanning history for each boundary, each
row is first reduced to the first boundary that sees it
(``trunc_minute(arrival_ts) + 1 minute``); the last row per (key, boundary)
is kept, and ``lead`` over those few rows per key gives the boundary where it
is superseded. Each kept row is then expanded over the boundaries it stays
current for, so quiet keys repeat every minute with their old time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.latest import latest_by_seq
from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, running_extrema


def one_minute() -> Column:
    """A one-minute interval literal."""
    return F.expr("INTERVAL 1 MINUTE")


def first_visible_boundary(arrival_ts: Column) -> Column:
    """The first whole minute strictly after ``arrival_ts``."""
    return F.date_trunc("minute", arrival_ts) + one_minute()


def default_until(lines: DataFrame) -> Column:
    """The first whole minute strictly after the last arrival, as a scalar subquery."""
    return lines.agg(first_visible_boundary(F.max("arrival_ts"))).scalar()


def minute_snapshots(
    updates: DataFrame,
    keys: Sequence[str],
    until: Column,
    since: Column | None = None,
) -> DataFrame:
    """``snapshot_ts`` + update columns, one row per (boundary, key) seen so far.

    ``since`` leaves out earlier boundaries.
    """
    keys = list(keys)
    last = latest_by_seq(updates.withColumn("__from", first_visible_boundary(F.col("arrival_ts"))), [*keys, "__from"])
    nxt = F.lead("__from").over(Window.partitionBy(*keys).orderBy("__from"))
    spans = last.withColumn("__to", F.coalesce(nxt - one_minute(), until))
    if since is not None:
        spans = spans.withColumn("__from", F.greatest("__from", since))
    spans = spans.where(
        F.col("__from") <= F.least(F.col("__to"), until)
    )
    return spans.select(
        F.explode(
            F.sequence("__from", F.least(F.col("__to"), until), one_minute())
        ).alias("snapshot_ts"),
        *updates.columns,
    )


def asof_latest(
    facts: DataFrame,
    probes: DataFrame,
    key: str,
    fact_time: str,
    probe_time: str,
    payload: Sequence[str],
    chunk: str = DEFAULT_CHUNK,
) -> DataFrame:
    """For each probe row, the highest-seq fact of its key with ``fact_time < probe_time``.

    Facts and probes are unioned into one arrival-ordered stream per key; a
    probe sorts before facts of the same time, so only strictly earlier facts
    count. The running "latest fact" is a skew-safe chunked scan. ``probes``
    carries a unique ``__probe_id`` (any orderable type); the result has
    ``__probe_id``, ``__key`` and ``__fact`` (a struct of ``seq`` + payload,
    null if none).
    """
    fact_rows = facts.select(
        F.col(key).alias("__key"),
        F.col(fact_time).alias("__t"),
        F.lit(1).alias("__kind"),
        F.col("seq").alias("__seq"),
        F.struct("seq", *payload).alias("__val"),
        F.lit(None).cast(probes.schema["__probe_id"].dataType).alias("__probe"),
    )
    probe_rows = probes.select(
        F.col(key).alias("__key"),
        F.col(probe_time).alias("__t"),
        F.lit(0).alias("__kind"),
        F.lit(None).cast("long").alias("__seq"),
        F.lit(None).cast(fact_rows.schema["__val"].dataType).alias("__val"),
        F.col("__probe_id").alias("__probe"),
    )
    stream = fact_rows.unionByName(probe_rows).withColumn("__chunk", chunk_of(F.col("__t"), chunk))
    scanned = running_extrema(
        stream,
        ["__key"],
        "__chunk",
        ["__t", "__kind", "__seq", "__probe"],
        [Running("__fact", "max", F.col("__val"))],
    )
    return scanned.where(F.col("__kind") == 0).select(
        F.col("__probe").alias("__probe_id"), F.col("__key"), "__fact"
    )
