"""One step of pricing: new quotes in, every stored table brought up to date.

Batch runs and streams share this step. It starts from the tables that the
step before left, and ends with one commit, so a step that fails or is
repeated neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.packets import conflate_packets
from quoteloom.operators.quotes import typed_packets
from quoteloom.operators.reports import report_lines
from quoteloom.operators.snapshots import minute_snapshots, one_minute
from quoteloom.operators.updates import BAR_PRICES, CURVE_PRICES, latest_bars_of, late_rows, price_updates
from quoteloom.plans import pipeline
from quoteloom.plans.jobs import write_boundary_reports
from quoteloom.plans.storage import stored
from quoteloom.sources.store import Store, hour_part

SECOND, MINUTE = 1_000_000, 60_000_000
BAR_COLUMNS = ["seq", "minute", "instrument", "tenor", *BAR_PRICES]
CURVE_COLUMNS = ["seq", "arrival_ts", "ts", "minute", "instrument", *CURVE_PRICES]


def arrivals(rows: DataFrame) -> tuple[int, int] | None:
    """First and last arrival in microseconds since the epoch."""
    first, last = rows.agg(F.unix_micros(F.min("arrival_ts")), F.unix_micros(F.max("arrival_ts"))).first()
    return None if first is None else (first, last)


def _moment(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def price_step(store: Store, step: int, classified: DataFrame, complete: tuple[int, int] | None = None, others: Mapping[str, DataFrame] | None = None) -> Store:
    """Prices the valid quotes in ``classified`` (quote columns, reason, detail), which come after all earlier steps' by seq.

    Tables: ``updates`` (every valid quote, late or with its bar and curve),
    ``rejects``, ``bars`` per minute, ``latest_bars`` and ``latest_curves``.
    With ``complete``, the first arrival and the time before which all quotes
    are in, also a snapshot and report for each minute boundary passed since
    the last step. ``others`` are further tables of this step, as a whole.
    """
    spark, part = store.spark, F.lit(f"{step:012d}").alias("part")
    classified = stored(spark, classified)
    updates = stored(spark, price_updates(pipeline.valid_quotes(classified), store.read("latest_bars") if store.tables else None))
    accepted = updates.where(~F.col("late"))
    invalid = classified.where(F.col("reason").isNotNull()).select(*pipeline.REJECT_COLUMNS)
    new = {"latest_bars": latest_bars_of(updates), "latest_curves": accepted.select(*CURVE_COLUMNS)}
    changes = {
        "updates": updates.select("*", part),
        "rejects": invalid.unionByName(late_rows(updates)).select("*", part),
        "bars": store.upserted("bars", accepted.select(*BAR_COLUMNS), ["instrument", "tenor", "minute"], hour_part("minute")),
        "latest_bars": store.upserted("latest_bars", new["latest_bars"], ["instrument", "tenor"]),
        "latest_curves": store.upserted("latest_curves", new["latest_curves"], ["instrument"]),
    }
    if complete is not None:
        changes |= {name: rows.select("*", part) for name, rows in _snapshots(store, new, *complete).items()}
    changes |= {name: rows.select("*", part) for name, rows in (others or {}).items()}
    return store.commit(step, changes, {"progress": ["*"], "open_lines": ["*"]})


def _snapshots(store: Store, new: dict[str, DataFrame], first: int, complete: int) -> dict[str, DataFrame]:
    """Snapshots, report lines and reports of the boundaries up to ``complete`` that no earlier step published."""
    spark, until = store.spark, complete // MINUTE * MINUTE
    since = store.read("progress").first()[0] + MINUTE if "progress" in store.tables else first // MINUTE * MINUTE + MINUTE
    rows = {name: store.read(name).unionByName(added) if name in store.tables else added for name, added in new.items()}
    bars, curves = (minute_snapshots(rows[name], keys, _moment(until), _moment(since)) for name, keys in (("latest_bars", ["instrument", "tenor"]), ("latest_curves", ["instrument"])))
    if until < since:  # no boundary passed, but the tables are there
        bars, curves = bars.limit(0), curves.limit(0)
        return {"bar_snapshots": bars, "curve_snapshots": curves, "report_lines": report_lines(bars, curves, carry=["snapshot_ts"])}
    bars, curves = stored(spark, bars), stored(spark, curves)
    lines = stored(spark, report_lines(bars, curves, carry=["snapshot_ts"]))
    boundaries = spark.range(1).select(F.explode(F.sequence(_moment(since), _moment(until), one_minute())).alias("snapshot_ts"))
    write_boundary_reports(lines, boundaries, f"{store.folder}/reports")
    return {"bar_snapshots": bars, "curve_snapshots": curves, "report_lines": lines, "progress": spark.range(1).select(F.lit(until).cast("long").alias("until"))}


def conflated_step(store: Store, step: int, lines: DataFrame, last: bool = False) -> Store:
    """Conflates new lines per feed and arrival second, and prices and reports the packets.

    The last second can go on in the next step, so its lines wait in table
    ``open_lines``; ``last`` ends the input and prices them too. ``packets``
    holds all packets.
    """
    spark = store.spark
    lines = lines.select("feed", "seq", "arrival_ts", "line")
    lines = stored(spark, lines.unionByName(store.read("open_lines")) if "open_lines" in store.tables else lines)
    span = arrivals(lines) or (0, 0)
    closed = (span[1] // MINUTE + 1) * MINUTE if last else span[1] // SECOND * SECOND
    ready = lines.where(F.col("arrival_ts") < _moment(closed))
    packets = stored(spark, conflate_packets(ready, "1 second"))
    classified = pipeline.classify_typed(typed_packets(packets)).unionByName(pipeline.undecodable_lines(ready), allowMissingColumns=True)
    return price_step(store, step, classified, (span[0], closed), {"packets": packets, "open_lines": lines.where(F.col("arrival_ts") >= _moment(closed))})

