"""Skew-safe running aggregates ("prefix scans") per key in arrival order.

The late rule, running bars, tenor curves and as-of lookups are all running
maxima or minima over a key's rows in ``seq`` order: "latest by seq" is the
max of ``struct(seq, value)``, "first by seq" the min. A plain window
``partitionBy(key).orderBy(seq)`` puts a whole key into one task, and one
instrument can carry a third of all rows. Instead each key is cut into
arrival-time chunks and scanned in two passes:

1. a partial aggregate gives each (key, chunk) its max/min (map-side
   combined, so a hot key shrinks to one row per chunk before the shuffle);
2. a window over those small summaries gives each chunk the running value
   of all earlier chunks (its *seed*);
3. each seed becomes the first row of its (key, chunk), and a window over
   (key, chunk) finishes the scan inside each chunk.

The chunk summaries are computed first and saved, as they also tell how many
rows there are and so how many tasks the last window needs.

A hot key is therefore spread over as many tasks as it has chunks, and the
only per-key serial work is over chunk summaries, whose number grows with
the time span, not with the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.plans.storage import stored, task_count

# Default chunk width. Finer chunks give more parallelism for hot keys and
# more seed rows; at very high quote rates use seconds.
DEFAULT_CHUNK = "1 minute"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``name`` = running ``kind`` ('max' or 'min') of ``expr``.

    A struct stands for a row of values ordered by its first field, such as ``seq``.
    """

    name: str
    kind: str
    expr: Column


def chunk_of(ts: Column, width: str = DEFAULT_CHUNK) -> Column:
    """Chunk number of a timestamp: whole ``width`` periods since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(interval_micros(width))).cast("bigint")


def interval_micros(width: str) -> int:
    """Length of an interval such as '1 minute' or '500 milliseconds' in microseconds."""
    amount, unit = width.split()
    scale = {
        "millisecond": 1_000,
        "milliseconds": 1_000,
        "second": 1_000_000,
        "seconds": 1_000_000,
        "minute": 60_000_000,
        "minutes": 60_000_000,
        "hour": 3_600_000_000,
        "hours": 3_600_000_000,
    }[unit.lower()]
    return int(float(amount) * scale)


def running_extrema(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str | Column],
    specs: Sequence[Running],
    inclusive: bool = True,
    plain: DataFrame | None = None,
) -> DataFrame:
    """Add each spec's running value over the key's rows up to the row.

    The row itself counts when ``inclusive`` (else only strictly earlier rows
    do, giving "previous" values). ``chunk`` names a column that never
    decreases along ``order`` within a key (an arrival-time bucket). ``plain``
    may hold the same rows from before columns were added that the scan doesn't
    need; the summaries are then read from it.
    """
    keys = list(keys)
    part = keys + [chunk]
    tmp = [f"__run_{i}" for i in range(len(specs))]

    def agg(kind: str, col: Column) -> Column:
        return F.max(col) if kind == "max" else F.min(col)

    def summed_up(s: Running) -> Column:
        # Field by field, as Spark sorts all rows of a task to aggregate whole structs.
        kind = df.select(s.expr).schema[0].dataType
        if not isinstance(kind, StructType):
            return agg(s.kind, s.expr)
        first, *rest = kind.names
        order, pick = s.expr[first], F.max_by if s.kind == "max" else F.min_by
        row = F.struct(agg(s.kind, order).alias(first), *[pick(s.expr[name], order).alias(name) for name in rest])
        return F.when(agg(s.kind, order).isNotNull(), row)

    summary = (df if plain is None else plain).groupBy(*part).agg(
        F.count(F.lit(1)).alias("__rows"), *[summed_up(s).alias(t) for s, t in zip(specs, tmp)]
    )
    summary = stored(df.sparkSession, summary)
    tasks = task_count(df.sparkSession, summary.agg(F.sum("__rows")).first()[0] or 0)
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.select(*part, F.lit(0).alias("__row"), *[agg(s.kind, F.col(t)).over(earlier).alias(t) for s, t in zip(specs, tmp)])

    rows = df.select("*", F.lit(1).alias("__row"), *[s.expr.alias(t) for s, t in zip(specs, tmp)])
    dealt = rows.unionByName(seeds, allowMissingColumns=True).repartition(tasks, *part)
    within = Window.partitionBy(*part).orderBy("__row", *order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    scanned = dealt.select("*", *[agg(s.kind, F.col(t)).over(within).alias(s.name) for s, t in zip(specs, tmp)])
    return scanned.where("__row = 1").drop("__row", *tmp)
