"""Every instrument's tenor curve as periods in which its prices stay the same.

Batches of lines extend the history: periods that ended are added for good,
and only the open ones are written again. The prices of any past moment are
those of the one period that covers it, found by its minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.latest import latest_by_seq
from quoteloom.operators.scan import Running, chunk_of, running_extrema
from quoteloom.operators.updates import CURVE_PRICES
from quoteloom.plans import pipeline
from quoteloom.plans.analytics import matched_requests
from quoteloom.plans.incremental import arrival_hours, run_increment
from quoteloom.plans.lines import TENOR_CURVE_SELECT
from quoteloom.plans.storage import new_output_dir, stored
from quoteloom.sources.store import Store
from quoteloom.sources.tables import read_fix_lines, read_table

COLUMNS = ["instrument", "valid_from", "valid_to", *CURVE_PRICES]


def extend_history(store: Store, step: int, curves: DataFrame) -> Store:
    """Adds curve updates (seq, arrival_ts, instrument and prices) that arrived after all earlier steps'.

    Tables: ``ended`` periods, which stay as they are, and the ``open`` one of
    each instrument. Of updates that arrive at the same time the last counts.
    """
    moments = latest_by_seq(curves.select("seq", "arrival_ts", "instrument", *CURVE_PRICES), ["instrument", "arrival_ts"]).drop("seq")
    if store.tables:
        moments = moments.unionByName(store.read("open").withColumnRenamed("valid_from", "arrival_ts"))
    prices = F.struct(*CURVE_PRICES)
    moments = stored(store.spark, moments.withColumn("chunk", chunk_of(F.col("arrival_ts"))))
    before = running_extrema(moments, ["instrument"], "chunk", ["arrival_ts"], [Running("before", "max", F.struct("arrival_ts", prices.alias("prices")))], inclusive=False)
    starts = stored(store.spark, before.where(~F.col("before.prices").eqNullSafe(prices)).drop("before").withColumn("chunk", -F.col("chunk")))
    # The same scan backwards finds where the next period starts.
    periods = running_extrema(starts, ["instrument"], "chunk", [F.desc("arrival_ts")], [Running("valid_to", "min", F.col("arrival_ts"))], inclusive=False)
    periods = stored(store.spark, periods.withColumnRenamed("arrival_ts", "valid_from").select(*COLUMNS))
    tables = {
        "ended": periods.where("valid_to is not null").withColumn("part", F.lit(f"{step:012d}")),
        "open": periods.where("valid_to is null").drop("valid_to").withColumn("part", F.lit("all")),
    }
    return store.commit(step, tables, {"open": ["*"]})


def read_history(store: Store) -> DataFrame:
    """All periods; ``valid_to`` is null for those that still stand."""
    return store.read("ended").unionByName(store.read("open"), allowMissingColumns=True).select(*COLUMNS)


def prices_at(history: DataFrame, requests: DataFrame) -> DataFrame:
    """The prices that stood just before each row's ``requested_ts`` for its ``instrument``; none before the first period."""
    minute = F.date_trunc("minute", "requested_ts")
    last = requests.agg(F.max(minute)).scalar()
    ends = F.least(F.date_trunc("minute", F.coalesce("valid_to", last)), last)
    covered = history.withColumn("first", F.date_trunc("minute", "valid_from")).withColumn("end", ends).where("first <= end")
    covered = covered.withColumn("minute", F.explode(F.sequence("first", "end", F.expr("INTERVAL 1 MINUTE")))).drop("first", "end")
    found = requests.withColumn("minute", minute).join(covered, ["instrument", "minute"])
    return found.where((F.col("valid_from") < F.col("requested_ts")) & (F.col("valid_to").isNull() | (F.col("requested_ts") <= F.col("valid_to")))).drop("minute")


def curve_history_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Prices the lines by arrival hour and extends the history after each; also answers all desk requests from it.

    ``folder``/history has the periods and ``answers``, ``folder``/prices what pricing carries on.
    """
    folder = folder or new_output_dir(spark, "curve_history")
    history = None
    for step, batch in enumerate(arrival_hours(read_fix_lines(spark, data_dir))):
        updates = run_increment(spark, batch, f"{folder}/prices", step).read("updates", [f"{step:012d}"])
        history = extend_history(Store(spark, f"{folder}/history", before=step), step, updates.where(~F.col("late")))
    if history is None:
        nothing = run_increment(spark, read_fix_lines(spark, data_dir), f"{folder}/prices", 0).read("updates")
        history = extend_history(Store(spark, f"{folder}/history", before=0), 0, nothing)
    periods = read_history(history)
    requests = matched_requests(read_table(spark, data_dir, "snapshot_requests"), periods.select("instrument").distinct())
    answers = prices_at(periods, requests).withColumn("part", F.lit("all"))
    return read_history(history.commit(history.step + 1, {"answers": answers}, {"answers": ["*"]}))


CURVE_HISTORY_SQL = pipeline.with_classified(
    f""", curves AS ({TENOR_CURVE_SELECT}),
    moments AS (SELECT * FROM curves QUALIFY row_number() OVER (PARTITION BY instrument, arrival_ts ORDER BY seq DESC) = 1),
    starts AS (
      SELECT * FROM moments
      QUALIFY (spot, m1, m2, m3, y1) IS DISTINCT FROM lag((spot, m1, m2, m3, y1)) OVER (PARTITION BY instrument ORDER BY arrival_ts)
    )
    SELECT instrument, arrival_ts AS valid_from, lead(arrival_ts) OVER (PARTITION BY instrument ORDER BY arrival_ts) AS valid_to,
           spot, m1, m2, m3, y1
    FROM starts
    """
)
