"""Running tenor curves per instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.bars import PRICE, utc_minute
from quoteloom.operators.quotes import TENOR_COLUMNS
from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, running_extrema

CURVE_COLUMNS = list(TENOR_COLUMNS.values())


def tenor_curve(accepted: DataFrame, missing: int = 0, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """One row per accepted quote: its instrument's latest mid per tenor so far.

    Each tenor column is the mid of the highest-seq accepted quote of that
    tenor up to this one (``missing`` if none yet); values never expire. The
    row's time is the quote's own, so a curve's time can move backwards.
    """
    staged = accepted.withColumn("__chunk", chunk_of(F.col("arrival_ts"), chunk))
    specs = [
        Running(f"__{col}", "max", F.when(F.col("tenor") == tenor, F.struct("seq", "mid")))
        for tenor, col in TENOR_COLUMNS.items()
    ]
    scanned = running_extrema(staged, ["instrument"], "__chunk", ["seq"], specs)
    fill = F.lit(missing).cast(PRICE)
    return scanned.select(
        "seq",
        "arrival_ts",
        "ts",
        utc_minute(F.col("ts")).alias("minute"),
        "instrument",
        *[F.coalesce(F.col(f"__{c}.mid").cast(PRICE), fill).alias(c) for c in CURVE_COLUMNS],
    )


def forward_points(curves: DataFrame) -> DataFrame:
    """Each forward tenor minus spot, exact; null where the tenor is unquoted (0).

    Rows whose spot is 0 (not quoted yet) are left out.
    """
    def fp(col: str):
        return F.when(F.col(col) != 0, (F.col(col) - F.col("spot")).cast("decimal(22,9)"))

    return curves.where(F.col("spot") != 0).select(
        "seq",
        "ts",
        "instrument",
        "spot",
        fp("m1").alias("fp_1m"),
        fp("m2").alias("fp_2m"),
        fp("m3").alias("fp_3m"),
        fp("y1").alias("fp_1y"),
    )
