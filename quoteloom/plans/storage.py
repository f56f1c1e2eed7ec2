"""Where jobs write their tables.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session. A session without that
setting uses a folder in its warehouse, which a cluster shares as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows that a task sorts at a time; some 200 MB for the widest quote rows.
ROWS_PER_TASK = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, as a path or URI that Spark's readers and writers take."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/quoteloom/{job}/{uuid.uuid4().hex}"


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint folder, with its lineage cut.

    Used after expensive steps (decoding every line, the late rule) whose
    result feeds several later branches: each branch then reads the saved
    rows instead of recomputing them, and a lost executor costs a re-read,
    not a replay of the decode.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` rows to, so that the memory of one doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def written(spark: SparkSession, df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """``df`` computed once, written as compressed Parquet under the checkpoint folder and read back.

    Smaller than :func:`stored` for wide rows, and later plans read only the
    columns that they need.
    """
    folder = new_output_dir(spark, job)
    df.write.option("compression", compression).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
