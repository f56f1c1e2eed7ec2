"""Tables that a job keeps in a folder and changes step by step.

Each table lies in parts, such as one per arrival hour or per group of keys. A
step writes only the parts that it touches, beside the earlier ones; then one
listing says which step holds each part of every table. Readers go by the last
listing, so all tables of a step change at once, a failed step changes
nothing, and parts without a change keep their files. A repeated step starts
from the listing before it and so leaves the same rows. One job at a time may
write to a folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.functions.text import utc_format
from quoteloom.operators.latest import latest_by_seq

BUCKETS = 32


def hour_part(ts: Column | str) -> Column:
    """The part of rows of one UTC hour."""
    return utc_format(ts, "yyyyMMddHH")


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of the finished folders in ``path``, sorted; none if there is no such path."""
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = jvm.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
    return sorted(name[len(prefix) :] for name in names if name.startswith(prefix))


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written all of ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


class Store:
    """The tables in ``folder`` as the last finished step left them, or the last one before step ``before``."""

    def __init__(self, spark: SparkSession, folder: str, before: int | None = None):
        self.spark, self.folder = spark, folder
        steps = [int(step) for step in child_folders(spark, f"{folder}/listing", "step=")]
        done = [s for s in steps if (before is None or s < before) and is_finished(spark, self._listing(s))]
        self.step = max(done, default=-1)
        self.tables = json.loads(spark.read.text(self._listing(self.step), wholetext=True).first()[0]) if done else {}

    def _listing(self, step: int) -> str:
        return f"{self.folder}/listing/step={step:012d}"

    def has(self, step: int) -> bool:
        """Whether ``step`` is finished already."""
        return is_finished(self.spark, self._listing(step))

    def parts(self, table: str) -> list[str]:
        """Names of the table's parts."""
        return sorted(self.tables.get(table, {"parts": {}})["parts"])

    def files_of(self, table: str) -> dict[str, str]:
        """The folder of each part."""
        return {part: f"{self.folder}/{table}/step={step:012d}/part={part}" for part, step in self.tables.get(table, {"parts": {}})["parts"].items()}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The table's rows, of the named parts only where ``parts`` is given; parts that it lacks have no rows."""
        schema, held = StructType.fromJson(self.tables[table]["schema"]), self.files_of(table)
        chosen = sorted(held[part] for part in (held if parts is None else set(parts) & held.keys()))
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def commit(self, step: int, changes: Mapping[str, DataFrame], replaced: Mapping[str, Sequence[str]] | None = None) -> Store:
        """Ends step ``step``: every table in ``changes`` gets its rows for the parts named in their column ``part``.

        ``replaced`` names parts that go even if no row is left for them; with
        ``["*"]`` the new rows are the whole table.
        """
        tables = {name: {"schema": t["schema"], "parts": dict(t["parts"])} for name, t in self.tables.items()}
        for name, rows in changes.items():
            path, gone = f"{self.folder}/{name}/step={step:012d}", (replaced or {}).get(name, ())
            rows.write.mode("overwrite").partitionBy("part").parquet(path)
            old = tables.get(name, {"parts": {}})["parts"]
            kept = {part: at for part, at in old.items() if part not in gone and "*" not in gone}
            kept |= {part: step for part in child_folders(self.spark, path, "part=")}
            tables[name] = {"schema": rows.drop("part").schema.jsonValue(), "parts": kept}
        listing = self.spark.createDataFrame([(json.dumps(tables),)], "value string").coalesce(1)
        listing.write.mode("overwrite").text(self._listing(step))
        return Store(self.spark, self.folder, step + 1)

    def upserted(self, table: str, changes: DataFrame, keys: Sequence[str], part: Column | None = None) -> DataFrame:
        """The latest row by ``seq`` per key, in those parts that ``changes`` touches, ready to commit.

        ``part`` follows from the keys; by default it is one of ``BUCKETS`` groups of keys.
        """
        part = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string") if part is None else part
        if table in self.tables:
            touched = [r[0] for r in changes.select(part).distinct().collect()]
            changes = self.read(table, touched).unionByName(changes)
        return latest_by_seq(changes, keys).withColumn("part", part)
