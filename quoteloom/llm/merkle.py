"""A tamper-evident manifest of a dataset: Merkle trees over each source's documents, and one over the sources.

Documents are numbered within their source in doc_id order, 16 nodes make
their parent, and only every second level is stored. A proof needs the
siblings on the way up; the missing level between two stored ones is hashed
anew from the at most 256 stored nodes below it, and dropped again once the
siblings are read off. No step holds more of a source than such a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.plans.storage import new_output_dir

ARITY = 16
EVERY = 2  # levels from one stored level to the next
GROUP = ARITY**EVERY
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_hash(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def interior(children: list[str], size: int) -> list[list[str]]:
    """The levels above an aligned group of stored nodes, up to the next stored level.

    ``size`` is the number of nodes in the whole tree at the children's level:
    a tree stops growing at the level with a single node.
    """
    levels = []
    while size > 1 and len(levels) < EVERY:
        children = [joined_hash(children[i : i + ARITY]) for i in range(0, len(children), ARITY)]
        levels.append(children)
        size = -(-size // ARITY)
    return levels


def _placed(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds each node's place in its tree and the tree's size, without gathering a tree in one task."""
    spark = nodes.sparkSession
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered").withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _groups(nodes: DataFrame) -> DataFrame:
    """Aligned groups of a stored level, as one row each; a tree's last level makes none."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest", "kept"))).alias("children")
    return nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / GROUP).alias("parent")).agg(children)


def _write_tree(nodes: DataFrame, folder: str) -> None:
    """Writes the stored levels of trees whose leaves are ``nodes``: tree, size, place, digest, kept."""

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["tree"], -(-r["size"] // GROUP), r["parent"], interior([c["digest"] for c in r["children"]], r["size"])[-1][0]) for r in batch.to_pylist()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["tree", "size", "place", "digest"])

    nodes.select("tree", "size", "place", "digest", "kept").write.parquet(f"{folder}/level=0")
    levels = _levels(nodes.sparkSession, folder, 1)
    while not levels[-1].where("size > 1").isEmpty():
        groups = _groups(levels[-1]).select("tree", "size", "parent", F.transform("children", lambda c: F.struct(c["digest"].alias("digest"))).alias("children"))
        above = groups.mapInArrow(tops, "tree string, size long, place long, digest string")
        above.withColumn("kept", F.lit(None).cast(nodes.schema["kept"].dataType)).write.parquet(f"{folder}/level={len(levels)}")
        levels = _levels(nodes.sparkSession, folder, len(levels) + 1)


def _levels(spark: SparkSession, folder: str, count: int | None = None) -> list[DataFrame]:
    """The stored levels from the leaves up; the last one has only single top nodes."""
    levels = [spark.read.parquet(f"{folder}/level=0")]
    while len(levels) < count if count else not levels[-1].where("size > 1").isEmpty():
        levels.append(spark.read.schema(levels[0].schema).parquet(f"{folder}/level={len(levels)}"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The single top node of every tree."""
    return reduce(DataFrame.unionByName, (level.where("size = 1").select("tree", "digest") for level in levels))


def write_manifest(documents: DataFrame, folder: str, fields: Sequence[str] = FIELDS, keep: Sequence[str] = ("doc_id",)) -> None:
    """Writes the stored levels of the manifest of ``documents`` to ``folder``, which must not exist.

    A leaf is the digest of ``fields``; null and empty values differ. Leaves
    stand in ascending doc_id order within their source, null first, and rows
    that share a doc_id in the order of their digests. A null source is a
    source of its own, before all others. Repeated rows are leaves each; other
    columns don't count, whatever their names; an empty table has no tree.
    ``keep`` names columns stored beside the leaves, which proofs give back.
    """
    spark = documents.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = documents.select(tree.alias("tree"), F.col("doc_id").alias("number"), row_digest(*map(F.col, fields)).alias("digest"), F.struct(*keep).alias("kept"))
    leaves.write.parquet(f"{folder}/leaves")  # so that ordering them doesn't hash every text again
    _write_tree(_placed(spark.read.parquet(f"{folder}/leaves"), ["number", "digest"], f"{folder}/leaves_in_order"), f"{folder}/documents")
    sources = _tops(_levels(spark, f"{folder}/documents")).select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("source")).alias("kept"))
    _write_tree(_placed(sources, ["kept"], f"{folder}/sources_in_order"), f"{folder}/sources")


def _with_siblings(groups: DataFrame) -> DataFrame:
    """A row for each child of the groups, with the siblings beside it and beside every node above it.

    The levels that are not stored are hashed anew for each group.
    """
    kept = groups.schema["children"].dataType.elementType["kept"]
    plain = StructType().add("tree", "string").add("place", "long").add("digest", "string").add(kept)
    schema = StructType(plain.fields + [groups.schema["before"], groups.schema["after"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.list_(pa.string())
        for batch in batches:
            heads = batch.select(["tree", "size", "before", "after"]).to_pylist()
            for head, group in zip(heads, batch.column("children")):
                children = group.values
                digests = children.field("digest").to_pylist()
                known = [digests, *interior(digests, head["size"])[:-1]]  # the top one's siblings come from above
                before, after = [], []
                for at in range(len(digests)):
                    left, right = [], []
                    for nodes in known:
                        first = at - at % ARITY
                        left.append("".join(nodes[first:at]))
                        right.append("".join(nodes[at + 1 : first + ARITY]))
                        at //= ARITY
                    before.append(left + head["before"])
                    after.append(right + head["after"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([head["tree"]] * len(digests), pa.string()), *(children.field(k) for k in ("place", "digest", "kept")), pa.array(before, texts), pa.array(after, texts)],
                    names=["tree", "place", "digest", "kept", "before", "after"],
                )

    return groups.mapInArrow(run, schema)


def _leaves_with_siblings(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with all siblings on its way up; ``tops`` has those beside and above each tree's top node."""
    columns = ["tree", "place", "digest", "kept", "before", "after"]
    above = None
    for level in reversed(levels):
        here = level.where("size = 1").join(tops, "tree").select(columns)
        if above is not None:
            parents = above.select("tree", F.col("place").alias("parent"), "before", "after")
            here = here.unionByName(_with_siblings(_groups(level).join(parents, ["tree", "parent"])))
        above = here
    return above


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf of a manifest with its proof: the kept columns, leaf, subroot, root, before, after.

    ``before`` and ``after`` are the siblings' digests to the left and right of
    the node at each level, from the leaf's own up to those beside its
    source's subroot and above.
    """
    source_levels, none = _levels(spark, f"{folder}/sources"), F.array().cast("array<string>")
    root = _tops(source_levels)
    subroots = _leaves_with_siblings(source_levels, root.select("tree", none.alias("before"), none.alias("after")))
    subroots = subroots.select(F.col("kept.source").alias("tree"), F.col("digest").alias("subroot"), "before", "after")
    leaves = _leaves_with_siblings(_levels(spark, f"{folder}/documents"), subroots.drop("subroot"))
    leaves = leaves.join(subroots.select("tree", "subroot"), "tree").withColumn("root", root.select("digest").scalar())
    return leaves.select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "before", "after")


def folded_root(leaf: Column) -> Column:
    """The root that a leaf gives with the siblings in columns before and after."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents against a copy in which a fifth of them had capitals A-Z made small.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (from the
    copy's leaf) and verified.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    touched = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = F.when(touched, row_digest(*(small if name == "text" else F.col(name) for name in FIELDS)))
    folder = new_output_dir(spark, "manifest")
    write_manifest(documents.withColumn("found", found), folder, keep=["doc_id", "found"])
    proofs = read_proofs(spark, folder)
    siblings = F.array_join(F.transform(F.arrays_zip("before", "after"), lambda beside: F.concat(beside["before"], beside["after"])), "")
    folded = folded_root(F.coalesce("found", "leaf"))
    checked = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
