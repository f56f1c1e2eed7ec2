"""Groups of near-duplicate documents by SimHash fingerprints a few bits apart.

Links are found by the general pigeonhole principle. The 64 bits are dealt
to parts, and each part gets a number of bits in which it may differ, such
that two linked fingerprints must agree that well in at least one part.
Parts and numbers are chosen for the fewest expected comparisons, given how
often each bit is set. Fingerprints that agree in a part meet in a bucket,
where the whole distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.components import connected_components
from quoteloom.plans.storage import written

BITS = 64
SHINGLE = 3
DISTANCE = 3
SEED = 42
BUCKET = 2048  # fingerprints compared in one place; fuller buckets are split into pairs of blocks
SLICE = 1 << 18  # shingles held at once


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits that over half of the shingles' hashes have; 0 for a text without words.

    A-Z count as a-z, words lie between ASCII blanks, and a text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    set_ = np.zeros(BITS, np.int64)
    for start in range(0, n, SLICE):
        part = words[start : start + SLICE + shingle - 1]
        joined = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in joined], ">u8")
        set_ += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_ * 2 > n).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Adds each row's fingerprint as a signed long to the other columns, without the text."""
    others = [c for c in documents.columns if c not in ("text", "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column(0)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], names=[*others, "fingerprint"])

    schema = documents.select(*others, F.lit(0).cast("long").alias("fingerprint")).schema
    return documents.select(F.col("text").cast("string"), *others).mapInArrow(run, schema)


def bit_sums(classes: DataFrame) -> tuple[int, np.ndarray]:
    """Over all fingerprints: how many there are, and in how many each two bits are both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8)
            bits = np.unpackbits(raw.reshape(-1, 8), axis=1).astype(np.float64)
            total, n = total + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1)), pa.array([*total.ravel(), float(n)])], names=["cell", "n"])

    cells = classes.select("fingerprint").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    sums = np.zeros(BITS * BITS + 1)
    for row in cells.collect():  # 4,097 numbers
        sums[row.cell] = row.n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, count: int) -> list[list[int]]:
    """Deals the bits to ``count`` parts of nearly equal size, each with bits that go together."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for k in range(count):
        part = [free.pop(0)]
        while len(part) < (BITS + k) // count:
            part.append(free.pop(int(np.argmax(related[np.ix_(free, part)].sum(axis=1)))))
        parts.append(part)
    return parts


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts, each with the bits in which it may differ, that cost least.

    With m parts the allowed differences add up to distance - m + 1 (general
    pigeonhole principle); a part that may differ in -1 bits is not looked at.
    Cost: a bucket entry for every way to leave out the allowed bits, and the
    comparisons expected from the bits' frequencies.
    """
    n = max(n, 1)  # without any cost all plans would be alike, the largest among them
    share = both.diagonal() / n
    differ = 2 * share * (1 - share)

    def costs(part: list[int]) -> list[float]:
        chance, out = np.array([1.0] + [0.0] * distance), [0.0]
        for bit in part:
            chance = chance * (1 - differ[bit]) + np.concatenate([[0], chance[:-1]]) * differ[bit]
        for allowed in range(distance + 1):
            ways = len(list(combinations(part, allowed)))
            out.append(n * ways * 20 + n * n / 2 * chance[: allowed + 1].sum() * (allowed + 1))
        return out

    best = (float("inf"), [])
    for count in range(1, distance + 2):
        parts = correlated_parts(n, both, count)
        reached = {0: (0.0, ())}  # differences given out, each raised by one -> cost, choice
        for part in parts:
            cost = costs(part)
            reached = {
                given: min((c + cost[more], (*chosen, more - 1)) for before, (c, chosen) in reached.items() for more in range(len(cost)) if before + more == given)
                for given in range(distance + 2)
                if any(0 <= given - before < len(cost) for before in reached)
            }
        total, chosen = reached[distance + 1]
        best = min(best, (total, [x for x in zip(parts, chosen) if x[1] >= 0]))
    return best[1]


def bucket_keys(plan: list[tuple[list[int], int]]) -> list[tuple[int, int]]:
    """For every part and every way to leave out its allowed bits: a number and the mask of the bits left."""
    masks = [sum(1 << (BITS - 1 - bit) for bit in part if bit not in out) for part, allowed in plan for out in combinations(part, allowed)]
    return [(i, mask - (1 << BITS) if mask >> (BITS - 1) else mask) for i, mask in enumerate(masks)]


def differing(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """In how many bits signed fingerprints differ."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def linked_in_bucket(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that reach each other, without every pair of them."""
    links, rest = [], np.unique(prints)
    while len(rest):
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = differing(rest, front.pop()) <= distance
            found, rest = rest[near], rest[~near]
            front += found.tolist()
            links += [(int(root), int(x)) for x in found]
    return links


def fingerprint_links(classes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links between distinct fingerprints (a, b) that join all that differ in at most ``distance`` bits.

    Every two such fingerprints are joined by a path of links, each between
    members of one bucket that a chain of near fingerprints connects.
    """
    n, both = bit_sums(classes)
    masks = F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in bucket_keys(plan_parts(n, both, distance))))
    entries = classes.select("fingerprint", F.explode(masks).alias("at")).select("at.part", "at.bits", "fingerprint")
    sizes = entries.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    # A full bucket falls into blocks; each pair of blocks is a bucket of its own.
    blocks = F.ceil(F.col("n") / (BUCKET // 2)).cast("int")
    placed = entries.join(sizes, ["part", "bits"]).withColumn("blocks", F.when(F.col("n") > BUCKET, blocks).otherwise(1))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j")))
    placed = placed.select("part", "bits", "fingerprint", F.explode(pair).alias("pair")).select("part", "bits", "pair.i", "pair.j", "fingerprint")
    dealt = placed.repartition("part", "bits", "i", "j").sortWithinPartitions("part", "bits", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows])
            last = int((held[:, :4] == held[-1, :4]).all(axis=1).argmax()) if len(held) else 0
            yield links_of(held[:last])
            held = held[last:]  # its bucket may go on
        yield links_of(held)

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
        starts, ends = np.concatenate([[0], new]), np.concatenate([new, [len(rows)]])
        small = ends - starts <= 32
        found = [x for s, e in zip(starts[~small], ends[~small]) for x in linked_in_bucket(rows[s:e, 4], distance)]
        pairs = [np.array(found, np.int64).reshape(-1, 2)]
        # Small buckets side by side: each row against the k-th after it.
        end_of = np.repeat(np.where(small, ends, 0), ends - starts)
        for k in range(1, int((ends - starts)[small].max(initial=0))):
            i = np.flatnonzero(np.arange(len(rows)) + k < end_of)
            i = i[differing(rows[i, 4], rows[i + k, 4]) <= distance]
            pairs.append(np.column_stack([rows[i, 4], rows[i + k, 4]]))
        a, b = np.concatenate(pairs).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Returns every row's columns but the text, with fingerprint and component_id.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and
    component_id is the smallest doc_id that a row reaches over links, its own
    included. Rows without words have fingerprint 0 and are linked like any
    other. Null doc_ids count only where a group has no other: its
    component_id is null. An empty table gives no row.
    """
    spark = documents.sparkSession
    rows = written(spark, fingerprints(documents.drop("component_id"), shingle), "fingerprints")
    classes = written(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint_classes")
    reached = connected_components(spark, fingerprint_links(classes, distance))
    linked = classes.join(reached, classes.fingerprint == reached.node).select("fingerprint", "root", "least")
    linked = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    alone = classes.join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("least").alias("component_id"))
    return rows.join(linked.union(alone), "fingerprint")


def all_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: doc_id, fingerprint in hexadecimal, component_id."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    groups = near_duplicate_groups(documents)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
