"""Scores texts by how likely a language model finds them, after learning from the other texts of the corpus.

Spark counts all words. The most frequent have a unit of their own in the
maximum-entropy model, the others share units by their ending; a word's
probability is its unit's, times the word's share of the unit. Training goes
in rounds: every task follows the gradient over its own texts, and the changes
are averaged, each row of weights by how often the tasks used it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.maxent import UNITS, Model, Trainer
from quoteloom.plans.storage import written

END = b""  # no word is empty
ENDINGS = 256
OWN = UNITS - ENDINGS
COMMON = 1 << 17  # words whose counts every worker holds; the others' are joined
HELD = 500_000  # distinct words that a worker counts before it passes them on
ROUNDS = 2
AT_ONCE = 1 << 20  # units that a worker handles together
BLOCK = 1024  # rows of weights sent together


def words_of(text: bytes | None) -> list[bytes]:
    """The text's words between ASCII white space, A-Z made small, and the end."""
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in column ``text`` of bytes."""

    def as_batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > HELD:
                    yield as_batch(counts)
                    counts = Counter()
        yield as_batch(counts)

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame) -> list:
    """The most frequent words and their counts, ``COMMON`` at most: all that reach some count."""
    cuts = sorted({int(2 ** (k / 4)) for k in range(252)})
    reached = counts.agg(*(F.count_if(F.col("n") >= cut) for cut in cuts)).first()
    least = next((cut for cut, words in zip(cuts, reached) if words <= COMMON), None)
    return sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word)) if least else []


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def unit_masses(counts: DataFrame, common: list) -> np.ndarray:
    """Each unit's number of words in training, each word raised by a half; every ending has one unseen word."""
    own = {r.word for r in common[:OWN]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(ENDINGS)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in own:
                    mass[ending(word)] += n + 0.5
        yield pa.RecordBatch.from_arrays([pa.array(range(ENDINGS), pa.int32()), pa.array(mass)], names=["ending", "mass"])

    mass = np.zeros(UNITS)
    mass[: len(own)] = [r.n + 0.5 for r in common[:OWN]]
    mass[OWN:] = 0.5
    for r in counts.mapInArrow(run, "ending int, mass double").groupBy("ending").agg(F.sum("mass").alias("mass")).collect():
        mass[OWN + r.ending] += r.mass
    return mass


def encoded(texts: DataFrame, common: list) -> DataFrame:
    """Each text's units, what its common words add to the sum of log10(count + 0.5), and its other words."""
    shipped = texts.sparkSession.sparkContext.broadcast(({r.word: i for i, r in enumerate(common)}, np.log10([r.n + 0.5 for r in common] + [1.0])))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))
    names = ["row", "n_tokens", "n_common", "common_log", "units", "others"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, logs = shipped.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for text in batch.column(2):
                words = words_of(text.as_py())
                numbers = np.array([number.get(word, -1) for word in words], np.int64)
                units = numbers.copy()
                for i in np.flatnonzero((numbers < 0) | (numbers >= OWN)).tolist():
                    units[i] = OWN + ending(words[i])
                others = Counter(words[i] for i in np.flatnonzero(numbers < 0).tolist())
                rows.append((row, len(words), int((numbers >= 0).sum()), float(logs[numbers[numbers >= 0]].sum()), units.astype("<u2").tobytes(), [{"word": w, "times": n} for w, n in others.items()]))
                row += 1
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, t) for c, t in zip(columns, kinds))], names=["doc_id", "held_out", *names])

    given = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "held_out", "text").mapInArrow(
        run, f"doc_id {given}, held_out boolean, row long, n_tokens long, n_common long, common_log double, units binary, others array<struct<word:binary,times:bigint>>"
    )


def in_groups(units: pa.Array) -> Iterator[list[np.ndarray]]:
    """The texts' units, some texts at a time."""
    group, size = [], 0
    for text in units:
        group.append(np.frombuffer(text.as_buffer(), "<u2"))
        size += len(group[-1])
        if size > AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _sum_of_changes(changes: DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Adds up the tasks' changes of each block of weights, first in 32 shares a block, then all."""
    names = changes.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for layer, block, share, change, used in zip(*(batch.column(k).to_pylist() for k in range(5))):
                used, change = np.frombuffer(used, "f4"), np.frombuffer(change, "f4")
                if (layer, block, share) in totals:
                    totals[layer, block, share][0][:] += change
                    totals[layer, block, share][1][:] += used
                else:
                    totals[layer, block, share] = change.copy(), used.copy()
        rows = [(*key, change.tobytes(), used.tobytes()) for key, (change, used) in totals.items()]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=names)

    for share in (F.col("share") % 32, F.lit(0)):
        changes = changes.withColumn("share", share.cast("int")).repartition("layer", "block", "share").mapInArrow(add, changes.schema)
    return {(r.layer, r.block): (np.frombuffer(r.change, "f4"), np.frombuffer(r.used, "f4")) for r in changes.collect()}


def train_round(model: Model, texts: DataFrame) -> None:
    """Follows the gradient over column ``units`` of ``texts`` in every task at once, and averages the changes."""
    shipped = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = None
        for batch in batches:
            for group in in_groups(batch.column(0)):
                trainer = trainer or Trainer(shipped.value)
                trainer.learn(group)
        rows = []
        for layer, (change, used) in enumerate(trainer.changes() if trainer else []):
            for first in range(0, len(used), BLOCK):
                part = used[first : first + BLOCK].astype("f4")
                if part.any():
                    rows.append((layer, first // BLOCK, TaskContext.get().partitionId(), (change[first : first + BLOCK] * part[:, None]).tobytes(), part.tobytes()))
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["layer", "block", "share", "change", "used"])

    changes = texts.select("units").mapInArrow(learn, "layer int, block int, share int, change binary, used binary")
    for (layer, block), (change, used) in _sum_of_changes(changes).items():
        rows = model.tables[layer][block * BLOCK : (block + 1) * BLOCK]
        rows += change.reshape(rows.shape) / np.maximum(used, 1)[:, None]


def model_scores(model: Model, mass: np.ndarray, texts: DataFrame) -> DataFrame:
    """Adds ``unit_log``: the sum over a text of log10 of each unit's probability over its number of words."""
    shipped = texts.sparkSession.sparkContext.broadcast((model, np.log(np.maximum(mass, 1e-30))))
    kept = [c for c in texts.columns if c != "units"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs = shipped.value
        for batch in batches:
            sums = []
            for group in in_groups(batch.column(batch.num_columns - 1)):
                found = model.score(group) - logs[np.concatenate(group)]
                sums.append(np.add.reduceat(found, np.cumsum([0, *map(len, group[:-1])])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *sums]) / math.log(10))], names=[*kept, "unit_log"])

    return texts.select(*kept, "units").mapInArrow(run, texts.select(*kept, F.lit(0.0).alias("unit_log")).schema)


def score_documents(documents: DataFrame, held_out: str = "held_out", rounds: int = ROUNDS) -> DataFrame:
    """Scores every row of ``documents`` (doc_id, text and the boolean column ``held_out``).

    The model learns from all rows that are not held out. Returns doc_id,
    held_out, n_tokens (words and the end), n_known (those that training has),
    train_tokens, base_score (log10 probability by word counts alone) and
    score (by the model). A null or empty text is its end alone; repeated rows
    count and are scored each; a null ``held_out`` is false. Without any row to
    learn from, all words are unknown alike. An empty table gives no row, and
    other columns don't matter, whatever their names.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.col("text").cast("string").cast("binary").alias("text"))
    counts = written(spark, word_counts(texts.where("not held_out")), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    common = common_words(counts)
    mass = unit_masses(counts, common)
    model = Model(mass, next((i for i, r in enumerate(common[:OWN]) if r.word == END), OWN + ending(END)))
    units = written(spark, encoded(texts, common), "text_units")
    for k in range(rounds):
        train_round(model, units.where(~F.col("held_out") & (F.pmod(F.xxhash64("row"), F.lit(rounds)) == k)))
    others = units.select("row", F.explode("others").alias("other")).select("row", "other.word", "other.times").join(counts, "word")
    others = others.groupBy("row").agg(F.sum("times").alias("n_others"), F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("others_log"))
    scored = model_scores(model, mass, units.drop("others")).join(others, "row", "left")
    known = F.col("n_common") + F.coalesce("n_others", F.lit(0))
    words_log = F.col("common_log") + F.coalesce("others_log", F.lit(0.0)) + (F.col("n_tokens") - known) * math.log10(0.5)
    return scored.select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total.tokens).cast("long").alias("train_tokens"),
        (words_log - F.col("n_tokens") * math.log10(total.tokens + 0.5 * (total.words + 1))).alias("base_score"), (words_log + F.col("unit_log")).alias("score"),
    )


def score_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the whole ``documents`` table; a fifth of it, by the checksum of doc_id, is kept from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1))
