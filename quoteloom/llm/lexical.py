"""Ranked lexical search: the best documents for each query, found without scoring all of them.

A worker gathers the postings of its documents into shards. In a shard, every
query term has a posting list in document order, with each document's impact,
and a sparse table that gives the largest impact of any stretch of the list.
The sum of these maxima bounds the score of all documents in an interval. The
search takes the intervals with the highest bounds first, scores the document
where the strongest term peaks, splits the interval there, and ends where no
bound reaches the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.plans.storage import written

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
SHARD = 2_000_000  # postings in a shard, about
AT_ONCE = 64  # intervals split together
BLOCK = 1 << 22  # bytes of query text that are searched for in one pass
NO_ID = np.iinfo(np.int64).max  # documents without an id come last


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z are made small."""
    return (text or b"").translate(LETTERS).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The queries' rows and terms in blocks of bounded size, one block at a time on the driver."""
    block, size = [], 0
    for row in queries.select("row", F.col("text").cast("string").cast("binary").alias("text")).toLocalIterator():
        block.append((row.row, Counter(terms(row.text))))
        size += len(row.text or b"") + 100
        if size > BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its length in terms, and number and count of each of the given terms that it holds."""
    shipped = documents.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(filter(known.__contains__, words))
                lengths.append(len(words))
                found.append(np.fromiter(map(known.__getitem__, held), np.int32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())], names=["doc_id", "n", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms binary, counts binary")


def document_counts(found: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["term", "n"])

    held = np.zeros(size, np.int64)
    for row in found.select("terms").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row.term] = row.n
    return held


class Shard:
    """Posting lists of some documents, one after the other, and the sparse table over them."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, term: np.ndarray, count: np.ndarray, weights: np.ndarray, documents: int, words: int):
        rank = np.argsort(doc_ids, kind="stable")
        self.doc_ids, place = doc_ids[rank], np.empty(len(rank), np.int64)
        place[rank] = np.arange(len(rank))
        # Integers throughout, as the scores are defined: a length of the average counts 100.
        norm = 75 + (25 * lengths * documents) // max(words, 1)
        count = count.astype(np.int64)
        impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * np.repeat(norm, sizes)))
        keys = term * len(rank) + np.repeat(place, sizes)
        order = np.argsort(keys)
        self.keys, self.impact = np.append(keys[order], np.iinfo(np.int64).max), np.append(impact[order], 0)
        longest = int(np.bincount(term).max()) if len(term) else 1
        levels = int(np.bincount(term).max()).bit_length() if len(term) else 1
        self.peaks = np.empty((levels, len(self.keys)), np.int32)  # level j: where the largest of the 2^j impacts from here on is
        self.peaks[0] = np.arange(len(self.keys))
        for j in range(1, levels):
            left, half = self.peaks[j - 1], 1 << (j - 1)
            right = np.append(left[half:], np.repeat(left[-1], half))
            self.peaks[j] = np.where(self.impact[right] > self.impact[left], right, left)

    def peak(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each stretch of a posting list has its largest impact; an empty one has the added zero's place."""
        level = np.frexp(np.maximum(end - first, 1).astype(float))[1] - 1
        left, right = self.peaks[level, first], self.peaks[level, np.maximum(end - (1 << level), 0)]
        return np.where(end > first, np.where(self.impact[right] > self.impact[left], right, left), len(self.keys) - 1)

    def best(self, term: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best documents whose score is at least ``least``; equal scores by place."""
        size = len(self.doc_ids)
        term, times = term[:, None], times[:, None]
        first = np.searchsorted(self.keys, term * size)
        end = np.searchsorted(self.keys, (term + 1) * size)
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        peaks = self.peak(first, end)
        bounds = (times * self.impact[peaks]).sum(axis=0)
        while len(bounds):
            # The intervals that can still hold one of the k best.
            live = bounds >= least
            first, end, peaks, bounds = first[:, live], end[:, live], peaks[:, live], bounds[live]
            if not len(bounds):
                break
            top = np.argpartition(-bounds, AT_ONCE)[:AT_ONCE] if len(bounds) > AT_ONCE else np.arange(len(bounds))
            a, b, p = first[:, top], end[:, top], peaks[:, top]
            strongest = (times * self.impact[p]).argmax(axis=0)
            split = self.keys[p[strongest, np.arange(len(top))]] % size
            at = np.searchsorted(self.keys, term * size + split)
            held = self.keys[at] == term * size + split
            score = (times * self.impact[at] * held).sum(axis=0)
            places, scores = np.append(places, split), np.append(scores, score)
            order = np.lexsort((places, -scores))[:k]
            places, scores = places[order], scores[order]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
            rest = np.ones(len(bounds), bool)
            rest[top] = False
            new_first, new_end = np.hstack([a, at + held]), np.hstack([at, b])
            new_peaks = self.peak(new_first, new_end)
            first, end = np.hstack([first[:, rest], new_first]), np.hstack([end[:, rest], new_end])
            peaks = np.hstack([peaks[:, rest], new_peaks])
            bounds = np.append(bounds[rest], (times * self.impact[new_peaks]).sum(axis=0))
        keep = scores >= least
        return places[keep], scores[keep]


def _search(found: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """Each shard's best documents for each query: row, doc_id, score."""
    shipped = found.sparkSession.sparkContext.broadcast((queries, weights))

    def answers(held: list[pa.RecordBatch], least: dict[int, int]) -> pa.RecordBatch:
        asked, weight = shipped.value
        table = pa.Table.from_batches(held)
        doc_ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
        parts = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.int32) for c in ("terms", "counts")]
        sizes = np.array([len(x) // 4 for x in table.column("terms").to_pylist()], np.int64)
        shard = Shard(doc_ids, table.column("n").to_numpy(), sizes, parts[0].astype(np.int64), parts[1], weight, documents, words)
        out = []
        for row, term, times in asked:
            places, scores = shard.best(term, times, k, least.get(row, 1))
            if len(scores) == k:
                least[row] = int(scores[-1])  # the task's later shards must reach this one's k-th score
            out.append((np.full(len(places), row), shard.doc_ids[places], scores))
        rows, ids, scores = (np.concatenate(c) for c in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["row", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, least = [], 0, {}
        for batch in batches:
            held.append(batch)
            size += batch.column("terms").nbytes // 4
            if size > SHARD:
                yield answers(held, least)
                held, size = [], 0
        if held:
            yield answers(held, least)

    return found.mapInArrow(run, "row long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Ranks all ``documents`` (doc_id, text) for every row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score: the k best with a score
    above 0, equal scores by ascending doc_id. Scores are BM25 in integers.
    Null and empty texts have no terms and neither find nor are found. Repeated
    rows rank each; documents without an id come last among equals, and an
    empty table gives no row. Other columns don't matter, whatever their names.
    """
    spark = documents.sparkSession
    queries = written(spark, queries.select("item_id", "text", F.monotonically_increasing_id().alias("row")), "search_queries")
    best = []
    for block in query_blocks(queries):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*(held for _, held in block))))}
        found = written(spark, postings(documents, numbers), "search_postings")
        total = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
        held = document_counts(found, len(numbers))
        weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        asked = [(row, np.array([numbers[t] for t in counts], np.int64), np.array(list(counts.values()), np.int64)) for row, counts in block if counts]
        if asked:
            best.append(written(spark, _search(found.where("length(terms) > 0"), asked, weights, total.documents, total.words, k), "search_answers"))
    if not best:
        return queries.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(queries.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
