"""Best-fit packing of documents into token sequences of a fixed capacity.

The packing is planned on the histogram of piece lengths: best-fit
decreasing places runs of equal lengths at once, so planning costs the same
for a thousand documents and for a billion. A document then takes the slot
that the plan holds for its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.llm.tokens import text_encoder, tokenizer_text
from quoteloom.plans.storage import written

CAPACITY = 4096
END_ID = 1


def plan_slots(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of lengths.

    Returns runs, one a row, ordered by length and first rank: length, first
    rank, first sequence, pieces per sequence, offset of the first piece.
    Piece ``k`` of a run lies in sequence ``first + k // per``.
    """
    rooms: list[int] = []  # free tokens that some open sequence has, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put_back(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            per = room // length
            for each, many in ((per, min(count, left // per)), (left % per, 1)):
                if each and many and count and left:
                    runs.append((length, rank, first, each, capacity - room))
                    put_back(room - each * length, first, many)
                    rank, left, first, count = rank + each * many, left - each * many, first + many, count - many
            put_back(room, first, count)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's pieces with their rank among pieces of their length in the same task."""
    encoder_text = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = text_encoder(encoder_text.value), TaskContext.get().partitionId(), {}
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    length = len(part) // 4
                    seen[length] = rank = seen.get(length, -1) + 1
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, rank))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, ARROW)], names=NAMES)

    NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
    ARROW = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Packs whole documents into as few sequences as best-fit decreasing finds.

    A document is its token ids and ``end_id``; only one longer than
    ``capacity`` is cut, into full pieces and a last shorter one. Returns a row
    per piece: doc_id, piece, start and length in the document, ids_crc32,
    sequence_id and offset in the sequence.

    A null or empty text is a document of the end id alone. Repeated rows and
    repeated or null doc_ids are packed row by row. An empty table gives no
    row; columns other than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    pieces = written(spark, token_pieces(documents, tokenizer_text(tokenizer, "word_bpe_49k.json"), capacity, end_id), "packing")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # At most one row for each length up to the capacity.
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_slots(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, per, offsets = plan.value.T
        # Runs are ordered by length, then rank: one search over both.
        step = int(ranks.max(initial=0)) + 1 + max(histogram.values(), default=0)
        keys = lengths * step + ranks
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            run = np.searchsorted(keys, length * step + rank, side="right") - 1
            k = rank - ranks[run]
            sequence, offset = sequences[run] + k // per[run], offsets[run] + k % per[run] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ranked = pieces.join(firsts, ["length", "task"]).select(*names[:5], (F.col("first") + F.col("rank")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
