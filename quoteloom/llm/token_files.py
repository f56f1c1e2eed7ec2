"""Compact binary files of token ids, written and read by Spark jobs.

A folder holds two sets of files. ``code`` has one file: the bits of each
id's Huffman code. ``ids`` has the documents in ascending doc_id order, as
blocks that can be decoded alone:

    HEADER (little-endian): bytes after the header, number of ids, block
    number, flags (1: last block of its document, 2: doc_id is null), doc_id
    bit offset of every 256th id, unsigned 32 bits each
    the ids' codes, highest bit first, filled up to a whole byte
    a line feed

Codes come from the counts of all ids, and no code is longer than 20 bits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.llm import huffman
from quoteloom.llm.tokens import text_encoder, tokenizer_text
from quoteloom.plans.storage import new_output_dir, written

END_ID = 1
HEADER = "<IIIIq"
BLOCK = 1 << 16  # ids in a block at most
AT_ONCE = 1 << 20  # ids or coded bytes that a worker handles together
LAST, NO_ID = 1, 2


def id_blocks(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """The documents' ids in blocks, as 16-bit numbers where the vocabulary allows; row tells documents apart."""
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shipped.value)
        end, kind = np.array([end_id], "<u4").tobytes(), id_type(encoder.vocabulary_size)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                parts = range(0, len(ids), BLOCK)
                rows += [(doc_id, row, len(parts), k, ids[s : s + BLOCK].astype(kind).tobytes()) for k, s in enumerate(parts)]
                row += 1
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                names=["doc_id", "row", "blocks", "block", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        blocks, "doc_id long, row long, blocks int, block int, ids binary"
    )


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def count_ids(blocks: DataFrame, vocabulary_size: int) -> np.ndarray:
    """How often each id occurs in all blocks: at most one row an id reaches the driver."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(vocabulary_size, np.int64), [], 0
        for batch in batches:
            for ids in batch.column(0):
                held.append(ids.as_buffer())
                size += len(held[-1])
                if size > AT_ONCE:
                    counts += np.bincount(np.frombuffer(b"".join(held), id_type(vocabulary_size)), minlength=vocabulary_size)
                    held, size = [], 0
        counts += np.bincount(np.frombuffer(b"".join(held), id_type(vocabulary_size)), minlength=vocabulary_size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    counts = np.zeros(vocabulary_size, np.int64)
    for row in blocks.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def coded_blocks(blocks: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Each block as the bytes that the file holds."""
    shipped = blocks.sparkSession.sparkContext.broadcast(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shipped.value
        codes, kind = huffman.canonical_codes(bits), id_type(len(bits))
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), kind) for x in batch.column(4)]
            sizes = np.array([len(x) for x in ids], np.int64)
            groups = np.cumsum(sizes) // AT_ONCE
            for group in np.unique(groups):
                rows = np.flatnonzero(groups == group)
                data, stream_bytes, offsets = huffman.encode(np.concatenate([ids[i] for i in rows]), sizes[rows], codes, bits)
                framed, byte, token = [], 0, 0
                for i, length in zip(rows, stream_bytes):
                    doc_id, blocks_, block = (batch.column(k)[i].as_py() for k in (0, 2, 3))
                    marks = offsets[token : token + sizes[i] : huffman.EVERY].astype("<u4").tobytes()
                    body = marks + data[byte : byte + length].tobytes() + b"\n"
                    flags = LAST * (block + 1 == blocks_) + NO_ID * (doc_id is None)
                    framed.append(struct.pack(HEADER, len(body), sizes[i], block, flags, doc_id or 0) + body)
                    byte, token = byte + length, token + sizes[i]
                part = batch.slice(int(rows[0]), len(rows))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], part.column(3), pa.array(framed, pa.binary())], names=["doc_id", "row", "block", "framed"])

    return blocks.select("doc_id", "row", "blocks", "block", "ids").mapInArrow(code, "doc_id long, row long, block int, framed binary")


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Writes every document's ids and ``end_id`` to ``folder``, in ascending doc_id order.

    Null doc_ids come first; rows that share a doc_id follow each other. A null
    or empty text is the end id alone. ``folder`` must not exist.
    """
    spark = documents.sparkSession
    tokenizer_json = tokenizer_text(tokenizer, "word_bpe_49k.json")
    blocks = written(spark, id_blocks(documents, tokenizer_json, end_id), "token_ids")
    lengths = huffman.code_lengths(count_ids(blocks, text_encoder(tokenizer_json).vocabulary_size))
    as_text = lambda column: column.cast("string").alias("value")  # the text writer copies bytes as they are
    code = spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary")
    code.select(as_text(F.col("lengths"))).write.text(f"{folder}/code")
    # Ordered before coding: finding the ranges' limits runs everything below it once more.
    ordered = coded_blocks(blocks.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row", "block"), lengths)
    # A block ends with the line feed that the writer adds.
    ordered.select(as_text(F.expr("substring(framed, 1, length(framed) - 1)"))).write.text(f"{folder}/ids")


def read_token_files(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """Reads a folder of token files: file, place in it, doc_id, n_tokens, and ids.

    ids are little-endian unsigned 32-bit numbers; with ``digest``, ids_crc32
    stands in their stead, for checks that need not move the ids.
    """
    lengths = spark.read.format("binaryFile").load(f"{folder}/code").where("length > 0").select("content").first()[0]
    shipped = spark.sparkContext.broadcast(np.frombuffer(bytes(lengths)[:-1], np.uint8))

    def documents(content: memoryview) -> Iterator[tuple]:
        table, bits = huffman.decoding_table(shipped.value)
        at, place, crc, size, kept = 0, 0, 0, 0, []
        while at < len(content):
            heads, starts, sizes, first = [], [], [], at
            while at < len(content) and at - first < AT_ONCE:
                length, n, _, flags, doc_id = struct.unpack_from(HEADER, content, at)
                marks = -(-n // huffman.EVERY)
                at += struct.calcsize(HEADER)
                starts.append(np.frombuffer(content, "<u4", marks, at) + (at + 4 * marks - first) * 8)
                sizes.append(np.minimum(huffman.EVERY, n - huffman.EVERY * np.arange(marks)))
                heads.append((n, flags, doc_id))
                at += length
            ids = huffman.decode(np.frombuffer(content[first:at], np.uint8), np.concatenate(starts), np.concatenate(sizes), table, bits)
            token = 0
            for n, flags, doc_id in heads:
                data = ids[token : token + n].astype("<u4").tobytes()
                token, size = token + n, size + n
                if digest:
                    crc = zlib.crc32(data, crc)
                else:
                    kept.append(data)
                if flags & LAST:
                    yield place, None if flags & NO_ID else doc_id, size, crc if digest else b"".join(kept)
                    place, crc, size, kept = place + 1, 0, 0, []

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for row in documents(memoryview(content.as_buffer())):
                    rows.append(row)
                    held += 100 if digest else row[2] * 4
                    if held > 16 * AT_ONCE:
                        yield as_batch(file, rows)
                        rows, held = [], 0
                yield as_batch(file, rows)

    def as_batch(file: int, rows: list[tuple]) -> pa.RecordBatch:
        columns = [[file] * len(rows), *(zip(*rows) if rows else [[]] * 4)]
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64() if digest else pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    names = ["file", "place", "doc_id", "n_tokens", "ids_crc32" if digest else "ids"]
    files = spark.read.format("binaryFile").load(f"{folder}/ids")
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    return files.select(number.alias("file"), "content").mapInArrow(
        read, f"file int, place long, doc_id long, n_tokens long, {'ids_crc32 long' if digest else 'ids binary'}"
    )


def with_starts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Adds ``start``: the ids of all documents before this one, over all files.

    Sums within a file and over files are taken apart, so no task orders all documents.
    """
    documents = written(spark, documents, "token_files_read")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    before = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    within = documents.withColumn("within", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return within.join(files, "file").withColumn("start", F.col("first") + F.col("within"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the whole ``documents`` table as token files and reports what they hold: doc_id, start, n_tokens, ids_crc32."""
    folder = new_output_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    return with_starts(spark, read_token_files(spark, folder, digest=True)).select("doc_id", "start", "n_tokens", "ids_crc32")
