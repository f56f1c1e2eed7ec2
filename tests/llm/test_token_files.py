"""Huffman codes against Kraft's sum and brute force, and token files against what was written."""

from __future__ import annotations

import heapq

import numpy as np
import pytest
from tokenizers import Tokenizer

from quoteloom.llm import huffman
from quoteloom.llm.token_files import read_token_files, with_starts, write_token_files
from quoteloom.plans.storage import new_output_dir
from tests.llm.test_packing import ODD_TEXTS, WORD_FILE


def plain_huffman_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@pytest.mark.parametrize("seed", range(5))
def test_codes_are_complete_and_cheapest(seed):
    rng = np.random.default_rng(seed)
    counts = (rng.pareto(0.7, 300) * rng.integers(0, 2, 300) * 10).astype(np.int64)
    free, tight = huffman.code_lengths(counts, 40), huffman.code_lengths(counts, 9)
    assert (counts * free).sum() == plain_huffman_cost(counts)
    for lengths, most in ((free, 40), (tight, 9)):
        assert lengths.max() <= most and ((lengths > 0) == (counts > 0)).all()
        assert sum(2.0 ** -int(b) for b in lengths if b) == 1
    assert (counts * tight).sum() >= (counts * free).sum()


def test_streams_come_back():
    rng = np.random.default_rng(3)
    sizes = np.array([1, 700, 0, 256, 257, 9])
    ids = np.minimum(rng.geometric(0.02, sizes.sum()), 999)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1000), 12)
    data, stream_bytes, offsets = huffman.encode(ids, sizes, huffman.canonical_codes(lengths), lengths)
    first = np.cumsum(stream_bytes) - stream_bytes
    table, bits = huffman.decoding_table(lengths)
    for i, size in enumerate(sizes):
        begin = sizes[:i].sum()
        got = huffman.decode(data, offsets[begin : begin + size : 256] + first[i] * 8, np.minimum(256, size - np.arange(0, size, 256)), table, bits)
        assert got.tolist() == ids[begin : begin + size].tolist()


def test_files_give_back_every_document(spark):
    texts = [*ODD_TEXTS, "long " * 150_000]
    rows = [(100 - i if i != 3 else None, text, 5) for i, text in enumerate(texts)] + [(90, "again", 1)]
    folder = new_output_dir(spark, "test_token_files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids int"), folder, WORD_FILE)
    got = with_starts(spark, read_token_files(spark, folder)).orderBy("start").collect()
    plain = Tokenizer.from_file(WORD_FILE)
    want = [(d, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for d, t, _ in rows]
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=key) == sorted(want, key=key)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    start = 0
    for r in got:
        assert r.start == start and r.n_tokens == len(r.ids) // 4
        start += r.n_tokens


def test_no_documents(spark):
    folder = new_output_dir(spark, "test_token_files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, WORD_FILE)
    assert read_token_files(spark, folder).count() == 0
