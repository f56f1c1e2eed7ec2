"""Packing against the tokenizer itself and against best-fit decreasing over single pieces."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quoteloom.llm.packing import pack_documents, plan_slots
from quoteloom.llm.tokens import text_encoder, tokenizer_text

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\n", "Ünïcode café été  İstanbul ΑΣ ς", "a\tb\x1cc\x85d e f　g",
    "x<|endoftext|> y <|startoftext|>", "don't we'll 12345 !!?", "日本語 テキスト 👍🏽 text", "word " * 9000, "z" * 30000,
    "tab\r\nline sep ́lone mark", "same text", "same text",
]


def test_word_cache_gives_the_tokenizers_ids():
    encoder, plain = text_encoder(tokenizer_text(WORD_FILE, "")), Tokenizer.from_file(WORD_FILE)
    assert encoder.drops_blanks
    for text in ODD_TEXTS:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fit = min((r for r in rooms if r >= length), default=None)
        if fit is None:
            rooms.append(capacity - length)
        else:
            rooms[rooms.index(fit)] -= length
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_over_single_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 50, 400])
    lengths = [min(capacity, int(rng.expovariate(4 / capacity)) + 1) for _ in range(700)]
    used = defaultdict(list)
    histogram = Counter(lengths)
    plan = plan_slots(histogram, capacity)
    for i, (length, rank, first, per, offset) in enumerate(plan):
        last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else histogram[length]
        for k in range(last - rank):
            used[first + k // per].append((offset + k % per * length, length))
    assert sum(map(len, used.values())) == len(lengths)
    for slots in used.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(used) == best_fit_decreasing(lengths, capacity)


def test_packs_odd_documents(spark):
    rows = [(i if i != 3 else None, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(1, "", "x")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, sequence_id string"), WORD_FILE).collect()
    plain = Tokenizer.from_file(WORD_FILE)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], "<u4")
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORD_FILE).count() == 0
