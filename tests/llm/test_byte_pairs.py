"""Guess-and-check encoding against the tokenizer library, word by word and over DataFrames."""

from __future__ import annotations

import hashlib
import os
import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteloom.llm.byte_pairs import decode_documents, encode_documents, pair_coder
from quoteloom.llm.tokens import tokenizer_text
from tests.llm.test_packing import ODD_TEXTS

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(BYTE_FILE)
TEXTS = [*ODD_TEXTS, "a  <|endoftext|>  b", "<|endoftext|>", "aaaaaaa aaaa", "  \n\n  x", " " * 5000, "ab" * 9000]


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def test_every_character_is_parted_as_the_library_does():
    coder = pair_coder(tokenizer_text(BYTE_FILE, ""))
    letters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(letters), 2000):
        text = "".join(f"a{c}1{c}. " for c in letters[i : i + 2000])
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == plain_ids(text), hex(ord(letters[i]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=30), st.text("aeinorst ", max_size=60), st.text("a0 \n'", max_size=40)), max_size=8))
def test_random_texts(texts):
    coder = pair_coder(tokenizer_text(BYTE_FILE, ""))
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)
        assert coder.decode(ids) == PLAIN.decode(plain_ids(text), skip_special_tokens=False) == text


def test_broken_ids_decode_as_the_library_does():
    coder = pair_coder(tokenizer_text(BYTE_FILE, ""))
    rng = np.random.default_rng(1)
    for _ in range(300):
        ids = rng.choice([rng.integers(0, 50257), *rng.integers(94, 256, 6)], 9).astype("<u4")
        assert coder.decode(ids.tobytes()) == PLAIN.decode(ids.tolist(), skip_special_tokens=False)


def test_documents(spark):
    rows = [(None if i == 2 else i // 2, text, 1) for i, text in enumerate(TEXTS)]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids int"), BYTE_FILE)
    assert sorted((str(r.doc_id), np.frombuffer(bytes(r.ids), "<u4").tolist()) for r in encoded.collect()) == sorted(
        (str(d), plain_ids(t)) for d, t, _ in rows
    )
    assert sorted((str(r.doc_id), r.text) for r in decode_documents(encoded, BYTE_FILE).collect()) == sorted((str(d), t or "") for d, t, _ in rows)
    digests = {r.decoded_sha256 for r in decode_documents(encoded, BYTE_FILE, digest=True).collect()}
    assert digests == {hashlib.sha256((t or "").encode()).hexdigest() for _, t, _ in rows}
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE).count() == 0
