"""Byte-pair encoding by guess and check, and decoding.

The longest vocabulary entries from left to right are a quick guess at a
word's tokens. The guess is right exactly when no merge would ever cross the
border of two neighbours, which array operations test for all distinct
neighbours of many words at once. Only words with a border that fails are
merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.tokens import byte_letters, tokenizer_text

#: How byte-level vocabularies part a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHE_BYTES = 120_000_000  # of kept words and ids per Python worker
ENTRY_BYTES = 200
AT_ONCE = 2_000_000  # characters whose words are guessed and checked together
NEVER = np.iinfo(np.int64).max


class PairCoder:
    """Encodes and decodes with a byte-level vocabulary and its merges, as tokenizer files hold them."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        as_bytes = {token: bytes(byte_of[c] for c in token) for token in model["vocab"] if all(c in byte_of for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes[token]: i for token, i in model["vocab"].items() if token in as_bytes and token not in self.special}
        self.longest = max(map(len, self.ids))
        self.width = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.text_of = [b""] * self.width
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.text_of[i] = token
        # For a token that merging makes: the merge's place, and its two parts.
        self.made, self.left, self.right = np.full(self.width, -1), np.full(self.width, -1), np.full(self.width, -1)
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (model["vocab"][x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[self.text_of[a] + self.text_of[b]]
            self.merges.setdefault(a * self.width + b, (rank, whole))
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = rank, a, b
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.ranks = np.array([self.merges[pair][0] for pair in self.pairs.tolist()], np.int64)
        self.sound: dict[int, bool] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(WORDS)
        self.known, self.size = {}, 0

    def guess(self, word: bytes) -> list[int]:
        """The longest entry at each place, from left to right."""
        out, at = [], 0
        while at < len(word):
            end = min(len(word), at + self.longest)
            while word[at:end] not in self.ids:
                end -= 1
            out.append(self.ids[word[at:end]])
            at = end
        return out

    def borders_hold(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Whether merging ``left + right`` keeps the two apart.

        Next to the border lie, over time, the last parts of ``left`` and the
        first parts of ``right``, each until the merge that takes it in. A
        merge of two of them crosses the border if it comes before both of
        those; of equal merges the leftmost comes first.
        """
        holds = np.ones(len(lefts), bool)
        x, x_until, of = lefts, np.full(len(lefts), NEVER), np.arange(len(lefts))
        while len(of):
            y, y_until, rows = rights[of], np.full(len(of), NEVER), np.arange(len(of))
            while len(rows):
                pair = x[rows] * self.width + y
                at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
                rank = np.where(self.pairs[at] == pair, self.ranks[at], NEVER)
                holds[of[rows[(rank < x_until[rows]) & (rank <= y_until) & (rank < NEVER)]]] = False
                deeper = self.left[y] >= 0
                y_until, y, rows = self.made[y][deeper], self.left[y][deeper], rows[deeper]
            deeper = (self.right[x] >= 0) & holds[of]
            x_until, x, of = self.made[x][deeper], self.right[x][deeper], of[deeper]
        return holds

    def merge(self, word: bytes) -> list[int]:
        """Merges step by step: always the earliest merge, leftmost first."""
        tokens: list[int | None] = [self.ids[word[i : i + 1]] for i in range(len(word))]
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(tokens) and (found := self.merges.get(tokens[i] * self.width + tokens[j])):
                heapq.heappush(queue, (found[0], i, found[1], tokens[i], tokens[j]))

        for i in range(len(tokens) - 1):
            offer(i, i + 1)
        while queue:
            _, i, whole, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = whole, None, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [token for token in tokens if token is not None]

    def is_sound(self, token: int) -> bool:
        """Whether merging a token's own bytes gives that token; the check of borders builds on it."""
        if token not in self.sound:
            self.sound[token] = self.merge(self.text_of[token]) == [token]
        return self.sound[token]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        texts = [word.encode() for word in words]
        guesses = [self.guess(text) for text in texts]
        sizes = np.array([len(g) for g in guesses], np.int64)
        tokens = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        word_of = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(word_of[:-1] == word_of[1:])
        pairs, where = np.unique(tokens[inner] * self.width + tokens[inner + 1], return_inverse=True)
        right = np.ones(len(words), bool)
        right[word_of[inner[~self.borders_hold(pairs // self.width, pairs % self.width)[where]]]] = False
        unsound = [t for t in np.unique(tokens).tolist() if not self.is_sound(t)]
        right[word_of[np.isin(tokens, unsound)]] = False
        for text, guess, good in zip(texts, guesses, right):
            yield np.array(guess if good else self.merge(text), "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; texts may hold special tokens."""
        if self.size > CACHE_BYTES:
            self.known, self.size = {}, 0
        parted = [self.part(text) for text in texts]
        new = list(set().union(*parted).difference(self.known))
        for word, ids in zip(new, self.encode_words(new)):
            self.known[word] = ids
            self.size += len(word) + len(ids) + ENTRY_BYTES
        return [b"".join(map(self.known.__getitem__, words)) for words in parted]

    def part(self, text: str) -> list[str]:
        if not self.split_special or not any(token in text for token in self.special):
            return self.words.findall(text)
        self.known |= {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}
        return [w for part in self.split_special.split(text) for w in ([part] if part in self.special else self.words.findall(part))]

    def decode(self, ids: bytes) -> str:
        """The ids' text, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pair_coder(tokenizer_json: str) -> PairCoder:
    """One coder per worker process and vocabulary."""
    return PairCoder(tokenizer_json)


def _in_groups(texts: Iterator[str]) -> Iterator[list[str]]:
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held > AT_ONCE:
            yield group
            group, held = [], 0
    yield group


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Returns doc_id and ids (little-endian unsigned 32-bit numbers) of every whole text.

    A null or empty text has no ids. Repeated rows stay, an empty table gives
    no row, and columns other than doc_id and text are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer, "byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pair_coder(shipped.value)
        for batch in batches:
            at = 0
            for group in _in_groups(text.as_py() or "" for text in batch.column(1)):
                ids = pa.array(coder.encode(group), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), ids], names=["doc_id", "ids"])
                at += len(group)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None, digest: bool = False) -> DataFrame:
    """Returns doc_id and text for rows of doc_id and ids; null ids give an empty text.

    With ``digest``: doc_id, n_tokens, ids_sha256 and decoded_sha256 instead,
    for comparing two encodings without moving their texts.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer, "byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pair_coder(shipped.value)
        for batch in batches:
            rows = []
            for ids in batch.column(1):
                ids = ids.as_py() or b""
                text = coder.decode(ids)
                rows.append((len(ids) // 4, *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode()))) if digest else (text,))
            columns = [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digest else ["doc_id", "text"]
    kinds = [pa.int64(), pa.string(), pa.string()] if digest else [pa.string()]
    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "doc_id long, text string"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes the whole ``documents`` table; digests of ids and texts tell whether both sides agree."""
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return decode_documents(encoded, digest=True)
