"""Token ids of whole texts by a public tokenizer file.

Words repeat across documents, so a worker encodes each distinct run of
characters between blanks once and keeps its ids, and each plain word in it
once whatever its case or the signs after it. That is exact only for a
tokenizer that drops white space and parts letters from signs; a few probes
tell, and other tokenizers are given the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np

CACHE_BYTES = 100_000_000  # of each of a Python worker's dictionaries
ENTRY_BYTES = 200  # what a dictionary entry takes besides its characters and ids
#: Letters that have one lower-case form and never combine, then ASCII signs and digits.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~]*)")


def tokenizer_text(path: str | None, name: str) -> str:
    """The tokenizer file's contents, to be shipped to workers (a vocabulary file has a fixed size).

    ``path`` is the file; without it, ``name`` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Found(dict):
    """Remembers what ``find`` gives for a text, and forgets all when it grows too large."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find, self.size = find, 0

    def __missing__(self, text: str) -> bytes:
        ids = self.find(text)
        if self.size > CACHE_BYTES:
            self.clear()
            self.size = 0
        self[text] = ids
        self.size += len(text) + len(ids) + ENTRY_BYTES
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without truncation, padding or added tokens."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        probe = ["Word", "next,", "3", "(x)", "Élan-"]
        self.drops_blanks = all(self._ids(blank.join(probe)) == b"".join(map(self._ids, probe)) for blank in (" ", "  ", "\n"))
        self.in_byte_letters = str.maketrans({byte: letter for byte, letter in enumerate(byte_letters())})
        self.splits_signs = all(self._ids(f"{w}{s}") == self._letters(w.lower()) + self._ids(s) for w in ("Word", "Élan") for s in ("", ",", "-3)"))
        western = list(map(chr, range(33, 256)))
        self.ignores_case = self.splits_signs and all(self._ids(c) == self._ids(c.lower()) for c in western)
        self.letters, self.signs = Found(self._letters), Found(self._ids)
        self.words = Found(self._word if self.splits_signs else self._ids)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, letters: str) -> bytes:
        """A lower-case word's ids, without the normalising and splitting that it doesn't need."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.in_byte_letters)
        tokens = self.tokenizer.model.tokenize(letters)
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self._ids(word)
        letters, signs = plain.groups()
        return self.letters[letters.lower()] + self.signs[signs] if signs else self.letters[letters.lower()]

    def encode(self, text: str) -> bytes:
        if not self.drops_blanks:
            return self._ids(text)
        if self.ignores_case and is_western(text):
            text = text.lower()  # fewer words to find
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def is_western(text: str) -> bool:
    """Whether all characters lie before U+0100; these have small forms of one character."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process and tokenizer; it outlives a task where workers are reused."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer_json)
