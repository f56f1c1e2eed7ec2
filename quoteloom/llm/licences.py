"""Licence notices in texts, found by their rarest words and checked at their place.

The index holds each notice's words that the fewest documents contain, with
their positions. Where a text has such words at the same distances, the
notice may stand there; its key phrases and most of its words must follow.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that stand one after another, and the label that they prove.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
_LATER = "as published by the free software foundation either version 3 of the license or at your option any later version"
#: Label, notice, and the phrases in it, parted by |, without which it is another one. Short notices hold no words beside these, as headings have no lead-in.
NOTICES = [
    ("agpl-3.0", "gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("agpl-3.0-or-later", f"gnu affero general public license {_LATER}", "gnu affero general public license as published | version 3 of the license or"),
    ("apache-2.0", "apache license version 2.0", "apache license version 2 0"),
    ("apache-2.0", 'licensed under the apache license version 2.0 (the "license") you may not use this file except in compliance with the license', "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("cc-by-4.0", "creative commons attribution 4.0", "creative commons attribution 4 0"),
    ("cc-by-nc-4.0", "cc by-nc 4.0", "cc by nc 4 0"),
    ("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3.0-or-later", f"gnu general public license {_LATER}", "gnu general public license as published | version 3 of the license or"),
    ("lgpl-3.0", "gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("lgpl-3.0-or-later", f"gnu lesser general public license {_LATER}", "gnu lesser general public license as published | version 3 of the license or"),
    ("mit", "mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mpl-2.0", "mozilla public license v 2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license version 2.0", "mozilla public license version 2 0"),
]
RARE = 3  # indexed words of a notice
IN_PLACE = 2  # of them that must agree on where it starts
LEAST_SHARE = 0.7  # of a notice's words that must be at their place
#: Digits and small letters stay, capitals become small, other ASCII characters part words.
LETTERS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def places(words: list[bytes], phrase: list[bytes], known: set[bytes]) -> list[int]:
    """Where the phrase's words stand one after another."""
    found, at = [], -1
    if known.issuperset(phrase):
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                found.append(at)
    return found


class NoticeIndex:
    """Positions of every notice's rarest words, by the number of documents that hold each word."""

    def __init__(self, notices: list[tuple[str, str, str]], documents_with: dict[bytes, int]):
        self.notices = [(label, words_of(text), [words_of(key) for key in keys.split("|")]) for label, text, keys in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, words, _) in enumerate(self.notices):
            for word in sorted(set(words), key=lambda w: (documents_with.get(w, 0), w))[:RARE]:
                self.postings[word] += [(i, at) for at, other in enumerate(words) if other == word]

    def find(self, words: list[bytes], known: set[bytes]) -> dict[str, float]:
        """Each notice label that the text proves, with the share of its words found in place."""
        agree: Counter[tuple[int, int]] = Counter()
        rare = known & self.postings.keys()
        if len(rare) >= IN_PLACE:
            for at, word in enumerate(words):
                if word in rare:
                    agree.update((i, at - offset) for i, offset in self.postings[word])
        found: dict[str, float] = {}
        for (i, start), votes in agree.items():
            label, notice, keys = self.notices[i]
            if votes >= IN_PLACE:
                here = words[max(0, start) : start + len(notice)]
                share = sum(a == b for a, b in zip(here, notice[max(0, -start) :])) / len(notice)
                if share >= LEAST_SHARE and all(places(here, key, set(here)) for key in keys):
                    found[label] = max(share, found.get(label, 0.0))
        return found


def documents_with_words(documents: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each word of a vocabulary of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word.encode(): row.n for row in counts.collect()}


def scan_licences(documents: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Returns a row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of all ``phrases``; first_word and last_word are
    the smallest and largest of their starts, null without any. labels adds
    those of ``notices``. score is the share of the best notice's words found
    in place, 0.5 for a phrase alone, else 0. A null or empty text has no words
    and no labels; repeated rows stay; an empty table gives no row.
    """
    counts = documents_with_words(documents, {w for _, text, _ in notices for w in words_of(text)})
    base = [(words_of(phrase), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, counts)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                known = set(words)
                starts = [(label, places(words, phrase, known)) for phrase, label in base]
                all_ = [at for _, found in starts for at in found]
                proven = {label for label, found in starts if found}
                more = index.find(words, known)
                score = max(more.values(), default=0.5 if proven else 0.0)
                rows.append((len(words), len(all_), min(all_, default=None), max(all_, default=None), ",".join(sorted(proven)), ",".join(sorted(proven | more.keys())), score))
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))], names=names)

    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)


def scan_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of the whole ``documents`` table."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
