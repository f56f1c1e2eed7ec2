"""Ranked search against scores of every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quoteloom.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def brute(documents: list[tuple], queries: list[tuple], k: int = 20) -> list[tuple]:
    held = [(doc_id, Counter(TERM.findall((text or "").translate(SMALL)))) for doc_id, text in documents]
    held = [(doc_id, c) for doc_id, c in held if c]
    n, words = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc_id, c in held:
            m = 100 - 25 + (25 * c.total() * n) // words
            score = 0
            for t in TERM.findall((text or "").translate(SMALL)):
                if t in c:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item, i + 1, None if missing else doc_id, -score) for i, (score, missing, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [300, 2_000_000])
def test_same_as_scoring_every_document(spark, monkeypatch, shard):
    """Made-up words with many equal texts, so that scores tie; small shards share the score to beat."""
    monkeypatch.setattr(lexical, "SHARD", shard)
    rng = random.Random(1)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}" + rng.choice(["", "É", " ", "\x1c", "Ab-"])
    documents = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(900)]
    documents += [(1000 + i, documents[i % 3][1]) for i in range(200)]
    documents += [(5000, None), (5001, ""), (5002, "…  !"), (5003, "long " + "w7 w9 " * 200_000), (None, documents[0][1]), (7, documents[7][1])]
    queries = [(i, " ".join(word() for _ in range(rng.randrange(1, 40)))) for i in range(40)]
    queries += [(100, None), (101, "--"), (102, "unheard of"), (None, documents[0][1]), (3, "W7 w7"), (3, "W7 w7")]
    frame = spark.createDataFrame([(*d, 0, "x") for d in documents], "doc_id long, text string, row int, terms string").repartition(3)
    got = lexical.search(frame, spark.createDataFrame(queries, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute(documents, queries)


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK", 150)
    documents = [(i, f"a{i % 5} b{i % 7}") for i in range(50)]
    queries = [(i, f"a{i} b{i}") for i in range(7)]
    got = lexical.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), k=3)
    assert sorted(map(tuple, got.collect()), key=str) == brute(documents, queries, 3)


def test_empty_tables(spark, tmp_path):
    for documents, queries in (([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])):
        got = lexical.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"))
        assert got.count() == 0


def test_benchmark_passages(spark, sf0001):
    got = lexical.search_benchmark(spark, sf0001)
    documents = list(map(tuple, spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()))
    items = list(map(tuple, spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()))
    assert sorted(map(tuple, got.collect()), key=str) == brute(documents, items)
