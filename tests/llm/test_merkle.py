"""Manifests against trees hashed node by node in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from quoteloom.llm.merkle import FIELDS, tamper_check

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, size int"


def H(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return H("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node, and for each node the siblings left and right of its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 16
            ways[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
            at[i] = place // 16
        nodes = [H("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def expected(rows: list[dict]) -> set[tuple]:
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: r["doc_id"])
        trees[name] = climb([leaf_of(r) for r in sources[name]])
    root, above = climb([trees[name][0] for name in names])
    out = set()
    for name, upper in zip(names, above):
        for row, way in zip(sources[name], trees[name][1]):
            node, beside = leaf_of(row), way + upper
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"] is not None:
                node = leaf_of(row | {"text": row["text"].translate({c: c + 32 for c in range(65, 91)})})
            for left, right in beside:
                node = H(left + node + right)
            out.add((row["doc_id"], leaf_of(row), trees[name][0], root, H("".join(a + b for a, b in beside)), node, node == root))
    return out


def check(spark, folder, rows: list[dict]):
    frame = spark.createDataFrame([tuple(r[k] for k in (*FIELDS[:1], "source", "lang", "n_chars", "text")) + ("x", 1) for r in rows], SCHEMA)
    frame.repartition(3).write.parquet(f"{folder}/documents.parquet")
    got = tamper_check(spark, str(folder))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(rows) and set(got) == (expected(rows) if rows else set())


def made_up(i: int, source: str | None) -> dict:
    return {"doc_id": i * 3, "source": source, "lang": None if i % 7 == 0 else "en", "n_chars": i, "text": None if i % 11 == 0 else "" if i % 13 == 0 else f"Text É {i}"}


def test_sources_of_all_heights(spark, tmp_path):
    """A source with two stored levels above its leaves, others with 1, 16, 17 and 256 leaves, and 30 sources in all."""
    sizes = {None: 17, "": 1, "b": 16, "a": 256, "é": 4200, "Z": 257, **{f"s{k}": 1 + k % 3 for k in range(24)}}
    names = [name for name, n in sizes.items() for _ in range(n)]
    check(spark, tmp_path, [made_up(i, name) for i, name in enumerate(names)])


def test_single_rows_and_empty_tables(spark, tmp_path):
    check(spark, tmp_path / "one", [made_up(0, None)])
    check(spark, tmp_path / "long", [made_up(0, "a"), made_up(1, "a") | {"text": "Aé" * 500_000}])
    check(spark, tmp_path / "none", [])


def test_repeated_rows_without_ids(spark, tmp_path):
    rows = [(None, "a", "en", 1, "Same", "x", 1)] * 3 + [(5, "a", "en", 1, "Same", "x", 1)] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = tamper_check(spark, str(tmp_path)).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.verified for r in got if r.doc_id is None)
