"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from quoteloom.llm import simhash
from quoteloom.llm.components import connected_components


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def near_links(prints, distance):
    return [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ONE two", "É é A\x1fB c\xa0d e\x85f  g\th", "x y z " * 50, "a b c d e f"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_slices_of_long_texts_add_up(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    monkeypatch.setattr(simhash, "SLICE", 64)
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("n", [100, 10**6, 10**10])
def test_parts_follow_the_pigeonhole_principle(n):
    share = np.full(64, 0.5)
    both = np.outer(share, share) * n
    np.fill_diagonal(both, share * n)
    plan = simhash.plan_parts(n, both, 3)
    # Differences beyond what every part allows must add up to more than the distance.
    assert sum(allowed + 1 for _, allowed in plan) == 4
    assert len({bit for part, _ in plan for bit in part}) == sum(len(part) for part, _ in plan)


@pytest.mark.parametrize("bucket", [2048, 16])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng, prints = random.Random(5), set()
    for _ in range(40):  # made-up clusters: chains and balls of close fingerprints
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 60])):
            prints.add(base)
            if rng.random() < 0.5:
                base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            else:
                prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    classes = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(classes).collect()]
    assert roots(prints, links) == roots(prints, near_links(prints, 3))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(200, 200), (301, 300), (302, 301)]
    got = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in roots({x for link in links for x in link}, links).items() if n != 200}


def test_groups_of_odd_documents(spark):
    rng = random.Random(2)
    long = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(99)) for _ in range(400)) for _ in range(3)]
    texts = [None, "", "  ", *long, long[0] + " end", long[0], long[1].upper(), "one", "two words"]
    rows = [(None if i in (1, 9) else 50 - i, t, "x", 7) for i, t in enumerate(texts)] + [(50, None, "x", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string, n long")
    got = sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(frame).collect())
    prints = [plain_fingerprint(r[1]) for r in rows]
    root = roots(set(prints), near_links(sorted(set(prints)), 3))
    least = {}
    for (doc_id, *_), p in zip(rows, prints):
        if doc_id is not None:
            least[root[p]] = min(doc_id, least.get(root[p], doc_id))
    assert got == sorted((str(r[0]), p, least.get(root[p])) for r, p in zip(rows, prints))
    assert simhash.near_duplicate_groups(frame.limit(0)).count() == 0
