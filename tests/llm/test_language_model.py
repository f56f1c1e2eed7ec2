"""Base scores against plain counting; the model's by what it learns and by adding up to one."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quoteloom.llm import language_model, maxent

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def base_scores(documents: list[tuple]) -> dict:
    tokens = {i: WORD.findall((text or "").translate(SMALL)) + [None] for i, text in documents}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(t for i, words in tokens.items() if not held[i] for t in words)
    n, v = counts.total(), len(counts)
    return {i: (held[i], len(t), sum(w in counts for w in t), n, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)) for i, t in tokens.items()}


def made_up(n: int) -> list[tuple]:
    """Two made-up languages, each with words of its own, so that a word tells much about the next."""
    rng = random.Random(3)
    words = [[f"{p}{k}" for k in range(300)] for p in ("ba", "Zu")]
    return [(i, " ".join(rng.choices(words[i % 2], weights=[1 / (k + 1) for k in range(300)], k=rng.randrange(5, 80)))) for i in range(n)]


@pytest.mark.parametrize("common", [20, 1 << 17])
def test_scores(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    documents = made_up(1500) + [(2000, None), (2001, ""), (2002, "  \n"), (2003, "a b \x1c É É\x85x"), (2004, "Ba1 " * 200_000), (2005, "unheard of")]
    frame = spark.createDataFrame([(*d, 7, "x") for d in documents], "doc_id long, text string, n long, units string")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = language_model.score_all_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows, want = {r.doc_id: r for r in got.collect()}, base_scores(documents)
    assert rows.keys() == want.keys()
    for i, r in rows.items():
        assert tuple(r[1:5]) == want[i][:4] and r.base_score == pytest.approx(want[i][4], rel=1e-9)
    unseen = [r for i, r in rows.items() if r.held_out and i < 1500]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    if common > 20:
        assert gain > 0.15  # telling the two languages apart gives log10(2) = 0.3 at most
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows.values())


def test_real_documents_score_better_than_by_counts(spark, sf001):
    unseen = language_model.score_all_documents(spark, sf001).where("held_out").agg({"score": "sum", "base_score": "sum", "n_tokens": "sum"}).first()
    assert (unseen["sum(score)"] - unseen["sum(base_score)"]) / unseen["sum(n_tokens)"] > 0.05


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(0)
    model = maxent.Model(rng.random(maxent.UNITS), 5)
    trainer = maxent.Trainer(model)
    trainer.learn([rng.integers(0, 50, 3000)])
    every = [np.array([3, 4, unit]) for unit in range(maxent.UNITS)]
    assert np.exp(trainer.model.score(every)[2::3]).sum() == pytest.approx(1, abs=1e-3)
    assert not any(table.any() for table in model.tables)


def test_odd_tables(spark):
    schema = "doc_id long, text string, held_out boolean"
    assert language_model.score_documents(spark.createDataFrame([], schema)).count() == 0
    nothing_learned = language_model.score_documents(spark.createDataFrame([(1, "a b", True)], schema)).first()
    assert tuple(nothing_learned[:6]) == (1, True, 3, 0, 0, 0.0)
    twice = language_model.score_documents(spark.createDataFrame([(None, "a b", None)] * 2, schema)).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].n_known == 3
