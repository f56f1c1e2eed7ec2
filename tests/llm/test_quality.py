"""Text counts against plain loops, and outliers on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.quality import judge_documents, repeated_words, text_counts


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("ab \n", max_size=200), st.text("é#\x1f\x0b\x85 \nA|", max_size=80)))
def test_counts(text):
    assert text_counts(text)[:5] == plain_counts(text)


@pytest.mark.parametrize("text", ["", "a b c d", "a b c d e", "x " * 40, "a b c d e f a b c d e g a b c d"])
def test_repeats(text):
    assert repeated_words(text.encode().split()) == plain_counts(text)[4]


def test_outliers_go_and_clean_documents_stay(spark):
    rng, rows = random.Random(4), []
    for i in range(600):
        words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 300))]
        junk = i % 10 == 3  # made up: every word trails signs
        rows.append((i, " ".join(w + "$$$" * junk for w in words), rng.choice(["en", None]), "a", junk))
    rows += [(None, None, "en", "a", True), (9001, "", None, None, True), (9002, "few words", "en", "b", True), (9003, "a lone but long enough text without any group around it", "xx", "b", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept boolean")
    junk = {r[0]: r[4] for r in rows}
    got = judge_documents(frame).collect()
    assert len(got) == len(rows)
    assert all(r.kept != junk[r.doc_id] for r in got)
    assert Counter((r.doc_id, r.lang, r.source) for r in got) == Counter((r[0], r[2], r[3]) for r in rows)
    assert judge_documents(frame.limit(0)).count() == 0


def test_outliers_of_small_sources_go(spark):
    rng, rows = random.Random(5), []
    for i in range(600):
        words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 300))]
        junk = i % 10 == 3  # made up: every word trails signs
        lang = "en" if i % 20 < 16 else f"rare{i % 40}"  # 480 documents, and languages of 15 each
        rows.append((i, " ".join(w + "$$$" * junk for w in words), lang, f"site{i // 20}", not junk))
    rows += [(600 + i, rows[0][1] if i else rows[3][1], f"lone{i}", None, i > 0) for i in range(2)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good boolean")).collect()
    assert len(got) == len(rows)
    assert [r.doc_id for r in got if r.kept != r.good] == []
