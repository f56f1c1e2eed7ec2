"""Secrets: held-out accuracy on labelled findings, redaction, and the corpus pipeline."""

from __future__ import annotations

import random

import pytest

from quoteloom.llm.secrets import MARK, redact_secrets, scan_secrets

# All credentials and texts here are made up by the test.
HEX, UPPER, WORDS = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ["river", "window", "garden", "paper", "yellow", "morning"]


def made_up(rng, secret):
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    if secret:
        return rng.choice([("login", "password=", draw(HEX, 18) + "7a"), ("set", 'token = "', draw(HEX, 40)), ("with", " ", "AKIA" + draw(UPPER, 16))])
    return rng.choice([("order", " ", draw("0123456789", 16)), ("see", "/", "-".join(rng.choices(WORDS, k=3)) + "-2"), ("the", " id=", "_".join(rng.choices(WORDS, k=3)))])


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i % 2, *made_up(rng, i % 2)) for i in range(1200)]
    train = spark.createDataFrame([(v, f"some {w} {s}", " after", "src", y) for y, w, s, v in rows[:800]], "value string, before string, after string, path string, label int")
    test = [(i, f"A text some {w} {s}{v} after it", "src", y) for i, (y, w, s, v) in enumerate(rows[800:])]
    found = {r.doc_id: r.is_secret for r in scan_secrets(spark.createDataFrame(test, "doc_id long, text string, source string, start long"), train).collect()}
    right = sum(found.get(i, False) == bool(y) for i, *_, y in test)
    assert right / len(test) > 0.95


def test_redaction_of_odd_rows(spark):
    rng = random.Random(2)
    rows = [(None, None, 1), (2, "", 1), (2, "", 1)] + [(i, f"word {w} {s}{v} end {s}{v}", 1) for i, (w, s, v) in enumerate((made_up(rng, i % 2) for i in range(200)), 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, path long")
    out = redact_secrets(frame)
    assert out.columns == frame.columns
    got = out.collect()
    assert len(got) == len(rows) and [r.text for r in got if r.doc_id in (None, 2)] == [None, "", ""]
    assert all(("AKIA" not in r.text and "password=" + MARK in r.text or "password" not in r.text) for r in got if r.text)
    assert redact_secrets(frame.limit(0)).count() == 0 and scan_secrets(frame.limit(0)).count() == 0


def test_few_credentials_among_many_harmless_values(spark):
    rng = random.Random(3)
    slug = lambda: "-".join("".join(rng.choices(UPPER.lower(), k=rng.randint(3, 9))) for _ in range(3)) + "-2"
    rows = [(i, " ".join("/" + slug() for _ in range(20)) + " end") for i in range(400)]
    secrets = {7: "AKIA" + "Q3XZ" * 4, 90: "9f" + "7c01be" * 5, 222: "c4" + "08de9a" * 5}
    rows = [(i, f"{text} password={secrets[i]} end" if i in secrets else text) for i, text in rows]
    got = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string"), sample=200).collect()}
    assert not [i for i, value in secrets.items() if value in got[i]]
    assert sum(MARK in text for text in got.values()) < 10


@pytest.mark.parametrize("source", ["latest-news", "contest", "samples", "test"])
def test_credentials_count_in_any_source(spark, source):
    rng = random.Random(4)
    rows = [(i, f"word {w} {s}{v} end", source, v if i % 2 else None) for i, (w, s, v) in enumerate(made_up(rng, i % 2) for i in range(300))]
    got = redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string, secret string")).collect()
    assert not [r.text for r in got if r.secret and r.secret in r.text]


def test_named_values_of_any_length_and_signs(spark):
    rng = random.Random(5)
    rows = [(i, f"word {w} {s}{v} end", None) for i, (w, s, v) in enumerate(made_up(rng, i % 2) for i in range(300))]
    named = [
        ("password: {} end", "letmein99"), ("password = {} end", "correcthorsebattery"), ("pwd={}", "p@ss!w0rd#x"), ('"secret": "{}", end', "two words & 1 sign"),
        ("token = '{}' end", "k9!"), ('API_KEY="{}"', "a/b@c$d"), ("password={}\nend", "pa\"ss'word1"),
    ]
    rows += [(1000 + i, "some text " + form.format(value), value) for i, (form, value) in enumerate(named)]
    rows += [(2000, "the secret: the garden is in the garden", None)]
    got = {r.doc_id: r for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, secret string")).collect()}
    assert [got[1000 + i].text for i in range(len(named))] == ["some text " + form.format(MARK) for form, _ in named]
    assert got[2000].text == rows[-1][1]


def test_pipeline(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, None, None, None, None)], docs.schema))
    good = pipeline.keep_good_documents(spark, docs, sf0001)
    kept = pipeline.keep_one_of_each_group(spark, good, sf0001)
    clean = pipeline.remove_secrets(spark, kept, sf0001)
    assert good.columns == kept.columns == clean.columns == docs.columns
    ids = [r.doc_id for r in clean.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.5 * docs.count() < len(ids) < docs.count()
    assert {r.doc_id for r in pipeline.pack(spark, clean, sf0001).collect()} == set(ids)


def test_keys_without_a_telling_name(spark):
    """Made-up keys that nothing around them gives away, learned from others that have a name beside them."""
    rng = random.Random(11)
    key = lambda: "".join(rng.choices("0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ", k=32))
    slug = lambda: "-".join(rng.choices(["weather", "report", "football", "kitchen", "garden", "2024", "page"], k=4)) + str(rng.randrange(10))
    named = [(i, f"we set api_key = {key()} and read {slug()} then", "s") for i in range(200)]
    plain = [(1000 + i, f"we saw {key() if i % 2 else slug()} there", "s") for i in range(200)]
    found = scan_secrets(spark.createDataFrame(named + plain, "doc_id long, text string, source string")).where("doc_id >= 1000").collect()
    judged = {r.doc_id: r.is_secret for r in found}
    keys = [judged.get(1000 + i, False) for i in range(1, 200, 2)]
    assert sum(keys) > 80 and not any(judged.get(1000 + i, False) for i in range(0, 200, 2))
