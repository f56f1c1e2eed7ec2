"""Licences, addresses and vectors against plain versions."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from quoteloom.llm.licences import PHRASES, scan_licences
from quoteloom.llm.urls import RULES, judge_urls, split_name
from quoteloom.llm.vectors import top_products

# Made up for the tests.
TEXTS = [
    None, "", "MIT License mit-license", "Licensed under the Apache License, Version 2.0.", "cc by by cc CC\x00BY", "the GNU General Public Licence",
    "x This work is licensed under the GNU General Public License, version 3. y", "Licensed under CC BY-NC 4.0.", "über mit licenseé mit license", "cc " * 50 + "by",
]


def test_licences(spark):
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string")).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in found]
        want = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == want
        assert set(want[4].split(",")) <= {*got[i].labels.split(","), ""} and 0 <= got[i].score <= 1
    assert got[3].labels == "apache,apache-2.0" and got[6].labels == "gpl,gpl-3.0" and got[7].labels == "cc-by,cc-by-nc-4.0" and got[5].labels == ""
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("kind, label", [("", "gpl"), ("Lesser ", "lgpl"), ("Affero ", "agpl")])
def test_gnu_licences_differ(spark, kind, label):
    header = f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    texts = [header, f"GNU {kind}General Public License\nVersion 3, 29 June 2007"]
    got = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [set(r.labels.split(",")) - {"gpl"} for r in got] == [{f"{label}-3.0-or-later"}, {f"{label}-3.0"}]


def test_headings_name_the_version(spark):
    texts = ["Apache License, Version 2.0", "x Creative Commons Attribution 4.0", "Mozilla Public License Version 2.0", "MIT License"]
    got = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["apache,apache-2.0", "cc-by-4.0", "mpl-2.0", "mit"]


def test_split_name():
    costs = {w: math.log(10) for w in ("track", "ads", "news", "new", "site")}
    assert split_name("newssite", costs) == ["news", "site"]
    assert split_name("adstrack", costs) == ["ads", "track"]
    assert split_name("", costs) == []


def test_urls(spark):
    urls = [None, "", "no scheme.com/", "http://example.com/en/x?y", "HTTP://WWW.Example.COM/en/", "http://a.net/es/1#t", "x://net/fr/", "http://badexample.com/en/", "http://com", "http://é.ORG/É?://", "a://b\n/c", "http://a.com?x=/"]
    urls += [f"http://ads{i}.net/fr/spam{i}" for i in range(30)] + [f"http://good{i}.com/en/news{i}" for i in range(30)] + ["http://x.org/fr/spam", "http://y.org/en/news"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame([(i, u, "<p>spam news good</p>", 1) for i, u in enumerate(urls)], "page_id long, url string, html string, rule int")).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == RULES.get(rule, got[i].verdict) and got[i].verdict in ("allow", "block")
    assert [got[i].verdict for i in (len(urls) - 2, len(urls) - 1)] == ["block", "allow"]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("shard", [20_000, 90])
def test_top_products(spark, shard):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.1, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(400)]
    rows += [(401, None), (402, [None, 1.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, []), (None, [9.0] * 6), (406, rows[7][1]), (7, rows[7][1]), (500, [1e6] * 6)]
    got = [tuple(r) for r in top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, shard=shard).collect()]
    valid = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for q, a in valid:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in valid if i != q)[:10]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(got) == sorted(want)
