"""What the word model of page addresses learns beyond rules and topic words. All addresses are made up."""

from __future__ import annotations

import random

from quoteloom.llm.urls import judge_urls

SIGNS, PLAIN = ["win", "bonus", "hot", "free"], ["garden", "school", "river", "music", "city", "bread"]


def verdicts(spark, urls, text="", **options):
    words = " ".join([*SIGNS, *PLAIN, "casino"])
    rows = [(i, url, f"<p>{words} {text}</p>") for i, url in enumerate(urls)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules={"trusted.org/": "allow"}, **options)
    return [r.verdict for r in judged.orderBy("page_id").collect()]


def test_hosts_without_topic_words(spark):
    """Words that casino hosts share give away held-out hosts, better than blocking or allowing all."""
    draw = random.Random(3)
    name = lambda words: "".join(draw.sample(words, 2))
    known = [f"http://casino{name(SIGNS)}{i}.org/a" for i in range(60)] + [f"http://{name(PLAIN)}{i}.org/a" for i in range(300)]
    held_out = [f"http://{name(SIGNS)}.net/" for _ in range(20)] + [f"http://{name(PLAIN)}.net/" for _ in range(20)]
    got = verdicts(spark, known + held_out)[len(known) :]
    right = [verdict == ("block" if i < 20 else "allow") for i, verdict in enumerate(got)]
    assert sum(right) >= 36


def test_one_large_site_is_no_pattern(spark):
    """Many pages of one unwanted host don't make its other words suspicious; rules come first."""
    urls = ["http://casino-river.org/"] * 200 + [f"http://{word}.org/" for word in PLAIN] + ["http://casino.trusted.org/x", None, "casino"]
    assert verdicts(spark, urls) == ["block"] * 200 + ["allow"] * (len(PLAIN) + 3)


def test_without_examples(spark):
    """With one kind of host only, the topic words decide; very long and repeated addresses are rows like others."""
    assert verdicts(spark, ["http://casino.org/", "http://casino.org/"]) == ["block", "block"]
    long = "http://river.org/" + "bread/" * 20_000
    assert verdicts(spark, [long, long, "http://" + "musicriver" * 300]) == ["allow"] * 3
