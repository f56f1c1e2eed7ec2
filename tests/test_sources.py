"""Feed readers and their union."""

from __future__ import annotations

import os
import tempfile

from quoteloom.sources.feeds import merge_feeds, read_feed, read_feed_union
from quoteloom.sources.tables import read_fix_lines, table_path


def test_parquet_feed_filters_one_feed(spark, sf0001):
    df = read_feed(spark, "parquet", table_path(sf0001, "fix_lines"), "lp01")
    assert {r["feed"] for r in df.select("feed").distinct().collect()} == {"lp01"}
    assert df.count() == read_fix_lines(spark, sf0001).where("feed = 'lp01'").count()


def test_union_keeps_every_row(spark, sf0001):
    union = read_feed_union(spark, sf0001)
    raw = read_fix_lines(spark, sf0001)
    assert union.count() == raw.count()
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, raw.select(*union.columns).collect()))


def test_text_feed_is_stamped_with_its_name(spark):
    folder = tempfile.mkdtemp(prefix="feed-text-")
    # Made-up lines for the test, one empty and one with trailing spaces.
    with open(os.path.join(folder, "part.txt"), "w", encoding="utf-8") as f:
        f.write("52=20141216-10:00:01.000 A55=EURUSD\n\n35=S  \n")
    df = read_feed(spark, "text", folder, "a", lineSep="\n")
    rows = df.collect()
    assert {r["feed"] for r in rows} == {"a"}
    assert sorted(r["line"] for r in rows) == sorted(["52=20141216-10:00:01.000 A55=EURUSD", "", "35=S  "])
    both = merge_feeds(df, read_feed(spark, "text", folder, "b", lineSep="\n"))
    assert both.count() == 6
