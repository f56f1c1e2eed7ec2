"""Archives give back what was written, whatever payloads hold."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter

from quoteloom.llm.archives import MAGIC, read_archives, write_archives
from quoteloom.plans.storage import new_output_dir

# Made up for the test; the long ones hold whole and broken records.
INNER = MAGIC + "WARC-Type: response\r\nPage-ID: 77\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "http://a/", "<p>one</p>"), (2, "http://b/\r\nX: 1", "<p>one</p>"), (3, None, None), (4, "u", ""), (5, "u", "é\r\n\r\n日本\n"),
    (6, "u", "x" + INNER + "y"), (7, "u", INNER), (8, "u", MAGIC), (9, "u", INNER * 3 + MAGIC + "Content-Length: 99999\r\n\r\n"),
    (None, "u", "<p>one</p>"), (None, "u", "alone"), (10, "u", "same row"), (10, "u", "same row"), (11, "u", "z" * 300_000),
]


def test_round_trip(spark):
    for pages in (PAGES, PAGES[:5], [], PAGES[7:8]):
        frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int").repartition(2)
        folder = new_output_dir(spark, "test_archives")
        write_archives(frame, folder)
        got = read_archives(spark, folder).collect()
        want = Counter()
        for page_id, _, html in pages:
            data = (html or "").encode()
            kept = max((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
            revisit = kept is not None and page_id != kept
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want[page_id, len(data), digest, "revisit" if revisit else "response", kept if revisit else None, None if revisit else html or ""] += 1
        assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in got) == want


def test_a_file_with_magic_bytes_in_payloads_is_read_in_splits(spark):
    pages = [(i, "u", f"{i} " + (INNER if i % 3 else "text ") * (i % 40) + "é" * 500) for i in range(150)]  # made up
    folder = new_output_dir(spark, "test_archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60000")
    try:
        records = read_archives(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
        assert "InPandas" not in records._jdf.queryExecution().toString()  # no task gathers a file
        assert sorted((r.page_id, r.payload) for r in records.collect()) == [(i, html) for i, _, html in pages]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
