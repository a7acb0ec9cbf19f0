"""Archives give back every page, with repeated payloads stored once."""

import hashlib

from civiclink.llm.warc import read_archives, write_archives


def test_round_trip(spark, scratch):
    long, end = "é" * 60, "\r\n\r\nWARC/1.1\r\n"
    rows = [(5, "http://a/", long), (-3, "http://b/ c\r\nd", long), (8, None, long), (1, "u", "short"), (2, "u", "short"),
            (3, "u", None), (4, "u", end * 20), (None, "u", long), (5, "u", "other" * 30), (7, "u", "other" * 30), (-3, "again", long)]
    path = f"{scratch}/archives"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = read_archives(spark, path).collect()
    want = []
    for page, _, html in rows:
        body = (html or "").encode()
        first = min((p for p, _, h in rows if h == html and p is not None), default=None)
        again = len(body) >= 100 and page is not None and page > first
        want.append((page, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response",
                     first if again else None, None if again else html or ""))
    assert sorted(map(repr, want)) == sorted(repr((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload)) for r in got)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archives")
    assert read_archives(spark, f"{scratch}/archives").collect() == []
