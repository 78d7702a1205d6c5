"""Pages written as web archives and read back record by record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

from logloom.llm.warc import normalise_archives, read_archives, write_archives

PAGES = [
    (1, "http://a/", "<p>same</p>"), (2, "http://b/ x\r\ny", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (3, None, "<p>same</p>"), (4, "http://d/", None),
    (5, "http://e/", ""), (6, "http://f/", "y" * 3_000_000), (7, "http://g/", "<p>same</p>"), (None, "http://h/", "<p>same</p>"), (8, "http://i/", "z"), (8, "http://i/", "z"),
]


def expected(least_bytes=0):
    first, out = {}, []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        origin = first.setdefault(payload, page_id) if page_id and len(payload) >= least_bytes else page_id
        refers = str(origin) if origin != page_id else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((str(page_id or ""), len(payload), digest, "revisit" if refers else "response", refers or ""))
    return sorted(out)


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "more") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    for least_bytes in (0, 5):
        archives = normalise_archives(write_archives(pages, least_bytes=least_bytes), own=True)
        rows = read_archives(archives).collect()
        assert sorted((r.page_id or "", r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "") for r in rows) == expected(least_bytes)
    texts = {str(p[0]): (p[2] or "").encode() for p in PAGES if p[0]}
    assert all(bytes(r.payload) == texts[r.page_id] for r in rows if r.record_type == "response" and r.page_id)
    assert read_archives(normalise_archives(write_archives(pages.limit(0)))).count() == 0


def test_each_record_is_a_member(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    whole = write_archives(pages)
    found = normalise_archives(whole).first()
    data = gzip.open(whole.first().path).read()
    parts = []
    for line in open(found["index"]):
        entry = json.loads(line)
        parts.append(gzip.decompress(open(found.path, "rb").read()[entry["offset"] :][: entry["length"]]))
    assert found["records"] == len(parts) == len(PAGES) and b"".join(parts) == data
