"""Whole results of the corpus jobs on small tables, against plain Python."""

from __future__ import annotations

import hashlib

from logloom.llm import jobs

from tests.llm import samples
from tests.llm.test_personal_data import plain

# Made-up addresses and numbers.
PERSONAL = [
    "write to a.b@mail.example or c@mail.example, from 10.0.0.1",
    "card 4111 1111 1111 1111, phone +49 30 1234567 and +49 (30) 7654321, +1 555 010 9999",
    "é😀 999.1.1.1 4111111111111112 +12 a@b",
    "9.9.9.9 x@y.z",
    *samples.ODD_TEXTS,
]


def test_personal_data_counts_and_places(spark, scratch):
    samples.documents(spark, PERSONAL, extra="kind").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, scratch).collect()}
    assert len(rows) == len(PERSONAL)
    for i, text in enumerate(PERSONAL):
        spans = plain(text or "")
        counts = tuple(sum(kind == k for kind, *_ in spans) for k in range(4))
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == counts
        listed = ",".join(f"{['email', 'ip', 'card', 'phone'][k]}:{a}:{b}" for k, a, b in spans)
        assert (rows[i].base_sha256, rows[i].spans) == (hashlib.sha256(listed.encode()).hexdigest(), listed)
