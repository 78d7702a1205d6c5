"""Source targets against sharing out in Python, and the mix against its targets."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from logloom.llm import jobs
from logloom.llm.source_mixing import mixed_documents, planned_copies

from tests.llm import samples


def shared_out(sizes: dict, weights, share: float, repeats: float) -> dict:
    """Targets by source, sources in code-point order and null last."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if part[s] >= repeats * sizes[s]}
        if not full:
            return target | part
        target |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return target


def table(spark, n: int, seed: int):
    rng = random.Random(seed)
    texts = [samples.prose(rng, rng.choice([1, 3, 10, 60])) for _ in range(n)] + samples.ODD_TEXTS
    # A source with a third of all documents, one without words, one without a name.
    sources = [rng.choice(["big", "big", "Z", "é", "\U0001f600", None, "a"]) for _ in texts]
    rows = [(i, t, s, "x") for i, (t, s) in enumerate(zip(texts, sources))] + [(len(texts), " ", "empty", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, place string")


@pytest.mark.parametrize("share,repeats", [(1.5, 2), (0.5, 1), (2, 2)])
def test_targets_and_copies(spark, share, repeats):
    rows, docs = table(spark, 600, 3)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, _, s, _ in rows:
        sizes[s] += size[i]
    expected = shared_out(sizes, (5, 2, 1), share, repeats)
    plan = {r.doc_id: r for r in planned_copies(docs, share=share, repeats=repeats).collect()}
    assert len(plan) == len(rows)
    longest = max(size.values())
    for i, _, s, _ in rows:
        r = plan[i]
        assert (r.size, r.source_size) == (size[i], sizes[s])
        assert r.target == pytest.approx(expected[s])
        rate = expected[s] / sizes[s] if sizes[s] else 0
        assert int(rate - 1e-6) <= r.copies <= -int(-(rate + 1e-6) // 1) and r.copies <= repeats
        taken[s] += r.copies * size[i]
    assert all(abs(taken[s] - expected[s]) <= longest + 1 for s in sizes)
    again = planned_copies(docs.repartition(3), share=share, repeats=repeats).collect()
    assert {r.doc_id: r.copies for r in again} == {i: r.copies for i, r in plan.items()}


def test_mixed_documents(spark):
    rows, docs = table(spark, 100, 4)
    copies = {r.doc_id: r.copies for r in planned_copies(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(tuple(r) for r in mixed.collect()) == Counter({row: copies[row[0]] for row in rows if copies[row[0]]})
    assert mixed_documents(docs.limit(0)).count() == 0


def test_source_mix_job(spark, scratch):
    rows, docs = table(spark, 50, 5)
    docs.write.parquet(f"{scratch}/documents.parquet")
    plan = {r.doc_id: r for r in planned_copies(docs).collect()}
    for r in jobs.source_mix(spark, scratch).collect():
        assert (r.target, r.taken) == (plan[r.doc_id].target, plan[r.doc_id].copies * plan[r.doc_id].size)
