"""Groups of near copies, against comparing every two documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from logloom.llm import near_duplicates
from logloom.operators.components import connected_components
from logloom.llm.near_duplicates import near_duplicate_groups, sketch

from tests.llm import samples


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


def brute_force(texts, width, percent):
    sets, label = [shingle_set(t, width) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return list(zip(map(len, sets), label))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = samples.word(rng)
    return " ".join(words)


@pytest.mark.parametrize("width,percent,members", [(3, 85, 1500), (5, 80, 20)])
def test_equals_comparing_all(spark, monkeypatch, width, percent, members):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    rng = random.Random(width)
    texts = list(samples.ODD_TEXTS)
    for size, copies in [(150, 150), (60, 40), (12, 20), (4, 10)]:  # copies with ever more edits, around the threshold
        base = samples.prose(rng, size)
        texts += [edited(rng, base, rng.randrange(0, size // 12 + 2)) for _ in range(copies)]
    texts += [samples.prose(rng, rng.randrange(1, 80)) for _ in range(60)]
    rng.shuffle(texts)
    rows = near_duplicate_groups(samples.documents(spark, texts, extra="node").repartition(4), width=width, percent=percent).collect()
    expected = brute_force(texts, width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == dict(enumerate(expected))
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_missing_and_repeated_ids(spark):
    docs = samples.documents(spark, ["a b c", "A b c", "x y z", "x y z", None, ""], ids=[None, 4, 7, 7, None, 9])
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 4, False), (4, 4, True), (7, 7, True), (7, 7, True), (9, 9, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    for n in (1, 3, 40, 5000):
        both = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        sides = [np.union1d(both, rng.integers(0, 2**63, n // 4, dtype=np.uint64)) for _ in range(2)]
        same = np.mean([np.mean(sketch(sides[0] + np.uint64(i), 140) == sketch(sides[1] + np.uint64(i), 140)) for i in range(40)])
        assert abs(same - n / (n + 2 * (n // 4))) < 0.04


def test_components_of_chains(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(60) if i != 30] + [("x", "y"), ("y", "x")]
    rows = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.node: r.component for r in rows} == {f"{i:03}": "000" if i < 31 else "031" for i in range(61)} | {"x": "x", "y": "x"}
