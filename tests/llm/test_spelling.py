"""Neighbours and forms against comparing all words in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logloom.llm.spelling import letter_runs, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, least_letters, least_count, factor=10):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= least_letters and c >= least_count}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: best[w] if best[w] and n[best[w]] >= factor * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters,least", [("ab", 1), ("abé", 4), ("abcdefgh", 2)])
def test_equals_comparing_all(spark, letters, least):
    rng = random.Random(len(letters))
    words = []
    for _ in range(150):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(1, 9)))
        for times in (rng.choice([1, 2, 30, 400]), 3):
            words += [word] * times
            i = rng.randrange(len(word) or 1)
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:]])
    words += [None, "", *["x" * 30_000, "x" * 29_999] * 2]
    got = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), least, 2)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(words, least, 2)


def test_chains_end_at_the_last_form(spark):
    words = [w for w, times in [("aaaaaaa", 2), ("aaaaaab", 20), ("aaaaabb", 200), ("aaaabbb", 2000)] for _ in range(times)]
    got = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert set(got.values()) == {"aaaabbb"} and len(got) == 4


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    texts = ["Straße, ÉCOLE×x 9a\U0001f600b ćd", "", None, "Ab" * 40_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(letter_runs("text").alias("runs")).collect()
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t)
    assert [r.runs for r in rows] == [list(map(lower, re.findall("[A-Za-zÀ-ÿ]+", t or ""))) for t in texts]
