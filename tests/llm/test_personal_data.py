"""Personal data by the plain patterns, and words that reveal it. All values are made up for the test."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.personal_data import _luhn, find_values, personal_data, sanitised, sanitised_documents

from tests.llm import samples

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain(text):
    keep = [
        lambda m: True,
        lambda m: all(int(p) <= 255 for p in m.split(".")),
        lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d),
        lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15,
    ]
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if keep[k](m[0])]


@settings(max_examples=1000, deadline=None)
@given(st.text(st.sampled_from("012345@@..+-() aé_%"), max_size=60))
def test_equals_patterns(text):
    assert find_values(text) == plain(text)


def test_check_digits():
    assert _luhn("4111111111111111") and not _luhn("4111111111111112")


def test_revealing_words(spark):
    rng = random.Random(8)
    texts = [f"{samples.prose(rng, 30)} reach Zorblax at zx@mail.example or {samples.prose(rng, 30)}" for _ in range(6)]
    texts += [f"{samples.prose(rng, 30)} at or reach {samples.prose(rng, 5)}" for _ in range(60)]
    texts += ["same words around +49 30 1234567 here"] * 5 + samples.ODD_TEXTS
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data(samples.documents(spark, texts, extra="row")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in rows[i] if s[0] < 4] == plain(text or "")
        terms = {text[a:b] for kind, a, b in rows[i] if kind == 4}
        assert terms == ({"Zorblax"} if i < 6 else set())
    clean = sanitised(texts[0], rows[0])
    assert "zx@" not in clean and "Zorblax" not in clean and "reach  at [email] or" in clean
    assert personal_data(samples.documents(spark, texts).limit(0)).count() == 0


def test_copies_do_not_hide_revealing_words(spark):
    rng = random.Random(9)
    texts = [f"{samples.prose(rng, 30)} call Zorblax on +49 30 1234567 or {samples.prose(rng, 30)}" for _ in range(6)]
    texts = [text for i, text in enumerate(texts) for _ in range(3 + 20 * (i == 0))]
    texts += [f"{samples.prose(rng, 30)} call on or {samples.prose(rng, 5)}" for _ in range(60)]
    for r in personal_data(samples.documents(spark, texts)).collect():
        terms = {texts[r.doc_id][a:b] for kind, a, b in r.spans if kind == 4}
        assert terms == ({"Zorblax"} if "Zorblax" in texts[r.doc_id] else set())


def test_sanitised_documents(spark):
    rng = random.Random(10)
    texts = [f"é😀 {samples.prose(rng, 30)} ask Zorblax at zx@mail.example or {samples.prose(rng, 30)}" for _ in range(6)]
    texts += [f"{samples.prose(rng, 30)} ask at or {samples.prose(rng, 5)}" for _ in range(60)] + samples.ODD_TEXTS
    docs = samples.documents(spark, texts, ids=[None, 1, 1, *range(3, len(texts))], extra="spans")
    clean = sanitised_documents(docs)
    assert clean.columns == docs.columns
    expected = [t and t.replace("Zorblax", "").replace("zx@mail.example", "[email]") for t in texts]
    assert sorted((r.text for r in clean.collect()), key=str) == sorted(expected, key=str)
