"""Small document tables for the corpus tests: random texts with copies, and odd rows."""

from __future__ import annotations

import random

SYLLABLES = ["the", "on", "ing", "ér", "ß", "la", "Th", "st"]


def word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def prose(rng: random.Random, n: int) -> str:
    return "".join(word(rng) + rng.choice([" ", " ", " ", ", ", ".\n", "  ", "\t"]) for _ in range(n))


#: Odd texts: null, empty, only blanks or signs, one word, a very long word, many repeats.
ODD_TEXTS = [None, "", " \n\t ", "?!", "Word", "x" * 50_000, "la " * 20_000, "é́ \U0001f600 \x00 a\x1fb c", "word"]


def documents(spark, texts, ids=None, extra=""):
    """A documents table; ``extra`` names one more text column."""
    ids = range(len(texts)) if ids is None else ids
    columns = "doc_id long, text string" + (f", `{extra}` string" if extra else "")
    rows = [(i, t, *(["more"] if extra else [])) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, columns)
