"""Held-out accuracy of the toxicity scores, on invented prose with invented insults."""

from __future__ import annotations

import random

from logloom.llm.toxicity import train, with_toxicity

from tests.llm import samples

INSULTS = ["grubnik", "vokkar", "mudwump", "zaquel"]


def test_held_out_accuracy(spark):
    rng = random.Random(9)
    texts, toxic = [], []
    for i in range(700):
        words = samples.prose(rng, rng.randrange(20, 200)).split(" ")
        if bad := i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "", "s", "ish"]))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    docs = samples.documents(spark, texts + samples.ODD_TEXTS, extra="label")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 400] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in with_toxicity(docs, train(docs, labels)).collect()}
    assert len(scores) == len(texts) + len(samples.ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    held_out = range(400, 700)
    assert sum((scores[i] >= 0.7) == toxic[i] for i in held_out) >= 0.97 * len(held_out)
    assert all(scores[i] < 0.7 for i in range(len(texts), len(texts) + 4))
    nothing = with_toxicity(docs, train(docs, labels.limit(0)))
    assert nothing.where("score > 0").count() == 0


def test_an_existing_column_of_that_name_is_replaced(spark):
    docs = samples.documents(spark, ["a b", None], extra="score")
    scored = with_toxicity(docs, train(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert scored.columns == ["doc_id", "text", "score"]
    assert [r.score for r in scored.collect()] == [0, 0]
