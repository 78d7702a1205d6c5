"""The stages in a row, on a small corpus with one planted case for each."""

from __future__ import annotations

import random

import corpus_pipeline

from tests.llm import samples


def test_stages(spark, scratch):
    rng = random.Random(12)
    texts = [samples.prose(rng, 150) for _ in range(60)]
    insults = " vokkar grubnik zaquel vokkar grubnik"  # made up for the test
    texts += [samples.prose(rng, 60) + insults for _ in range(20)]
    passage = samples.prose(rng, 20)
    texts += [texts[0].upper().replace("É", "é").replace("SS", "ß"), texts[1], texts[2] + "last words", samples.prose(rng, 100) + " " + passage, None, "", "?"]
    docs = samples.documents(spark, texts, extra="lang")
    labels = [(i, int(60 <= i < 80), 1) for i in range(80)]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not kept & {*range(60, 80), 83} and kept >= {*range(3, 60)}
    assert len(kept & {1, 81}) == 1 and len(kept & {2, 82}) == 1 and len(kept & {84, 85}) == 1 and 86 in kept
    assert all(stage(spark, docs, scratch).columns == docs.columns for _, stage in corpus_pipeline.STAGES[:-1])
    assert all(stage(spark, docs.limit(0), scratch).count() == 0 for _, stage in corpus_pipeline.STAGES)
