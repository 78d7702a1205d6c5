"""Benchmark windows in documents, against a search of every place of every document."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from logloom.llm.decontamination import _in_blocks, contamination, is_contaminated, rarest_words, remove_contaminated

from tests.llm import samples

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, width=13):
    out = []
    for text in texts:
        own, hit, ids = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            for i in range(max(len(item) - width, 0) + 1 if item else 0):
                window = item[i : i + width]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item_id))
        out.append((len(own), len(hit), sorted(ids)))
    return out


def example():
    rng = random.Random(5)
    items = [(i, samples.prose(rng, n)) for i, n in enumerate([40, 14, 13, 12, 3, 1, 30, 30])]
    items += [(8, None), (9, ""), (10, "?!"), (11, items[0][1]), (11, items[1][1]), (12, "la la la")]
    texts = [samples.prose(rng, rng.randint(0, 120)) for _ in range(40)]
    for i in range(0, 40, 2):
        passage = items[rng.randrange(8)][1].split(" ")
        texts[i] += " " + " ".join(passage[rng.randint(0, 2) :]).upper() + " " + texts[i + 1]
    return texts + [t for t in samples.ODD_TEXTS if t is None or len(t) < 20_000] + ["la " * 300], items


def test_equals_search_of_every_place(spark):
    texts, items = example()
    docs, bench = samples.documents(spark, texts, extra="words"), spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(texts, items)
    for block_rows in (200_000, 40):
        rows = contamination(docs, bench, block_rows=block_rows).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == dict(enumerate(expected))
    kept = {r.doc_id for r in remove_contaminated(docs, bench).collect()}
    assert kept == {i for i, (n, hit, _) in enumerate(expected) if not (hit and 20 * hit >= n)}


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = samples.documents(spark, [text, text, "other", None], ids=[1, 1, None, None])
    bench = spark.createDataFrame([(7, text)], "item_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in contamination(docs, bench).where(is_contaminated()).collect())
    assert rows == [(1, 13, 13), (1, 13, 13)]
    assert contamination(docs.limit(0), bench).count() == 0
    assert contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert remove_contaminated(docs, bench).columns == docs.columns


def test_shared_sentence_is_split_over_blocks(spark):
    shared = "the rarestword opens every question of this made up set"
    items = [(i, f"item{i} {shared} number{i}") for i in range(60)]
    windows = spark.createDataFrame([(i, split(text)) for i, text in items], "number long, window array<string>")
    docs = samples.documents(spark, [shared, "the of this"] + ["item question number every opens made up set"] * 2)
    prefixes = rarest_words(docs, windows.withColumn("window", F.slice("window", 2, 10)), "text", 1000)
    assert {r.word for r in prefixes.collect()} == {"rarestword"}
    sizes = [part.count() for part in _in_blocks(prefixes, "number", 10)]
    assert sum(sizes) == 60 and max(sizes) < 25
