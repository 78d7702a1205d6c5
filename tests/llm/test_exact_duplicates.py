"""Groups of equal texts, against grouping in Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from logloom.llm.exact_duplicates import drop_exact_duplicates, duplicate_groups
from logloom.session import materialize

from tests.llm import samples


def normal(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep,choose", [("largest", max), ("smallest", min)])
def test_equals_grouping(spark, keep, choose):
    rng = random.Random(1)
    texts = [rng.choice(["Ab c", "aB C", "É", "é", "", None, "x y", *samples.ODD_TEXTS]) for _ in range(300)]
    docs = samples.documents(spark, texts, extra="digest").repartition(7)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[normal(t)].append(i)
    rows = duplicate_groups(docs, keep=keep, fan_in=2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[normal(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (choose(group), len(group), r.doc_id == choose(group))
        assert r.text_sha256 == hashlib.sha256(normal(texts[r.doc_id]).encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    docs = materialize(samples.documents(spark, ["a", "A", "a", "b", "b", None], ids=[3, 3, None, None, None, 5], extra="row"), "repeated")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) in ([("", 5), ("a", 3), ("b", 0)], [("", 5), ("A", 3), ("b", 0)])
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_no_text_is_lost_when_the_input_is_split_differently(spark, scratch):
    texts = [f"text {i % 700}" for i in range(3000)]
    path = f"{scratch}/documents.parquet"
    samples.documents(spark, texts).coalesce(1).write.option("parquet.block.size", 4096).parquet(path)
    split, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    open_cost, cost_before = "spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set(open_cost, "0")
        spark.conf.set(split, "4096")
        kept = drop_exact_duplicates(spark.read.parquet(path))
        spark.conf.set(split, "1g")
        assert sorted(r.text for r in kept.collect()) == sorted(set(texts))
    finally:
        spark.conf.set(split, before)
        spark.conf.set(open_cost, cost_before)
