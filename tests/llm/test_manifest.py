"""The hash tree and its proofs against one built in Python."""

from __future__ import annotations

import hashlib
import random

from logloom.llm.manifest import checked_copies

from tests.llm import samples

FIELDS = ["doc_id", "lang", "text"]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]):
    """The last hash of ``nodes``, and for each node the (before, after) pairs on its way there."""
    groups, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for member in groups[j]:
                    paths[member].append(("".join(nodes[run[0] : j]), "".join(nodes[j + 1 : run[-1] + 1])))
        groups = [[m for j in run for m in groups[j]] for run in runs]
        nodes = [h(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], paths


def expected(rows):
    """{doc_id: (leaf, subroot, root, proof, folded, verified)} of (doc_id, lang, text, received)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(*r[:3]) for r in groups[g]]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    out = {}
    for g, top in zip(order, tops):
        for r, path in zip(groups[g], trees[g][1]):
            node = leaf(*r[:2], r[3])
            for before, after in path + top:
                node = h(before, node, after)
            proof = h(*[a + b for a, b in path + top])
            out[r[0]] = (leaf(*r[:3]), trees[g][0], root, proof, node, node == root)
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, received string, hash string")
    got = checked_copies(docs, FIELDS, ["doc_id", "lang", "received"], group="lang")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(rows)


def test_equals_tree_in_python(spark):
    rng = random.Random(6)
    # Groups of 1, 8, 9, 64, 65 and 600 documents, one without a name and one with an empty one.
    langs = [g for g, n in [("b", 1), (None, 8), ("é", 9), ("Z", 64), ("", 65), ("a", 600)] for _ in range(n)]
    rng.shuffle(langs)
    texts = (samples.ODD_TEXTS * 90)[: len(langs)]
    check(spark, [(7 * i, g, t, t and (t.lower() if i % 3 else t)) for i, (g, t) in enumerate(zip(langs, texts))])


def test_small_tables(spark):
    check(spark, [(3, None, "a", "a")])
    check(spark, [(i, str(i), "A", "a") for i in range(9)])
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert checked_copies(docs, FIELDS, FIELDS, group="lang").count() == 0


def test_repeated_rows_count_each(spark):
    docs = spark.createDataFrame([(i, "x", t) for i in (None, 1) for t in "aab"], "doc_id long, lang string, text string")
    rows = checked_copies(docs, FIELDS, FIELDS, group="lang").collect()
    assert len(rows) == 6 and all(r.verified for r in rows)
