"""A Merkle manifest of a dataset: one hash for all of it, and a proof for each document.

Every document is a leaf, the hash of its fields. The leaves of a group, in the order of their ids, are
hashed in runs of ``FANOUT``, the results again, until one is left; the groups' hashes form a tree of the
same kind above them. A document's proof is the hashes beside its path to the root: whoever holds the
root can check a single document without the others.

A level of the tree is one row for each run, with the hashes of its nodes in ``FANOUT`` columns. Joined,
they give the run's own hash; without one of them they are the siblings of that node. Levels are built
upwards, each an eighth of the one below, and proofs are handed down the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordering import with_position
from logloom.session import materialize

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]
PATH = "array<struct<before:string,after:string>>"


def joined_hash(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row's fields: ``-`` for null, else the number of bytes, a colon and the value."""
    text = [f.cast("string") for f in fields]
    return joined_hash(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of every level above ``nodes`` (tree, place, width, hash), each table stored.

    ``tree`` tells trees apart, ``place`` counts a tree's nodes on this level from 0 and ``width`` is their
    number. Rows: (tree, place, width, slot0, ..., hash), ``width`` being the number of runs.
    """
    found = []
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("hash"))).alias(slot) for i, slot in enumerate(SLOTS)]
        run = F.expr(f"place div {FANOUT}").alias("place")
        runs = nodes.where("width > 1").groupBy("tree", run, F.expr(f"(width + {FANOUT - 1}) div {FANOUT}").alias("width")).agg(*slots)
        whole = joined_hash(*[F.coalesce(slot, F.lit("")) for slot in SLOTS])
        nodes = materialize(runs.withColumn("hash", whole), "hash-runs")
        found.append(nodes)
        widest = -(-widest // FANOUT)
    return found


def tops(nodes: DataFrame, above: list[DataFrame]) -> DataFrame:
    """(tree, hash): the last node of every tree."""
    found = nodes.where("width = 1").select("tree", "hash")
    for runs in above:
        found = found.unionByName(runs.where("width = 1").select("tree", "hash"))
    return found


def beside(run: Column, slot: Column) -> Column:
    """The hashes of a run before and after the node in ``slot``."""
    before, after = F.slice(run, F.lit(1), slot), F.slice(run, slot + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def with_paths(nodes: DataFrame, above: list[DataFrame], start: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, what lies beside each node on its way up, and the other columns of ``start``.

    ``start`` has a row (tree, path, ...) for each tree: the path that its last node has in the tree above, if any.
    """
    alone = nodes.where("width = 1").join(start, "tree")
    if not above:
        return alone
    carried = [c for c in start.columns if c != "tree"]
    runs = with_paths(above[0], above[1:], start)
    runs = runs.select("tree", F.col("place").alias("run"), F.array(*SLOTS).alias("run_hashes"), *carried)
    joined = nodes.where("width > 1").withColumn("run", F.expr(f"place div {FANOUT}")).join(runs, ["tree", "run"])
    step = beside(F.col("run_hashes"), (F.col("place") % FANOUT).cast("int"))
    return alone.unionByName(joined.withColumn("path", F.concat(F.array(step), "path")).select(*alone.columns))


def proof_hash(path: Column) -> Column:
    """Hash of all hashes beside a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def climbed(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; any change of the document leads to another one."""
    return F.aggregate(path, leaf, lambda node, level: joined_hash(level["before"], node, level["after"]))


def manifest(documents: DataFrame, fields: Sequence[str], group: str, doc_id: str = "doc_id", **carried: Column) -> DataFrame:
    """One row per document: (doc_id, the columns ``carried``, leaf, subroot, root, path).

    Each value of ``group`` is a tree, ``subroot`` its last hash; null comes first. Within it documents are ordered
    by id, null first, and rows that repeat an id by their leaves. An empty table gives an empty result.
    """
    leaves = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(group).alias("group"), leaf_hash(*map(F.col, fields)).alias("hash"),
        *[c.alias(name) for name, c in carried.items()],
    )
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("doc_id"), F.asc("hash")]
    leaves = with_position(materialize(leaves, "leaves"), order, "position")
    groups = leaves.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("width"))
    groups = groups.withColumnRenamed("group", "of")
    nodes = leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).withColumn("place", F.col("position") - F.col("tree"))
    above = levels(nodes)
    subtrees = with_position(materialize(tops(nodes, above), "subroots"), [F.asc("tree")], "position")
    n = subtrees.count()
    subroots = subtrees.select(
        F.lit(0).alias("tree"), (F.col("position") - 1).alias("place"), F.lit(n).alias("width"), "hash", F.col("tree").alias("group_tree")
    )
    over = levels(subroots)
    root = tops(subroots, over).select(F.col("tree"), F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    start = with_paths(subroots, over, root)
    start = materialize(start.select(F.col("group_tree").alias("tree"), F.col("hash").alias("subroot"), "root", "path"), "subroot-paths")
    return with_paths(nodes, above, start).select("doc_id", *carried, F.col("hash").alias("leaf"), "subroot", "root", "path")


def checked_copies(documents: DataFrame, fields: Sequence[str], received: Sequence[str], group: str, doc_id: str = "doc_id") -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``fields`` are the columns of the originals and ``received``, in the same order, those with the values that
    arrived. One row per document: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified), where
    ``folded_root`` is the root that the copy leads to with the original's proof.
    """
    proven = manifest(documents, fields, group, doc_id, received_leaf=leaf_hash(*map(F.col, received)))
    folded = proven.withColumn("folded_root", climbed(F.col("received_leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
