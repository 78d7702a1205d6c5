"""Near-duplicate documents: sketches, banding, and links confirmed on the full shingle sets.

1. Every document becomes its set of word shingles and a sketch of it. The sketch is filled in
   rounds: a round throws each shingle into one place by its hash, and a place keeps the lowest
   (round, hash) it has seen. Rounds go on until no place is empty, so small sets fill the sketch too,
   and two sketches agree in a place with the probability of the sets' similarity.
2. Documents with equal sets form one class. Classes that agree in a whole band of the sketch share
   a bucket; with 28 bands of 5, a pair at similarity 0.8 meets in none once in 65,000 times.
3. In each bucket, every class is compared with the first one, and linked classes are joined.
4. What is left are buckets whose other members are still apart. They are compared in blocks of bounded
   size, every two members that are not joined yet, so no link is lost and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest, xxh64_intdigest

from logloom.llm.workers import let_import
from logloom.operators.components import connected_components
from logloom.session import materialize

BANDS, ROWS = 28, 5
#: Members, and shingles of all members, in one side of a block of a large bucket.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1500, 2_000_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z lower-cased; fewer words make one shingle."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    whole = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        whole = _mixed(whole * _ODD[0] + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(whole)


def sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a set that isn't empty: ``size`` places, each with its lowest (round, hash)."""
    places, at = np.full(size, np.iinfo(np.uint64).max), 0
    while at < 2 * size:
        rounds = np.arange(at, min(at + max(1, 8 * size // len(hashes)), 2 * size), dtype=np.uint64)[:, None]
        thrown = _mixed(hashes + (rounds + np.uint64(1)) * _ODD[0])
        low = thrown & np.uint64(0xFFFFFFFF)
        free = ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        into = np.where(rounds < size, free, rounds % np.uint64(size))  # the last rounds fill one place each
        np.minimum.at(places, into.astype(np.int64).ravel(), (rounds << np.uint64(32) | low).ravel())
        at = int(rounds[-1, 0]) + 1
        if places.max() < np.iinfo(np.uint64).max:
            break
    return places


def band_keys(places: np.ndarray, bands: int) -> np.ndarray:
    keys = np.arange(bands, dtype=np.uint64)
    for column in places.reshape(bands, -1).T:
        keys = _mixed(keys * _ODD[0] + column)
    return keys.view(np.int64)


def sketches(documents: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """(doc, print, name, n, keys): ``print`` is a hash of the text, ``name`` a hash of the document's shingle set, ``n`` is its size; null for no words."""

    def one(text: str | None):
        found = shingles(text, width)
        if not len(found):
            return None, 0, None
        return xxh3_128_hexdigest(found.tobytes()), len(found), band_keys(sketch(found, BANDS * ROWS), BANDS)

    @F.pandas_udf("name string, n long, keys array<long>")
    def made(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(text) for text in texts], columns=["name", "n", "keys"])

    rows = documents.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("print"), made(F.col(text)).alias("made"))
    return rows.select("doc", "print", "made.*")


def shingle_sets(documents: DataFrame, doc_id: str, text: str, width: int, wanted: DataFrame) -> DataFrame:
    """(node, own): the full sets of the classes in ``wanted`` (node, name, first), made from the texts again."""

    @F.pandas_udf("name string, own array<long>")
    def made(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text, width) for text in texts]
        return pd.DataFrame({"name": [xxh3_128_hexdigest(s.tobytes()) for s in sets], "own": [s.view(np.int64) for s in sets]})

    some = documents.select(F.col(doc_id).alias("first"), F.col(text).alias("text"))
    some = some.join(wanted.select(F.col("first").alias("wanted")).distinct(), F.col("first").eqNullSafe(F.col("wanted")), "left_semi")
    # Not deterministic, so that conditions on its result stay behind the semi join and only these texts are read.
    return some.select(made.asNondeterministic()("text").alias("made")).select("made.*").join(wanted.select("name", "node"), "name").select("node", "own")


def _linked(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def first_links(members: DataFrame, leaders: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): classes that are linked with the first class of a bucket they are in."""
    pairs = members.join(leaders.select("bucket", "leader", "leader_n"), "bucket").where("node != leader")
    fits = 100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n")
    pairs = pairs.where(fits).select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    left, right = (sets.select(F.col("node").alias(c), F.col("own").alias(f"{c}_own")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("a_own", "b_own"))
    return both.where(_linked(shared, F.size("a_own"), F.size("b_own"), percent)).select("a", "b").distinct()


def block_links(block: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join the members (node, component, own) of one block, as few as do.

    Members of the block's largest component are joined already, so only the others are compared with all.
    """
    nodes = block["node"].to_numpy()
    label = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
    asking = np.flatnonzero(label != np.bincount(label).argmax())
    sizes = block["own"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(block)), sizes)
    _, column, often = np.unique(np.concatenate(block["own"].to_list()), return_inverse=True, return_counts=True)
    known = often[column] > 1  # a shingle of one member is shared with none
    owner, column = owner[known], np.unique(column[known], return_inverse=True)[1]
    shared = np.zeros((len(asking), len(block)), np.int32)
    for start in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = (column >= start) & (column < start + 8192)
        bits = np.zeros((len(block), 8192), bool)
        bits[owner[part], column[part] - start] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        packed = packed[:, packed.any(axis=0)]
        for row, i in enumerate(asking):
            shared[row] += np.bitwise_count(packed & packed[i]).sum(axis=1, dtype=np.int32)
    found = []
    for row, i in enumerate(asking):
        near = 100 * shared[row].astype(np.int64) >= percent * (sizes + sizes[i] - shared[row])
        while (apart := np.flatnonzero(near & (label != label[i]))).size:
            found.append((nodes[i], nodes[apart[0]]))
            label[label == label[apart[0]]] = label[i]
    return found


def other_links(members: DataFrame, leaders: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between the other members of a bucket, where these are not all joined yet."""
    rest = members.join(leaders.select("bucket", "leader"), "bucket").where("node != leader").drop("leader")
    rest = rest.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("total"), F.min("component").alias("x"), F.max("component").alias("y"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    rest = rest.join(apart.where("x != y").select("bucket", blocks.alias("blocks")), "bucket")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rest = rest.select("bucket", "node", "component", own.alias("own_block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pair = [F.least("own_block", "other").alias("i"), F.greatest("own_block", "other").alias("j")]
    rest = rest.select("bucket", *pair, "node", "component")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(block_links(block.drop_duplicates("node"), percent), columns=["a", "b"])

    return rest.join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: (doc_id, print, n_shingles, component_id, kept), ``print`` being a hash of its text.

    Documents are linked when their sets of ``width``-word shingles share at least ``percent`` of their
    union; ``component_id`` is the smallest id that links lead to, and that document is kept. A text
    without words is linked with nothing. A row without an id is kept only when no row of its
    component has one; rows that repeat an id and a text are kept or dropped together.
    """
    let_import(documents.sparkSession)
    made = materialize(sketches(documents, doc_id, text, width), "sketches")
    classes = made.where("name is not null").groupBy("name").agg(F.min("doc").alias("first"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    # Stored with short numbers: a class is in as many buckets as there are bands.
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    members = classes.select("node", "n", F.explode("keys").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    leaders = leaders.join(classes.select(F.col("node").alias("leader"), F.col("n").alias("leader_n")), "leader")
    leaders = materialize(leaders, "shared-buckets")
    members = materialize(members.join(leaders.select("bucket"), "bucket", "left_semi"), "shared-members")
    wanted = classes.join(members.select("node").distinct(), "node", "left_semi")
    sets = materialize(shingle_sets(documents, doc_id, text, width, wanted), "shingle-sets")
    links = materialize(first_links(members, leaders, sets, percent), "first-links")
    joined = connected_components(links)
    more = materialize(other_links(members, leaders, joined, sets, percent), "other-links")
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more))
    placed = classes.select("name", "node", "first").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "component").select("name", "component_id")
    out = made.join(groups, "name", "left")
    component = F.when(F.col("name").isNull(), F.col("doc")).otherwise(F.col("component_id"))
    return out.select(F.col("doc").alias(doc_id), "print", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any other columns) with one document of each group."""
    gone = near_duplicate_groups(documents, width=width, percent=percent).where(~F.col("kept"))
    gone = gone.select(F.col("doc_id").alias("gone_doc"), F.col("print").alias("gone_print")).distinct()
    same = documents["doc_id"].eqNullSafe(gone["gone_doc"]) & (F.xxhash64(documents["text"]) == gone["gone_print"])
    return documents.join(gone, same, "left_anti")
