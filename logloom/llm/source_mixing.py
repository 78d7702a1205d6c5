"""Mixing sources to target weights by systematic sampling.

Every source gets a target size: its share of the mix by weight, but at most ``repeats`` times what it
holds; what a source can't take is shared among the others by their weights. Each of its documents is
then expected ``target / size`` times in the mix. The documents of a source are put in the order of
their sizes and their expected copies added up; the sum, moved by one random offset, passes a whole
number once for each copy that a document gets. The sizes taken therefore differ from the target by
little more than one document, and every document gets its expected number of copies, rounded up or down.

No source is gathered in one place: the order is a sort over ranges of documents, and a document's
place in it gives the sum of all expected copies before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.text import unused
from logloom.operators.ordering import with_position
from logloom.session import materialize

#: Expected copies are counted in parts of this size. Sums stay whole numbers, exact up to 4e10 documents a source.
UNIT = 10**8


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add ``target`` to ``sources`` (size, weight, ...): ``share`` of all sizes, divided by weight.

    ``level`` is the size for each unit of weight. It starts as if no source were full and rises by what
    the full ones leave over, until no other source becomes full. Each step brings a few sums to the driver.
    """
    most, level, known = F.col("size") * F.lit(float(repeats)), 0.0, -1
    while True:
        full = most <= F.col("weight") * F.lit(level)
        n, taken, free, size = sources.agg(
            F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.sum("size")
        ).first()
        if n == known or not free:
            return sources.withColumn("target", F.when(full, most).otherwise(F.col("weight") * F.lit(level)))
        level, known = max(level, (share * size - (taken or 0.0)) / free), n


def planned_copies(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: float = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
) -> DataFrame:
    """One row per document: (row, doc_id, size, source_size, target, copies).

    ``weights`` repeat over the sources in code-point order, null last. Sizes are words; a source without words
    has the target 0 and gives no copies. The same documents and seed always give the same mix. Rows equal in source,
    size, id and text are interchangeable. ``row`` names a column that tells rows apart and is returned as ``row``.
    """
    held = documents.select(
        (F.col(row) if row else F.lit(None).cast("long")).alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(text).alias("print"),
    )
    order = [F.asc_nulls_last("source"), F.asc("size"), F.asc_nulls_first("doc_id"), F.asc("print")]
    placed = with_position(materialize(held, "document-sizes"), order, "place")
    sources = placed.groupBy("source").agg(F.sum("size").alias("size"), F.min("place").alias("first"))
    numbered = with_position(materialize(sources, "sources"), [F.asc("first")], "number")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = numbered.withColumn("weight", F.get(cycle, ((F.col("number") - 1) % len(weights)).cast("int")))
    targets = source_targets(weighed, share, repeats).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "first", "target"
    )
    expected = F.round(F.col("target") / F.nullif("source_size", F.lit(0)) * UNIT).cast("long")
    targets = targets.withColumn("expected", F.coalesce(expected, F.lit(0))).withColumn(
        "offset", F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(UNIT))
    )
    both = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    before = "(place - first) * expected + offset"
    copies = F.expr(f"({before} + expected) div {UNIT} - ({before}) div {UNIT}").alias("copies")
    return both.select("row", "doc_id", "size", "source_size", "target", copies)


def mixed_documents(documents: DataFrame, **plan) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as :func:`planned_copies` says, ``plan`` being its arguments."""
    row = unused(documents, "row")
    stored = materialize(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    taken = planned_copies(stored, row=row, **plan).where("copies > 0")
    taken = taken.select(F.col("row").alias("taken_row"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("taken_copy"))
    return stored.join(taken, stored[row] == taken["taken_row"]).select(*[stored[c] for c in documents.columns])
