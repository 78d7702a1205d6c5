"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition becomes one run: its distinct text digests in order, each with the row to keep
and the number of rows. Runs are then merged ``fan_in`` at a time, level by level, until one is
left; every level keeps one row per digest and run, so a text that fills a third of the corpus
reaches each merge as one row per run. Texts are digested where they are read and never moved.
Two texts count as equal when their SHA-256 digests and their lengths agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.text import lower_ascii, unused
from logloom.session import materialize


def digest_runs(documents: DataFrame, doc_id: str, text: str, row: str | None = None) -> DataFrame:
    """(row, run, doc, digest, size) of every row, stored as one sorted run per input partition.

    ``row`` names a column that tells the rows apart; without it they are numbered here.
    """
    plain = lower_ascii(F.coalesce(text, F.lit("")))
    rows = documents.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.spark_partition_id().alias("run"),
        F.col(doc_id).alias("doc"),
        F.sha2(plain, 256).alias("digest"),
        F.octet_length(plain).alias("size"),
    )
    return materialize(rows.sortWithinPartitions("digest", "doc"), "digest-runs")


def merge_runs(runs: DataFrame, keep: str = "largest", fan_in: int = 32) -> DataFrame:
    """(digest, size, best, n): one row per distinct text of all runs, found level by level."""
    pick, known_first = (F.max, F.col("doc").isNotNull()) if keep == "largest" else (F.min, F.col("doc").isNull())
    last = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.groupBy("run", "digest", "size").agg(
        pick(F.struct(known_first.alias("known"), "doc", "row")).alias("best"), F.count(F.lit(1)).alias("n")
    )
    while last > 0:
        last //= fan_in
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        merged = merged.groupBy("run", "digest", "size").agg(pick("best").alias("best"), F.sum("n").alias("n"))
    return merged.drop("run")


def duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest", fan_in: int = 32, row: str | None = None
) -> DataFrame:
    """One row per input row: (row, doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they differ at most in the case of A-Z; null counts as empty. The row with
    the ``keep`` ("largest" or "smallest") id stays; rows without an id stay only among themselves,
    and of rows with the same id and text exactly one stays. An empty table gives an empty result.
    """
    runs = digest_runs(documents, doc_id, text, row)
    groups = merge_runs(runs, keep, fan_in)
    return runs.join(groups, ["digest", "size"]).select(
        "row",
        F.col("doc").alias(doc_id),
        F.col("best.doc").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """The rows of ``documents`` that stay, with all their columns.

    The documents are stored once with a number each: ids may repeat or be missing, and a number given
    while reading would change when Spark splits the input differently for the next read.
    """
    row = unused(documents, "row")
    numbered = materialize(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    gone = duplicate_groups(numbered, doc_id, text, keep, row=row).where(~F.col("kept")).select(F.col("row").alias("gone_row"))
    return numbered.join(gone, numbered[row] == gone["gone_row"], "left_anti").drop(row)
