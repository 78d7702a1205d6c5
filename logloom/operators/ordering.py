"""Global order without funnelling rows through one task.

``with_position`` numbers every row of a sorted table 1, 2, 3, ... The sort is a range-partitioned
shuffle; the sorted rows, tagged with their partition and place in it, are written once as a
table in the shared work folder (so both later passes see the same rows), each partition's
row count is gathered (one small row per partition), and the running offset of each
partition is broadcast back. No task ever holds more than its own range.

``ranked_top`` keeps the first k rows of an order (Spark plans ``orderBy().limit(k)`` as a
per-partition top-k followed by a merge of k rows per partition) and numbers them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import materialize


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based bigint ``name`` giving each row's place in ``order``.

    Rows equal in every ``order`` column are interchangeable; a last tie-breaker taken from the
    input position spreads many copies of one row over several ranges instead of one task. Rows of
    ``df`` must therefore keep their places when a task is repeated: pass a stored table, not a fresh join.
    """
    tie = F.monotonically_increasing_id().alias("_tie")
    tagged = df.select("*", tie).orderBy(*order, F.col("_tie")).drop("_tie").select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    tagged = materialize(tagged, "sorted-rows")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted table: bounded by the partition count, not the data.
    joined = tagged.join(F.broadcast(offsets), "_part")
    within = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    position = (F.col("_offset") + within + 1).cast("bigint").alias(name)
    return joined.select(position, *[F.col(c) for c in df.columns])


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based int ``name``."""
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias(name)
    return top.select(rank, *df.columns)
