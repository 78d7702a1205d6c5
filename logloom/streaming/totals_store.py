"""The store of a stream's running totals: what each batch changed, and complete tables from time to time.

    <store>/changes/block=<batch // 1000>/batch=<batch>/    the rows a batch changed
    <store>/tables/upto=<batch>.<run>/                      one row per key, as of that batch

The stream only writes changes. :func:`compact` joins them with the last complete table into a new one; from
then on that table and later changes are the store, and reading opens nothing older. A table counts once Spark has
marked it complete, so readers see the old store or the new one, a compaction that is stopped changes nothing,
and the stream may run meanwhile. Files of earlier tables and batches can be removed by the storage's own
retention rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches that share a folder, so that finding the latest ones lists few names however long a stream runs.
BLOCK = 1000


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []


def _complete(spark: SparkSession, path: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_changes(changed: DataFrame, store: str, batch: int) -> None:
    """Store the rows that ``batch`` changed; a batch that is repeated after a restart replaces its own."""
    changed.write.mode("overwrite").parquet(f"{store}/changes/block={batch // BLOCK}/batch={batch}")


def _last_table(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """The latest complete table and its batch; -1 without one."""
    found = sorted(((int(name[5:].split(".")[0]), name) for name in _names(spark, f"{store}/tables")), reverse=True)
    for upto, name in found:
        if _complete(spark, f"{store}/tables/{name}"):
            return upto, f"{store}/tables/{name}"
    return -1, None


def _last_batch(spark: SparkSession, store: str) -> int:
    """The latest batch whose changes are complete; -1 without one."""
    for block in sorted((int(name[6:]) for name in _names(spark, f"{store}/changes")), reverse=True):
        for batch in sorted((int(name[6:]) for name in _names(spark, f"{store}/changes/block={block}")), reverse=True):
            if _complete(spark, f"{store}/changes/block={block}/batch={batch}"):
                return batch
    return -1


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows that the store holds, as they are, with the ``batch`` they are from.

    Right after a compaction these are one row per key; later changes follow as further rows.
    """
    upto, table = _last_table(spark, store)
    last = _last_batch(spark, store)
    blocks = [b for b in range(max(upto + 1, 0) // BLOCK, last // BLOCK + 1)] if last > upto else []
    changes = spark.read.option("basePath", f"{store}/changes").parquet(*[f"{store}/changes/block={b}" for b in blocks]) if blocks else None
    if changes is not None:
        changes = changes.where(F.col("batch").between(upto + 1, last)).withColumn("batch", F.col("batch").cast("bigint")).drop("block")
    if table is None:
        if changes is None:
            raise FileNotFoundError(f"no totals are stored in {store}")
        return changes
    rows = spark.read.parquet(table).withColumn("batch", F.lit(upto).cast("bigint"))
    return rows if changes is None else rows.unionByName(changes)


def read_totals(spark: SparkSession, store: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table: the latest row of every key."""
    latest = F.max_by(F.struct(*values), "batch").alias("_v")
    return stored_rows(spark, store).groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, store: str, keys: Sequence[str], values: Sequence[str]) -> bool:
    """Put one row per key in place of all rows stored so far; False if there is nothing new since the last time."""
    upto, _ = _last_table(spark, store)
    last = _last_batch(spark, store)
    if last <= upto:
        return False
    rows = stored_rows(spark, store).where(F.col("batch") <= last)
    latest = F.max_by(F.struct(*values), "batch").alias("_v")
    table = rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    table.write.parquet(f"{store}/tables/upto={last}.{uuid.uuid4().hex}")
    return True
