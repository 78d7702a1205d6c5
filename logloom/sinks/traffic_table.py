"""The table of traffic totals per client (``ip string, sum bigint``).

Two layouts are supported, both plain parquet:

* A folder partitioned by ``load`` (one partition per write). ``append_totals`` adds a fresh
  partition per run: plain inserts, so running an export twice stores its rows twice.
  ``export_totals_once`` writes the folder ``load=<key>`` anew: Spark stages the files and
  moves them into place when the job commits, so a stopped and restarted export leaves its rows exactly once and never touches other
  loads. ``exported_loads`` lists the keys already present, for reruns that skip done work.

* A catalog table whose location is swapped by ``merge_totals``: the merged content (one
  cumulative row per IP) is written to a new folder, and a single ``ALTER TABLE ... SET
  LOCATION`` switches every reader to it at once.

``append_jdbc`` appends to a database table through Spark's JDBC writer, batched.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import run_dir

LOAD = "load"
TABLE_COLUMNS = ["ip", "sum"]
# Declared, so that load keys such as 2021-11-22 stay text instead of being inferred as dates.
FOLDER_SCHEMA = "ip string, sum bigint, load string"


def _rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("ip").cast("string").alias("ip"), F.col("sum").cast("bigint").alias("sum"))


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the partitioned traffic folder with its ``load`` key."""
    return spark.read.schema(FOLDER_SCHEMA).parquet(path)


def read_traffic_table(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the partitioned traffic folder, repeats included."""
    return read_loads(spark, path).select(*TABLE_COLUMNS)


def _write_load(rows: DataFrame, path: str, key: str, overwrite: bool) -> None:
    if overwrite:
        # The load's own folder, so that a run without rows replaces earlier rows too.
        _rows(rows).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{LOAD}={quote(key, safe=' ')}")
    else:
        _rows(rows).withColumn(LOAD, F.lit(key)).write.partitionBy(LOAD).mode("append").parquet(path)


def seed_traffic_table(rows: DataFrame, path: str, key: str = "seed") -> str:
    """Store rows already held by the table (for example an export of an existing table)."""
    _write_load(rows, path, key, overwrite=True)
    return key


def append_totals(totals: DataFrame, path: str) -> str:
    """Plain insert of ``totals`` as a new load; returns the load key."""
    key = f"run-{uuid.uuid4().hex}"
    _write_load(totals, path, key, overwrite=False)
    return key


def export_totals_once(totals: DataFrame, path: str, key: str) -> str:
    """Write ``totals`` as load ``key``, replacing whatever an earlier attempt left there."""
    _write_load(totals, path, key, overwrite=True)
    return key


def exported_loads(spark: SparkSession, path: str) -> set[str]:
    """Load keys already committed in the traffic folder.

    They are taken from the names of the files, which are listed and not read, so loads without
    rows count too.
    """
    try:
        files = read_loads(spark, path).inputFiles()
    except AnalysisException:
        return set()
    # Once for the URI and once for the folder name.
    return {unquote(unquote(found[1])) for file in files if (found := re.search(rf"/{LOAD}=([^/]*)/", file))}


def create_traffic_catalog_table(spark: SparkSession, name: str, rows: DataFrame) -> str:
    """Create catalog table ``name`` over a new folder holding ``rows``; returns the folder."""
    location = run_dir(spark, "traffic-snapshot")
    _rows(rows).write.parquet(location)
    spark.sql(f"CREATE TABLE {name} (ip STRING, sum BIGINT) USING parquet LOCATION '{location}'")
    return location


def merge_totals(spark: SparkSession, name: str, totals: DataFrame) -> str:
    """Fold ``totals`` into catalog table ``name``: one cumulative row per IP.

    Every earlier row of an IP counts, repeats included; IPs compare as exact text. The new
    content is complete on disk before the catalog points at it, so readers see the old
    table or the new one, never a mix. Returns the new folder.
    """
    current = spark.table(name).select(*TABLE_COLUMNS)
    merged = (
        current.unionByName(_rows(totals))
        .groupBy("ip")
        .agg(F.sum("sum").cast("bigint").alias("sum"))
    )
    return _switch(spark, name, merged)


def erase_clients(spark: SparkSession, name: str, clients: DataFrame) -> str | None:
    """Take the rows of ``clients`` (a column ``ip``, exact texts) out of catalog table ``name``; all others stay as they are.

    As with :func:`merge_totals` readers see the old table or the new one. Returns the new folder, or nothing if
    the table holds none of these clients. The old folder is left to the storage's retention rule.
    """
    current = spark.table(name).select(*TABLE_COLUMNS)
    if current.join(clients, "ip", "left_semi").isEmpty():
        return None
    return _switch(spark, name, current.join(clients, "ip", "left_anti"))


def _switch(spark: SparkSession, name: str, rows: DataFrame) -> str:
    """Write ``rows`` to a new folder, then point catalog table ``name`` at it."""
    location = run_dir(spark, "traffic-snapshot")
    rows.write.parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return location


def append_jdbc(
    totals: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    max_connections: int | None = None,
    column_types: str = "sum BIGINT",
) -> None:
    """Append ``ip, sum`` rows to database table ``table`` with batched inserts.

    ``column_types`` are used if the table has to be created: ``sum`` becomes BIGINT, and ``ip`` the
    database's type for text of any length unless it is named there. ``max_connections`` bounds the number of partitions, and so
    of concurrent connections to the database. Each partition commits on its own, so a
    retried task can repeat rows: use :func:`export_totals_once` where that matters.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("createTableColumnTypes", column_types)
    rows = _rows(totals)
    if max_connections:
        rows = rows.coalesce(max_connections)
    rows.write.jdbc(url, table, mode="append", properties=props)
