"""The log archive: typed access-log lines filed by stamped day.

An archive is a folder with two tables:

* ``rows``, laid out as ``load=<run>/stamped=<stamped day>``. Every load writes new files below its own
  ``load`` and touches no others, so a load that is stopped leaves nothing that is read.
* ``loads``, one row per load and day folder, written when the load's rows are complete. Readers take the lines
  of each day folder from its latest load: loading it again replaces them in one step.

A query for some stamped days opens the files of those days only, whichever folders their lines came in.
Replaced rows are no longer read; their files can be removed by the storage's own retention rule, which
:func:`unread_loads` tells where to look.

A third table, ``forgotten``, lists the clients to erase. It is written before anything else happens: from then on
readers hide these clients and loads leave them out, so an erasure that was stopped only has to be run again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import access_log as logs
from logloom.sources.text import day_folder, folder_day

ROWS = "file string, byte_offset bigint, ip string, url string, upflow bigint, folder string, load string, stamped string"
LOADS = "folder string, load string, loaded_at bigint, lines bigint"
FORGOTTEN = "ip string"
COLUMNS = ["file", "byte_offset", "ip", "date", "url", "upflow"]
#: The partition of lines without a readable stamp; a partition can't be named by an empty text.
UNREADABLE = "unreadable"


def shipped_once(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, ip, date, url, upflow`` of every line that parses, once for equal lines of one file.

    Of equal lines the one with the smallest byte offset stays. Lines are compared by their digests, since some are
    several kilobytes long.
    """
    parsed = logs.parse_access_log(lines.select("file", "byte_offset", "line", F.sha2("line", 256).alias("_digest")))
    same = ["file", "_digest", "ip", "date", "url", "upflow"]
    return parsed.groupBy(*same).agg(F.min("byte_offset").alias("byte_offset")).select(*COLUMNS)


def load_folders(lines: DataFrame, archive: str, days: Sequence[str] | None = None) -> None:
    """Load the lines of the day folders ``days`` (by default all that ``lines`` holds) into ``archive``.

    Files outside of day folders are left out.
    A folder that was loaded before is replaced, also by nothing if ``days`` names it and it has no lines left.
    Lines of forgotten clients are left out.
    """
    folder = folder_day("file")
    if days is not None:
        days = [day_folder(day) for day in days]
    lines = lines.where(folder != "" if days is None else folder.isin(days))
    _store(without_forgotten(shipped_once(lines), archive), archive, days)


def _store(rows: DataFrame, archive: str, days: Sequence[str] | None) -> None:
    """Write ``rows`` as a new load, then enter it as the latest one of its day folders and of ``days``."""
    spark, archive, load = rows.sparkSession, archive.rstrip("/"), uuid.uuid4().hex
    stamped = F.when(F.col("date") == "", F.lit(UNREADABLE)).otherwise(F.translate("date", "/", "-"))
    rows = rows.select("*", F.translate(folder_day("file"), "/", "-").alias("folder"), stamped.alias("stamped")).drop("date")
    # Ranges of lines: a large folder is written by many tasks, a small one into few files.
    rows = rows.repartitionByRange("folder", "stamped", "file", "byte_offset")
    rows.write.partitionBy("stamped").parquet(f"{archive}/rows/load={load}")
    written = _rows(spark, archive, [load]).groupBy("folder").agg(F.count(F.lit(1)).alias("lines"))
    if days is not None:
        wanted = spark.createDataFrame([(day.replace("/", "-"),) for day in days], "folder string").distinct()
        written = wanted.join(written, "folder", "left")
    done = written.select("folder", F.lit(load).alias("load"), F.lit(time.time_ns()).alias("loaded_at"), F.coalesce("lines", F.lit(0)).alias("lines"))
    done.coalesce(1).write.mode("append").parquet(f"{archive}/loads")


def forget_clients(spark: SparkSession, archive: str, ips: Sequence[str] = ()) -> None:
    """Erase the clients ``ips`` (exact texts) from ``archive``, for later loads too.

    Every load whose files hold a forgotten client is written anew without it, whole, so that nothing has to read
    the old files any more. Clients of earlier calls are looked for again: after a stop, or a load that was under way
    meanwhile, another call finishes the work. Without anything to erase, nothing is written. Don't load the same day
    folders at the same time.
    """
    archive = archive.rstrip("/")
    known = forgotten_clients(spark, archive)
    new = spark.createDataFrame([(ip,) for ip in ips], FORGOTTEN).distinct().join(known, "ip", "left_anti")
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(f"{archive}/forgotten")
    current = _current(spark, archive)
    loads = [row.load for row in current.select("load").distinct().collect()]
    if not loads:
        return
    held = _rows(spark, archive, loads).join(forgotten_clients(spark, archive), "ip", "left_semi")
    # One row per day folder that was ever loaded.
    days = [row.folder for row in current.join(held.select("load").distinct(), "load", "left_semi").collect()]
    if days:
        folders = [day_folder(day) for day in days]
        _store(read_archive(spark, archive).where(folder_day("file").isin(folders)), archive, folders)


def forgotten_clients(spark: SparkSession, archive: str) -> DataFrame:
    """``ip`` of every client that ``archive`` was told to forget."""
    return _read(spark, f"{archive.rstrip('/')}/forgotten", FORGOTTEN)


def without_forgotten(rows: DataFrame, archive: str) -> DataFrame:
    """``rows`` (with a column ``ip``) of the clients that ``archive`` was not told to forget."""
    return rows.join(forgotten_clients(rows.sparkSession, archive), "ip", "left_anti").select(*rows.columns)


def unread_loads(spark: SparkSession, archive: str) -> list[str]:
    """Folders that no reader needs: replaced loads and stopped ones, or one that is being written right now."""
    archive = archive.rstrip("/")
    written = _read(spark, f"{archive}/rows", ROWS).select("load").distinct()
    return sorted(f"{archive}/rows/load={row.load}" for row in written.join(_current(spark, archive), "load", "left_anti").collect())


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _rows(spark: SparkSession, archive: str, loads: list[str]) -> DataFrame:
    paths = [f"{archive}/rows/load={load}" for load in loads]
    return spark.read.schema(ROWS).option("basePath", f"{archive}/rows").parquet(*paths)


def _current(spark: SparkSession, archive: str) -> DataFrame:
    """``folder, load``: the latest load of every day folder that has lines."""
    loads = _read(spark, f"{archive}/loads", LOADS)
    latest = loads.groupBy("folder").agg(F.max_by(F.struct("load", "lines"), F.struct("loaded_at", "load")).alias("last"))
    return latest.select("folder", "last.*").where("lines > 0").select("folder", "load")


def read_archive(spark: SparkSession, archive: str, dates: Sequence[str] | None = None) -> DataFrame:
    """``file, byte_offset, ip, date, url, upflow`` of every archived line, or of those stamped on ``dates``.

    Dates are ``yyyy/MM/dd``, or empty for lines without a readable stamp.
    """
    archive = archive.rstrip("/")
    current = _current(spark, archive)
    loads = [row.load for row in current.select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], ROWS).withColumn("date", F.lit("")).select(*COLUMNS)
    # One row per day folder that was ever loaded.
    rows = _rows(spark, archive, loads).join(F.broadcast(current), ["load", "folder"])
    if dates is not None:
        rows = rows.where(F.col("stamped").isin([day_folder(d).replace("/", "-") if d else UNREADABLE for d in dates]))
    date = F.when(F.col("stamped") == UNREADABLE, F.lit("")).otherwise(F.translate("stamped", "-", "/"))
    return without_forgotten(rows.withColumn("date", date).select(*COLUMNS), archive)
