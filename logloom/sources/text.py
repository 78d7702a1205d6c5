"""Text files: whole folders, and single days of a ``<root>/yyyy/MM/dd/`` log tree.

Log lines live in day folders named for the day the file was shipped. A line table here has
a ``file`` column (the path of the file holding the line) and a ``line`` column. Reading one day
only lists and opens that day's folder; over a parquet line table the same selection is a
prefix filter on ``file`` that reaches the scan as a pushed ``StringStartsWith`` predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The day folder of a file path: the three path components before the file name.
_DAY_OF_PATH = r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$"


def day_folder(day: str | dt.date) -> str:
    """Normalise a day given as ``yyyy/MM/dd``, ``yyyy-MM-dd`` or a date to ``yyyy/MM/dd``."""
    if isinstance(day, dt.date):
        return day.strftime("%Y/%m/%d")
    parsed = dt.datetime.strptime(day.replace("-", "/"), "%Y/%m/%d")
    return parsed.strftime("%Y/%m/%d")


def folder_day(file: Column | str) -> Column:
    """The ``yyyy/MM/dd`` folder a file path lies in, or ``""`` when it is not in a day folder."""
    col = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(col, _DAY_OF_PATH, 1)


def in_day_folder(file: Column | str, root: str, day: str | dt.date) -> Column:
    """True for files lying directly in ``<root>/<day>/``.

    The prefix test is pushed to the scan; the second test keeps out deeper sub-folders.
    """
    col = F.col(file) if isinstance(file, str) else file
    prefix = f"{root.rstrip('/')}/{day_folder(day)}/" if root else f"{day_folder(day)}/"
    rest = F.substring(col, len(prefix) + 1, 1 << 30)
    return col.startswith(prefix) & ~rest.contains("/")


def read_text_lines(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: column ``value``, plus ``file`` if asked.

    Lines are returned unchanged: no trimming, case change or normalisation; empty lines stay.
    Only ``\n`` ends a line, so a carriage return before it stays part of the line.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    df = reader.text(path) if isinstance(path, str) else reader.text(*path)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file"), "value")
    return df


def read_day_folder(spark: SparkSession, root: str, day: str | dt.date) -> DataFrame:
    """Lines of the files in ``<root>/yyyy/MM/dd/`` as ``file, line`` rows."""
    path = f"{root.rstrip('/')}/{day_folder(day)}"
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
