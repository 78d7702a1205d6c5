"""Text and CSV folders.

``write_lines`` writes one ``value`` string column as a folder of UTF-8 text files with no
header and no quoting (a comma inside a field simply adds a field). ``write_quoted_csv`` writes
proper CSV: every field is enclosed in double quotes with inner quotes doubled, and white space is never trimmed, so reading the folder back
with :func:`read_quoted_csv` gives the same columns. ``delimited_line`` and ``report_line``
build the ``value`` column from typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "lineSep": "\n",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def delimited_line(*cols: Column | str, sep: str = ",") -> Column:
    """Fields joined by ``sep``; numbers in plain digits and nulls as empty fields."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts).alias("value")


def report_line(template: str, *cols: Column | str) -> Column:
    """``template`` with each ``{}`` replaced by the next column as text (nulls as ``null``)."""
    pieces = template.split("{}")
    if len(pieces) != len(cols) + 1:
        raise ValueError("one column is needed per {} in the template")
    parts: list[Column] = []
    for i, col in enumerate(cols):
        if pieces[i]:
            parts.append(F.lit(pieces[i]))
        c = F.col(col) if isinstance(col, str) else col
        parts.append(F.coalesce(c.cast("string"), F.lit("null")))
    if pieces[-1]:
        parts.append(F.lit(pieces[-1]))
    return F.concat(*parts).alias("value")


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write the single string column of ``df`` as text files under ``path``."""
    if len(df.columns) != 1:
        raise ValueError("write_lines takes a DataFrame of one string column")
    df.write.mode(mode).text(path)
    return path


def write_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as header-less CSV with RFC 4180 quoting; no field is trimmed."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)
    return path


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_quoted_csv` (quoted fields may hold line breaks)."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", "")
        .option("nullValue", None)
        .schema(schema)
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_lines`: only ``\\n`` ends a line, so a
    carriage return inside a value survives the round trip."""
    return spark.read.option("lineSep", "\n").text(path)
