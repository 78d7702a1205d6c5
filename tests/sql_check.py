"""Comparing a Spark result with DuckDB SQL stating the result, over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["access_log", "upflow", "people_json", "roster_lines", "scores", "corpus_lines"]


def data_dir(scale: str) -> str:
    """The table folder of one scale (``sf0.01``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def rows_of_df(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(df, tables_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when ``df`` and ``sql`` return the same columns and rows, else a short report."""
    scols, srows = rows_of_df(df)
    dcols, drows = rows_of_sql(tables_dir, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    if srows == drows:
        return None
    extra = [r for r in srows if r not in set(drows)][:5]
    missing = [r for r in drows if r not in set(srows)][:5]
    return f"{len(srows)} vs {len(drows)} rows; only spark: {extra}; only sql: {missing}"
