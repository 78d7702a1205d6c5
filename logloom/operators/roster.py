"""Student records from comma-separated roster lines (``id,name,age``).

Lines are split on ``,`` with no quoting rule. For loading, trailing empty fields are dropped
(``7,Ann,`` has two fields); a line needs at least three fields and further fields are
ignored. ``id`` and ``age`` are trimmed of characters at or below U+0020 and must then be an
optional sign and decimal digits within the 32-bit range; ``name`` is field 2 exactly, spaces
kept. Lines that fail are set aside with a reason instead of stopping the job.

The record class :class:`Student` gives the schema of the loaded rows the way bean reflection
does: one column per field, ordered by field name (``age, id, name``), bound by name.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.numbers import java_trim, whole_int
from logloom.sources.binding import FieldList, bind_fields

TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_AGE = "bad_age"


@dataclasses.dataclass
class Student:
    """One roster record."""

    id: int
    name: str
    age: int

    def __str__(self) -> str:
        return f"Student [id={self.id}, name={self.name}, age={self.age}]"


_PY_TYPES = {int: T.IntegerType(), str: T.StringType(), float: T.DoubleType(), bool: T.BooleanType()}


def record_schema(cls: type) -> T.StructType:
    """The schema of a record class: its fields ordered by name, all nullable."""
    hints = typing.get_type_hints(cls)
    fields = sorted(dataclasses.fields(cls), key=lambda f: f.name)
    return T.StructType([T.StructField(f.name, _PY_TYPES[hints[f.name]], True) for f in fields])


def record_field_order(cls: type) -> list[str]:
    """The fields of a record class in declaration order."""
    return [f.name for f in dataclasses.fields(cls)]


def split_dropping_trailing(text: Column, sep: str = ",") -> Column:
    """Split on a single character, dropping trailing empty fields (``7,Ann,`` has two)."""
    stripped = F.regexp_replace(text, f"[{sep}]+\\z", "")
    return F.when((stripped == "") & (text != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, f"[{sep}]")
    )


def _reason(fields: Column) -> Column:
    return (
        F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(whole_int(java_trim(F.get(fields, 0))).isNull(), F.lit(BAD_ID))
        .when(whole_int(java_trim(F.get(fields, 2))).isNull(), F.lit(BAD_AGE))
    )


def _staged(lines: DataFrame, value: str) -> DataFrame:
    # Exploding a list of one keeps the fields as a column, so a line is split once.
    return lines.select(F.col(value), F.explode(F.array(split_dropping_trailing(F.col(value)))).alias("_fields"))


def load_roster(lines: DataFrame, value: str = "value") -> DataFrame:
    """``id int, name string, age int`` for every line that parses; repeats kept."""
    fields = F.col("_fields")
    return (
        _staged(lines, value)
        .where(_reason(fields).isNull())
        .select(
            whole_int(java_trim(F.get(fields, 0))).alias("id"),
            F.get(fields, 1).alias("name"),
            whole_int(java_trim(F.get(fields, 2))).alias("age"),
        )
    )


def roster_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """``value, reason`` for every line :func:`load_roster` does not keep."""
    return (
        _staged(lines, value)
        .select(F.col(value), _reason(F.col("_fields")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def bind_runtime_schema(lines: DataFrame, fields: FieldList, value: str = "value", sep: str = ",") -> DataFrame:
    """Bind the fields of every line to a field list known only at run time.

    Empty fields are kept (``7,,`` has three), field i takes pair i, extra fields are ignored
    and missing ones are null; no line is rejected.
    """
    values = F.split(F.col(value), f"[{sep}]")
    return lines.select(*bind_fields(values, fields))


def apply_record_schema(df: DataFrame, cls: type = Student) -> DataFrame:
    """Columns of ``df`` bound by name to the schema of record class ``cls`` (name order)."""
    return df.to(record_schema(cls))


def as_records(df: DataFrame, cls: type = Student, name: str = "student") -> DataFrame:
    """One struct column ``name`` per row, with the class's fields taken by field name."""
    schema = {f.name: f.dataType for f in record_schema(cls).fields}
    fields = [F.col(f).cast(schema[f]).alias(f) for f in record_field_order(cls)]
    return df.select(F.struct(*fields).alias(name))


def record_lines(df: DataFrame) -> DataFrame:
    """``value`` = ``Student [id=7, name= Ann, age=18]`` for every row."""
    return df.select(
        F.concat(
            F.lit("Student [id="),
            F.col("id").cast("string"),
            F.lit(", name="),
            F.coalesce(F.col("name"), F.lit("null")),
            F.lit(", age="),
            F.col("age").cast("string"),
            F.lit("]"),
        ).alias("value")
    )
