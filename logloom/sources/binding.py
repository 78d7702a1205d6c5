"""Binding positional values to a schema known only at run time.

A list of ``(name, type)`` pairs, or a ``StructType``, is applied to an array column of text
fields: field i gets the name and type of pair i. Text fields keep their text exactly; integer
fields accept an optional sign and decimal digits (after trimming characters at or below
U+0020) within the type's range and are null otherwise. Missing fields give null and extra
fields are ignored. Nothing here raises on bad input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.numbers import java_trim, whole_int, whole_long

FieldList = Sequence[tuple[str, str]] | T.StructType


def as_struct_type(fields: FieldList) -> T.StructType:
    """A ``StructType`` from ``(name, type)`` pairs; every field is nullable."""
    if isinstance(fields, T.StructType):
        return fields
    return T.StructType(
        [T.StructField(name, T._parse_datatype_string(type_name), True) for name, type_name in fields]
    )


def convert_text(text: Column, data_type: T.DataType, trim: bool = True) -> Column:
    """Convert one text field to ``data_type`` without ever raising.

    With ``trim`` the field first loses leading and trailing characters at or below U+0020.
    """
    if isinstance(data_type, T.StringType):
        return text
    value = java_trim(text) if trim else text
    if isinstance(data_type, T.IntegerType):
        return whole_int(value)
    if isinstance(data_type, T.LongType):
        return whole_long(value)
    return value.try_cast(data_type)


def bind_fields(
    values: Column,
    fields: FieldList,
    positions: Sequence[int] | None = None,
    converters: dict[str, Callable[[Column], Column]] | None = None,
    trim: bool = True,
) -> list[Column]:
    """Columns named and typed as ``fields``, taken from ``values`` at ``positions``.

    ``positions`` defaults to 0, 1, 2, ... ``converters`` overrides the conversion of named
    fields (for example a date derived from a stamp token). ``trim`` is passed to
    :func:`convert_text`.
    """
    schema = as_struct_type(fields)
    positions = list(positions) if positions is not None else list(range(len(schema.fields)))
    if len(positions) != len(schema.fields):
        raise ValueError("one position is needed per field")
    converters = converters or {}
    out = []
    for field, pos in zip(schema.fields, positions):
        raw = F.get(values, pos)
        conv = converters.get(field.name)
        value = conv(raw) if conv else convert_text(raw, field.dataType, trim)
        out.append(value.cast(field.dataType).alias(field.name))
    return out
