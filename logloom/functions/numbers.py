"""Strict whole-number parsing.

Input fields count as numbers only when they are an optional sign followed by ASCII decimal
digits and fit the target type. Spark's own cast is more lenient (it trims white space and
accepts some decimal forms), so a full-match regular expression guards the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, anchored at the very end (\z, not $, so a
# trailing line break does not match).
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"

# Leading or trailing characters at or below U+0020, which the JVM's String.trim removes.
_EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(text: Column | str) -> Column:
    """True when ``text`` is an optional sign and decimal digits (any length)."""
    return _col(text).rlike(WHOLE_NUMBER_PATTERN)


def whole_long(text: Column | str) -> Column:
    """``text`` as bigint when it is a whole decimal number within 64 bits, else null."""
    c = _col(text)
    return F.when(is_whole_number(c), c.try_cast("bigint"))


def whole_int(text: Column | str) -> Column:
    """``text`` as int when it is a whole decimal number within 32 bits, else null."""
    c = _col(text)
    return F.when(is_whole_number(c), c.try_cast("int"))


def java_trim(text: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020 (tabs, CR, NUL, spaces)."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL_PATTERN, "")
