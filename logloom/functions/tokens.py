"""Splitting lines on the single space character.

Log lines and text lines are split on U+0020 only, the way ``String.split(" ")`` does on the
JVM: leading and inner empty tokens are kept, trailing empty tokens are dropped, an empty line
gives one empty token and a line made only of spaces gives none. Tabs, carriage returns and
other white space stay inside tokens.

Spark's ``split`` keeps trailing empty tokens, so the line is right-trimmed of spaces first
(``rtrim`` removes U+0020 only). A non-empty line that trims to nothing becomes an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column | str) -> Column:
    """Array of the space-separated tokens of ``line`` (null stays null)."""
    col = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(col)
    return F.when((trimmed == "") & (col != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def token(tokens: Column, index: int) -> Column:
    """Token ``index`` (0-based), or null when the line is shorter."""
    return F.get(tokens, index)
