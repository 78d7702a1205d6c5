"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays
inside whole-stage code generation; nothing evaluates in Python.
"""

from logloom.functions.numbers import java_trim, whole_int, whole_long, is_whole_number
from logloom.functions.stamps import normalized_stamp, stamp_date_text, stamp_epoch_millis, stamp_time
from logloom.functions.tokens import space_tokens, token

__all__ = [
    "java_trim",
    "whole_int",
    "whole_long",
    "is_whole_number",
    "normalized_stamp",
    "stamp_date_text",
    "stamp_epoch_millis",
    "stamp_time",
    "space_tokens",
    "token",
]
