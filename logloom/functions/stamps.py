"""Reading the time stamp of an nginx access-log line.

Token 3 of a combined-format line looks like ``[22/Nov/2021:21:07:01``; the zone offset is the
next token and is ignored. One leading ``[`` is dropped and the rest must be, as a whole,
day/month/year:hour:minute:second with 1-2 digit day, hour, minute and second, a 4-digit year
and an English month abbreviation (``Sept`` also means September), in any letter case. The
fields must name a real calendar time: no 31 September, no hour 24, no second 60. Anything else
is unreadable, which the callers turn into ``""`` (date) or ``0`` (epoch milliseconds).

Each result is one chain of built-in expressions evaluated once per row: a regular-expression
extract that checks the shape and drops the bracket, upper-casing, and Spark's strict datetime
parser (``d/MMM/yyyy:H:m:s``), which rejects impossible dates and times. The epoch is parsed
with the zone name appended, so it never depends on the session time zone; the date is parsed
and formatted in the same zone, so it is the date as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole stamp, with one optional leading bracket outside the captured group.
STAMP_PATTERN = r"^\[?([0-9]{1,2}/[A-Za-z]{3,4}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})\z"
STAMP_FORMAT = "d/MMM/yyyy:H:m:s"


def normalized_stamp(stamp: Column) -> Column:
    """The stamp without its bracket, upper-cased, ``SEPT`` spelled ``SEP``; ``""`` if misshapen."""
    body = F.upper(F.regexp_extract(stamp, STAMP_PATTERN, 1))
    return F.regexp_replace(body, "/SEPT/", "/SEP/")


def stamp_time(stamp: Column, tz: str = "UTC") -> Column:
    """The instant of the stamp's wall-clock time in zone ``tz``, or null when unreadable."""
    text = F.concat(normalized_stamp(stamp), F.lit(f" {tz}"))
    return F.try_to_timestamp(text, F.lit(f"{STAMP_FORMAT} VV"))


def stamp_date_text(stamp: Column) -> Column:
    """``yyyy/MM/dd`` of the stamp as written, or ``""`` when unreadable (never null)."""
    days = F.floor(F.unix_seconds(stamp_time(stamp)) / 86_400).cast("int")  # in UTC, whatever the session's zone
    return F.coalesce(F.translate(F.date_from_unix_date(days).cast("string"), "-", "/"), F.lit(""))


def stamp_epoch_millis(stamp: Column, tz: str = "UTC") -> Column:
    """Milliseconds since the epoch of the stamp's wall-clock time in zone ``tz``; 0 when unreadable."""
    return F.coalesce(F.unix_millis(stamp_time(stamp, tz)), F.lit(0).cast("bigint"))
