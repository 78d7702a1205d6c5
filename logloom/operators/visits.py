"""Visits: a client's requests cut apart where it paused.

Input is the output of :func:`page_requests`. A client's requests in order of time form one visit until more than
``pause_ms`` pass without one. No client's lines are sorted in one place for this: requests of one client in
the same stretch of ``pause_ms`` can't lie in different visits, so they are summed up first, in every task.
What is then put in order is at most one row per client and stretch, a number that grows with the length of the
log but not with its traffic.

:func:`page_steps` does need every request next to its successor. It orders each client minute by minute, in
any number of tasks, and joins the ends: the last request of a minute is followed by the client's next first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.stamps import stamp_time
from logloom.operators import access_log as logs

PAUSE_MS = 30 * 60_000
MINUTE_MS = 60_000
DAY_MS = 86_400_000


def page_requests(lines: DataFrame, **more: int) -> DataFrame:
    """``file, byte_offset, ip, url, bytes, at_ms`` of every line that parses and has a readable stamp.

    ``at_ms`` is the stamp's wall-clock time in epoch milliseconds, taken as UTC. ``more`` names further text
    columns and the token each comes from.
    """
    fields = [("ip", "string"), ("stamp", "string"), ("url", "string"), ("bytes", "bigint"), *((name, "string") for name in more)]
    parsed = logs.parse_access_log(lines.select("file", "byte_offset", "line"), fields, [*logs.LOG_POSITIONS, *more.values()])
    # One-element explode: the time is read once, though it is both a column and a condition.
    timed = parsed.select("*", F.explode(F.array(F.unix_millis(stamp_time(F.col("stamp"))))).alias("at_ms"))
    return timed.where(F.col("at_ms").isNotNull()).drop("stamp")


def _stretch(width_ms: int) -> Column:
    return F.floor(F.col("at_ms") / max(width_ms, 1)).alias("stretch")


def _begins(start: str, end: str, in_order, pause_ms: int) -> Column:
    """True where a row begins a visit: the client's first one, or more than ``pause_ms`` after the last."""
    before = F.lag(end).over(in_order)
    return before.isNull() | (F.col(start) - before > pause_ms)


def visits(requests: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """``ip, start_ms, end_ms, requests, bytes, entry_url, exit_url``: one row per visit.

    Requests at the same time are ordered by file and byte offset.
    """
    page = F.struct("at_ms", "file", "byte_offset", "url")
    parts = requests.groupBy("ip", _stretch(pause_ms)).agg(
        F.min(page).alias("first"), F.max(page).alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    in_order = Window.partitionBy("ip").orderBy("stretch")
    marked = parts.withColumn("begins", _begins("first.at_ms", "last.at_ms", in_order, pause_ms).cast("int"))
    numbered = marked.withColumn("visit", F.sum("begins").over(in_order))
    whole = numbered.groupBy("ip", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")
    )
    return whole.select(
        "ip",
        F.col("first.at_ms").alias("start_ms"),
        F.col("last.at_ms").alias("end_ms"),
        "requests",
        "bytes",
        F.col("first.url").alias("entry_url"),
        F.col("last.url").alias("exit_url"),
    )


def page_steps(requests: DataFrame, pause_ms: int = PAUSE_MS, minute_ms: int = MINUTE_MS) -> DataFrame:
    """``url, next_url, steps``: how often a visit went from one page straight to the other."""
    in_minute = Window.partitionBy("ip", "stretch").orderBy("at_ms", "file", "byte_offset")
    followed = requests.select("ip", "url", "at_ms", "file", "byte_offset", _stretch(minute_ms)).select(
        "ip",
        "stretch",
        "url",
        "at_ms",
        F.lead("url").over(in_minute).alias("next_url"),
        F.lead("at_ms").over(in_minute).alias("next_ms"),
        F.lag("at_ms").over(in_minute).isNull().alias("is_first"),
    )
    ends = followed.where(F.col("is_first") | F.col("next_ms").isNull())
    page = lambda which: F.max(F.when(which, F.struct("at_ms", "url")))
    ends = ends.groupBy("ip", "stretch").agg(page(F.col("is_first")).alias("first"), page(F.col("next_ms").isNull()).alias("last"))
    after = F.lead("first").over(Window.partitionBy("ip").orderBy("stretch"))
    across = ends.select("last.url", "last.at_ms", after.alias("after")).select(
        "url", "at_ms", F.col("after.url").alias("next_url"), F.col("after.at_ms").alias("next_ms")
    )
    steps = followed.select("url", "at_ms", "next_url", "next_ms").unionByName(across)
    steps = steps.where(F.col("next_ms") - F.col("at_ms") <= pause_ms)
    return steps.groupBy("url", "next_url").agg(F.count(F.lit(1)).alias("steps"))


def visit_report(requests: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """``date, requests, bytes, visitors, new_visitors, visits, bounces, visit_seconds`` per stamped day.

    A visit counts for the day it begins on, a client as new on its first day in ``requests``.
    """
    parts = requests.groupBy("ip", F.floor(F.col("at_ms") / DAY_MS).alias("day"), _stretch(pause_ms)).agg(
        F.min("at_ms").alias("start_ms"), F.max("at_ms").alias("end_ms"), F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")
    )
    in_order = Window.partitionBy("ip").orderBy("start_ms", "day")
    day_before = F.lag("day").over(in_order)
    marked = parts.select(
        "*",
        _begins("start_ms", "end_ms", in_order, pause_ms).alias("begins"),
        day_before.isNull().alias("is_new"),
        (day_before.isNull() | (day_before != F.col("day"))).alias("is_visitor"),
    )
    visit = Window.partitionBy("ip", "visit")
    whole = marked.withColumn("visit", F.sum(F.col("begins").cast("int")).over(in_order)).select(
        "*", F.sum("n").over(visit).alias("visit_n"), F.max("end_ms").over(visit).alias("visit_end_ms")
    )
    lasted = F.when(F.col("begins"), F.col("visit_end_ms") - F.col("start_ms")).otherwise(0)
    return whole.groupBy(F.translate(F.date_from_unix_date(F.col("day").cast("int")).cast("string"), "-", "/").alias("date")).agg(
        F.sum("n").alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.count_if("is_visitor").alias("visitors"),
        F.count_if("is_new").alias("new_visitors"),
        F.count_if("begins").alias("visits"),
        F.count_if(F.col("begins") & (F.col("visit_n") == 1)).alias("bounces"),
        (F.sum(lasted) / 1000).cast("bigint").alias("visit_seconds"),
    )
