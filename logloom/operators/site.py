"""How a site is used and what it costs: missing pages, rushes of requests, paths to a purchase, shared accounts
and billable bandwidth.

Except for :func:`broken_links`, which reads raw lines, input is the output of :func:`visits.page_requests`. One client
or server may own a large part of the log, so its requests are summed up per second or interval before they are put in
order, or put in order slot by slot, each slot in any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators import access_log as logs
from logloom.operators.components import connected_components
from logloom.session import materialize

USER, STATUS, REFERER = 2, 8, 10
HOUR_S, DAY_S = 3600, 86_400
#: Seconds of an interval of billed traffic.
INTERVAL_S = 300


def broken_links(lines: DataFrame, status: str = "404") -> DataFrame:
    """``url, referer, requests, clients``: pages answered with ``status``, and the pages that linked to them.

    Lines need 11 tokens; their size may be missing. The referer ``-`` stands for none.
    """
    tokens = logs.with_tokens(lines.select("line")).where(F.size("_tokens") >= logs.MIN_CLEAN_TOKENS)
    missing = tokens.where(F.get("_tokens", STATUS) == status).select(
        F.get("_tokens", logs.URL).alias("url"),
        F.regexp_replace(F.get("_tokens", REFERER), r'^"|"\z', "").alias("referer"),
        F.get("_tokens", logs.IP).alias("ip"),
    )
    by_client = missing.groupBy("url", "referer", "ip").agg(F.count(F.lit(1)).alias("n"))
    return by_client.groupBy("url", "referer").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("clients"))


def request_peaks(requests: DataFrame, window_s: int = 60) -> DataFrame:
    """``ip, requests, start_ms``: the most requests of each client within ``window_s`` seconds, and when that first began.

    A client's seconds are ordered hour by hour. The first seconds of an hour are copied to the hour before, whose last
    windows reach into it.
    """
    slot_s = max(window_s, HOUR_S)
    seconds = requests.groupBy("ip", F.floor(F.col("at_ms") / 1000).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / slot_s)
    slots = F.when(F.pmod("at", F.lit(slot_s)) < window_s - 1, F.array(own, own - 1)).otherwise(F.array(own))
    ahead = Window.partitionBy("ip", "slot").orderBy("at").rangeBetween(0, window_s - 1)
    windows = seconds.select("ip", "at", "n", F.explode(slots).alias("slot")).withColumn("requests", F.sum("n").over(ahead))
    best = F.max(F.struct("requests", (-F.col("at")).alias("early")))
    return windows.where(own == F.col("slot")).groupBy("ip").agg(best.alias("best")).select(
        "ip", "best.requests", (F.col("best.early") * -1000).alias("start_ms")
    )


def _latest_before(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with the greatest ``value`` of the same client's earlier requests as ``name``.

    Clients are ordered slot by slot; what earlier slots hold comes from one row per client and slot.
    """
    by_slot = rows.groupBy("ip", "slot").agg(F.max(value).alias("own"))
    earlier = Window.partitionBy("ip").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slot.select("ip", "slot", F.max("own").over(earlier).alias("carried"))
    within = Window.partitionBy("ip", "slot").orderBy("at_ms", "file", "byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    ordered = rows.withColumn("within", F.max(value).over(within))
    return ordered.join(carried, ["ip", "slot"]).withColumn(name, F.greatest("within", "carried")).drop("within", "carried")


def page_funnel(requests: DataFrame, pages: Sequence[str], limit_s: int) -> DataFrame:
    """``step, url, clients``: how many clients asked for the first ``step`` pages in this order within ``limit_s`` seconds.

    Other requests may lie between. Each request for a page is given the latest start of a path that leads to it; if even
    that is too long ago, the path ends there.
    """
    on_path = requests.where(F.col("url").isin(*pages))
    rows = on_path.select("ip", "url", "at_ms", "file", "byte_offset", F.floor(F.col("at_ms") / (HOUR_S * 1000)).alias("slot"))
    rows = rows.withColumn("start", F.when(F.col("url") == pages[0], F.col("at_ms"))).withColumn("steps", F.when(F.col("start").isNotNull(), 1).otherwise(0))
    for step, page in enumerate(pages[1:], 2):
        rows = _latest_before(materialize(rows, "funnel-step"), "start", "before")
        reached = (F.col("url") == page) & (F.col("at_ms") - F.col("before") <= limit_s * 1000)
        rows = rows.withColumn("start", F.when(reached, F.col("before"))).drop("before")
        rows = rows.withColumn("steps", F.when(F.col("start").isNotNull(), step).otherwise(F.col("steps")))
    reached = rows.groupBy("ip").agg(F.max("steps").alias("steps"))
    counts = reached.agg(*[F.count_if(F.col("steps") >= i).alias(f"clients_{i}") for i in range(1, len(pages) + 1)])
    lines = [F.struct(F.lit(i).alias("step"), F.lit(p).alias("url"), F.col(f"clients_{i}").alias("clients")) for i, p in enumerate(pages, 1)]
    return counts.select(F.inline(F.array(*lines)))


def linked_clients(requests: DataFrame) -> DataFrame:
    """``ip, group_ip, ips, users``: clients joined by user names they share, directly or through other clients.

    Input has the column ``user``. A group is named by its smallest ip; clients without a user name are left out.
    """
    named = requests.where(~F.col("user").isin("-", "")).select("ip", "user").distinct()
    # Clients and users are nodes of one graph; the letters keep them apart and let clients come first.
    links = named.select(F.concat(F.lit("i"), "ip").alias("a"), F.concat(F.lit("u"), "user").alias("b"))
    nodes = connected_components(links)
    is_client = F.startswith("node", F.lit("i"))
    sizes = nodes.groupBy("component").agg(F.count_if(is_client).alias("ips"), F.count_if(~is_client).alias("users"))
    name = lambda node: F.expr(f"substring({node}, 2)")
    return nodes.where(is_client).join(sizes, "component").select(name("node").alias("ip"), name("component").alias("group_ip"), "ips", "users")


def _rank_from_top(month_days: Column) -> Column:
    """The place, counted from the largest, of the 95th percentile of all intervals of a month."""
    intervals = month_days * (DAY_S // INTERVAL_S)
    return intervals - F.ceil(intervals * 95 / 100) + 1


def billed_bandwidth(requests: DataFrame) -> DataFrame:
    """``server, month, bytes, peak, billed`` of each server and month: total traffic, that of the busiest five minutes, and
    the 95th percentile over all five-minute intervals of the month, quiet ones included.

    The server is the log file's name without ``.log``.
    """
    server = F.regexp_replace(F.substring_index("file", "/", -1), r"\.log\z", "").alias("server")
    traffic = requests.groupBy(server, F.floor(F.col("at_ms") / (INTERVAL_S * 1000)).alias("interval")).agg(F.sum("bytes").alias("bytes"))
    date = F.date_from_unix_date(F.floor(F.col("interval") * INTERVAL_S / DAY_S).cast("int"))
    traffic = traffic.select("server", "bytes", F.trunc(date, "month").alias("month"))
    # At most 8,928 intervals a group.
    group = Window.partitionBy("server", "month")
    ranked = traffic.select("*", F.row_number().over(group.orderBy(F.desc("bytes"))).alias("place"), F.count(F.lit(1)).over(group).alias("busy"))
    days = F.dayofmonth(F.last_day("month"))
    quiet = days * (DAY_S // INTERVAL_S) - F.col("busy")
    # Intervals without requests have traffic 0 and stand before those that are not above it.
    place = F.col("place") + F.when(F.col("bytes") > 0, 0).otherwise(quiet)
    billed = F.max(F.when(place == _rank_from_top(days), F.col("bytes")))
    peak = F.max(F.when(quiet > 0, F.greatest("bytes", F.lit(0))).otherwise(F.col("bytes")))
    totals = ranked.groupBy("server", "month").agg(F.sum("bytes").alias("bytes"), peak.alias("peak"), F.coalesce(billed, F.lit(0)).alias("billed"))
    return totals.withColumn("month", F.translate(F.substring(F.col("month").cast("string"), 1, 7), "-", "/"))
