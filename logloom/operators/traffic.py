"""Traffic totals over parsed access-log lines.

Inputs are the output of :func:`logloom.operators.access_log.parse_access_log` (``ip``, ``date``,
``url``, ``upflow``), optionally with the ``file`` column. Every grouping here is an
aggregation with a map-side partial step, so a client IP that sends a tenth of all lines
reaches the shuffle as one partial row per map task, not as its lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.ordering import ranked_top
from logloom.sources.text import folder_day

HOUR_MS = 3_600_000


def bytes_by_ip(parsed: DataFrame) -> DataFrame:
    """``ip, sum``: total ``upflow`` per client IP (exact text), largest first, then by IP."""
    totals = parsed.groupBy("ip").agg(F.sum("upflow").cast("bigint").alias("sum"))
    return totals.orderBy(F.desc("sum"), F.asc("ip"))


# Per-IP totals in SQL over a named view of parsed lines, ordered by the aggregate's alias.
BYTES_BY_IP_SQL = "SELECT ip, CAST(SUM(upflow) AS BIGINT) AS sum FROM {view} GROUP BY ip ORDER BY sum DESC, ip"


def bytes_by_ip_sql(parsed: DataFrame) -> DataFrame:
    """The same totals as :func:`bytes_by_ip`, run as SQL over a temporary view of ``parsed``."""
    return parsed.sparkSession.sql(BYTES_BY_IP_SQL, view=parsed)


def top_ips(parsed: DataFrame, k: int = 10) -> DataFrame:
    """``rank, ip, sum`` of the ``k`` IPs with the largest totals."""
    totals = parsed.groupBy("ip").agg(F.sum("upflow").cast("bigint").alias("sum"))
    return ranked_top(totals, [F.desc("sum"), F.asc("ip")], k)


def bytes_by_day_ip(parsed: DataFrame, file: str = "file") -> DataFrame:
    """``day, ip, sum, lines`` per day folder (where the line was filed) and IP."""
    return (
        parsed.withColumn("day", folder_day(F.col(file)))
        .groupBy("day", "ip")
        .agg(F.sum("upflow").cast("bigint").alias("sum"), F.count(F.lit(1)).alias("lines"))
    )


def bytes_by_stamp_day(parsed: DataFrame) -> DataFrame:
    """``date, ip, sum, lines`` per stamped day and IP; unreadable stamps group under ``""``."""
    return parsed.groupBy("date", "ip").agg(
        F.sum("upflow").cast("bigint").alias("sum"), F.count(F.lit(1)).alias("lines")
    )


def traffic_by_hour(parsed_with_epoch: DataFrame, epoch: str = "epoch_ms") -> DataFrame:
    """``hour_ms, requests, bytes`` per hour of the stamp (unreadable stamps fall in hour 0)."""
    hour = (F.floor(F.col(epoch) / HOUR_MS) * HOUR_MS).cast("bigint")
    return parsed_with_epoch.groupBy(hour.alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("upflow").cast("bigint").alias("bytes")
    )


def url_hits(parsed: DataFrame) -> DataFrame:
    """``url, count``: parsed requests per URL, compared as exact text."""
    return parsed.groupBy("url").agg(F.count(F.lit(1)).alias("count"))


def distinct_ips_by_day(parsed: DataFrame, file: str = "file") -> DataFrame:
    """``day, ips, lines``: exact distinct IPs and parsed lines per day folder."""
    return (
        parsed.withColumn("day", folder_day(F.col(file)))
        .groupBy("day")
        .agg(F.count_distinct("ip").alias("ips"), F.count(F.lit(1)).alias("lines"))
    )


def approx_distinct_ips_by_day(parsed: DataFrame, rsd: float = 0.01, file: str = "file") -> DataFrame:
    """``day, approx_ips``: HyperLogLog++ estimate of distinct IPs per day folder.

    With a relative standard deviation of 1% the estimate is within 5% with overwhelming
    probability. Sketches merge map-side, so the shuffle carries one sketch per day per task.
    """
    return (
        parsed.withColumn("day", folder_day(F.col(file)))
        .groupBy("day")
        .agg(F.approx_count_distinct("ip", rsd).cast("bigint").alias("approx_ips"))
    )


def heavy_hitter_ips(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """``ip, approx_sum`` for IPs carrying at least ``share`` of all bytes.

    Per-IP totals come from a partial-then-final aggregation (exact, and the shuffle carries
    at most one row per IP per task); the overall total is a scalar subquery over the same
    totals, evaluated once.
    """
    totals = parsed.groupBy("ip").agg(F.sum("upflow").cast("bigint").alias("approx_sum"))
    grand = totals.agg(F.sum(F.col("approx_sum").cast("decimal(28,0)"))).scalar()
    return totals.where(F.col("approx_sum") >= grand * F.lit(share)).select("ip", "approx_sum")


def bytes_quantiles_by_day(parsed: DataFrame, accuracy: int = 2_000, file: str = "file") -> DataFrame:
    """``day, p50, p90, p99`` of ``upflow`` per day folder from mergeable quantile sketches."""
    ranks = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    q = F.kll_sketch_get_quantile_bigint(F.kll_sketch_agg_bigint("upflow", accuracy), ranks)
    return (
        parsed.withColumn("day", folder_day(F.col(file)))
        .groupBy("day")
        .agg(q.alias("_q"))
        .select(
            "day",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


STATUS = 8


def status_by_day(parsed_with_status: DataFrame, file: str = "file") -> DataFrame:
    """``day, status, requests, bytes`` per day folder and status token (exact text)."""
    return (
        parsed_with_status.withColumn("day", folder_day(F.col(file)))
        .groupBy("day", "status")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("upflow").cast("bigint").alias("bytes"))
    )


def traffic_spikes(day_totals: DataFrame, factor: float | Decimal = 3, days: int = 7) -> DataFrame:
    """``day, ip, sum, week_before``: days on which a regular client's total is more than ``factor`` times its
    average over the ``days`` calendar days before.

    ``day_totals`` has one row (day, ip, sum) per day folder and client. A client is regular on a day if it has a
    row on each of the days before, so a missing day folder leaves the following days without results. The
    comparison is exact: whole totals are multiplied, no average is rounded.
    """
    dated = day_totals.withColumn("_day", F.unix_date(F.try_to_date("day", "yyyy/MM/dd"))).where(F.col("_day").isNotNull())
    before = Window.partitionBy("ip").orderBy("_day").rangeBetween(-days, -1)  # by calendar, not by row
    seen = dated.select("day", "ip", "sum", F.sum("sum").over(before).alias("week_before"), F.count(F.lit(1)).over(before).alias("_days"))
    whole = lambda name: F.col(name).cast("decimal(20,0)")
    spiked = whole("sum") * days > whole("week_before") * F.lit(Decimal(str(factor)))
    return seen.where((F.col("_days") == days) & spiked).select("day", "ip", "sum", "week_before")


def audit_totals(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """``ip, stored, logged, difference`` for the IPs whose totals differ or that only one side has.

    ``stored`` are rows of the traffic table (ip, sum), repeats included; ``logged`` are parsed lines (ip, upflow). Both
    are summed in one grouping, so an IP of either side alone stays, with null for the other.
    """
    nothing = F.lit(None).cast("bigint")
    both = stored.select("ip", F.col("sum").alias("stored"), nothing.alias("logged")).unionByName(
        logged.select("ip", nothing.alias("stored"), F.col("upflow").alias("logged"))
    )
    totals = both.groupBy("ip").agg(F.sum("stored").alias("stored"), F.sum("logged").alias("logged"))
    difference = F.coalesce("stored", F.lit(0)) - F.coalesce("logged", F.lit(0))
    return totals.where(~F.col("stored").eqNullSafe(F.col("logged"))).select("ip", "stored", "logged", difference.alias("difference"))
