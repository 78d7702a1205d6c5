"""Access-log jobs over the ``access_log`` table (``file, byte_offset, line``).

``file`` is the path of the log file holding the line, ``weblogs/yyyy/MM/dd/<host>.log``, where
the day folder is the day the file was shipped. Selecting one day is a prefix filter on
``file`` that reaches the parquet scan, so a table sorted or partitioned by file path only
reads that day. :func:`export_day_traffic_from_files` runs the flagship export straight from
a tree of text files instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.stamps import stamp_epoch_millis
from logloom.operators import access_log as logs
from logloom.operators import traffic
from logloom.session import materialize, run_dir
from logloom.sinks import text as text_sink
from logloom.sinks import log_archive, traffic_table
from logloom.sources.tables import read_table
from logloom.sources.text import day_folder, folder_day, in_day_folder, read_day_folder

LOG_ROOT = "weblogs"
DEFAULT_DAY = "2021/11/22"


LINE_COLUMNS = ["file", "byte_offset", "line"]


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the access log: ``file, byte_offset, line``."""
    return read_table(spark, tables_dir, "access_log").select(*LINE_COLUMNS)


def _days_filter(table: DataFrame, days: list[str], root: str):
    """A filter selecting the lines of the given day folders.

    On a table partitioned by ``day`` (see :func:`partition_log_by_day`) the filter is on the
    partition column, so only those days' folders are listed; otherwise it tests the path,
    pushing a prefix filter to the scan when there is a single day.
    """
    if "day" in table.columns:
        day_type = table.schema["day"].dataType
        keys = [F.lit(day_folder(d).replace("/", "-")).cast(day_type) for d in days]
        return F.col("day").isin(*keys) & (folder_day(F.col("file")).isin(*[day_folder(d) for d in days]))
    if len(days) == 1:
        return in_day_folder("file", root, days[0])
    folders = sorted(f"{root.rstrip('/')}/{day_folder(d)}" for d in days)
    within = (F.col("file") >= f"{folders[0]}/") & (F.col("file") < f"{folders[-1]}0")  # 0 follows / in order
    own = folder_day(F.col("file"))
    directly = F.concat(F.lit(f"{root.rstrip('/')}/"), own, F.lit("/"), F.substring_index("file", "/", -1)) == F.col("file")
    return within & directly & own.isin(*[day_folder(d) for d in days])


def day_lines(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, root: str = LOG_ROOT) -> DataFrame:
    """Lines filed directly in ``<root>/<day>/``."""
    table = read_table(spark, tables_dir, "access_log")
    return table.where(_days_filter(table, [day], root)).select(*LINE_COLUMNS)


def partition_log_by_day(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Re-lay the log table out as ``<out>/day=yyyy-MM-dd/`` (day of the file's folder).

    Daily jobs then read one day's files only: a filter on ``day`` is a partition filter,
    applied to the file listing before any file is opened. Rows are range-partitioned on
    (day, file, byte_offset): each task writes a contiguous stretch of a few day folders, and
    a very large file is split over several tasks instead of landing on one.
    """
    lines = access_lines(spark, tables_dir)
    day = F.translate(folder_day(F.col("file")), "/", "-")
    laid_out = lines.withColumn("day", day).repartitionByRange("day", "file", "byte_offset")
    laid_out.write.partitionBy("day").parquet(out)
    return out


def partitioned_day_lines(spark: SparkSession, path: str, day: str = DEFAULT_DAY) -> DataFrame:
    """``file, byte_offset, line`` of one day from a table written by :func:`partition_log_by_day`."""
    table = spark.read.schema("file string, byte_offset bigint, line string, day string").parquet(path)
    wanted = day_folder(day).replace("/", "-")
    return table.where(F.col("day") == wanted).select("file", "byte_offset", "line")


# --- the flagship export -------------------------------------------------------------------


def day_traffic(lines: DataFrame) -> DataFrame:
    """Per-IP byte totals of a set of log lines, largest first (rejected lines skipped).

    Parsed tokens are bound to the run-time schema ``ip, date, url, upflow`` and totalled in SQL
    over a temporary view; Catalyst prunes the unused ``date`` and ``url`` away.
    """
    parsed = logs.parse_access_log(lines, fields=logs.LOG_FIELDS, positions=logs.LOG_POSITIONS)
    return traffic.bytes_by_ip_sql(parsed)


def day_totals(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, root: str = LOG_ROOT) -> DataFrame:
    """``ip, sum``: body bytes per client IP for one day folder, largest first, then by IP."""
    return day_traffic(day_lines(spark, tables_dir, day, root))


def traffic_by_ip(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, target: str | None = None, root: str = LOG_ROOT
) -> DataFrame:
    """The flagship job for one day folder: count the rejected lines by reason, total the body
    bytes per client IP, and store the totals exactly once in the traffic table ``target``
    (by default a new copy of ``upflow``). Returns the stored ``ip, sum`` rows, largest first.

    The reject counts are written next to the export, in ``<target>_rejected``.
    """
    if target is None:
        target = _seeded_table(spark, tables_dir, "upflow")
    # Rejected lines have a reason and no IP, so one pass over the day gives both results.
    tagged = logs.tag_access_log(day_lines(spark, tables_dir, day, root)).groupBy("reason", "ip")
    groups = materialize(tagged.agg(F.sum("upflow").alias("sum"), F.count(F.lit(1)).alias("lines")), "day-groups")
    rejected = groups.where(F.col("reason").isNotNull()).select("reason", "lines")
    rejected.write.mode("overwrite").parquet(f"{target.rstrip('/')}_rejected")
    return _stored(groups.where(F.col("reason").isNull()), target, day_folder(day).replace("/", "-"))


def export_day_traffic(lines: DataFrame, target: str, key: str | None = None) -> DataFrame:
    """Compute a day's totals and store them in the traffic folder ``target``.

    With ``key`` the export is written exactly once under that key (a rerun replaces an
    earlier attempt); without it the rows are appended as plain inserts under a new key.
    Returns the rows this export stored, read back from its own load of the table.
    """
    parsed = logs.parse_access_log(lines)
    return _stored(parsed.groupBy("ip").agg(F.sum("upflow").alias("sum")), target, key)


def _stored(totals: DataFrame, target: str, key: str | None) -> DataFrame:
    """Store ``ip, sum`` rows in any order; return them from the table, largest first."""
    if key is None:
        key = traffic_table.append_totals(totals, target)
    else:
        traffic_table.export_totals_once(totals, target, key)
    stored = traffic_table.read_loads(totals.sparkSession, target).where(F.col(traffic_table.LOAD) == key)
    return stored.select(*traffic_table.TABLE_COLUMNS).orderBy(F.desc("sum"), F.asc("ip"))


def export_day_traffic_from_files(
    spark: SparkSession, log_root: str, day: str, target: str, exactly_once: bool = True
) -> DataFrame:
    """The flagship job on text files: read ``<log_root>/yyyy/MM/dd/``, total bytes per IP,
    count the rejected lines and store the totals in ``target``.

    Returns the totals; ``rejected`` lines can be inspected with :func:`rejected_in_files`.
    """
    lines = read_day_folder(spark, log_root, day)
    key = day_folder(day).replace("/", "-") if exactly_once else None
    return export_day_traffic(lines, target, key)


def rejected_in_files(spark: SparkSession, log_root: str, day: str) -> DataFrame:
    """``reason, lines``: how many lines of one day folder were rejected, and why."""
    rejects = logs.access_log_rejects(read_day_folder(spark, log_root, day))
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def _seeded_table(spark: SparkSession, tables_dir: str, label: str) -> str:
    target = run_dir(spark, label)
    traffic_table.seed_traffic_table(read_table(spark, tables_dir, "upflow"), target)
    return target


def upflow_append(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, runs: int = 2) -> DataFrame:
    """The traffic table after ``runs`` plain-insert exports of one day (rows stored ``runs`` times)."""
    target = _seeded_table(spark, tables_dir, "upflow-append")
    lines = day_lines(spark, tables_dir, day)
    for _ in range(runs):
        export_day_traffic(lines, target)
    return traffic_table.read_traffic_table(spark, target)


def traffic_export_rerun(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, attempts: int = 2) -> DataFrame:
    """The traffic table after an exactly-once export of one day, run ``attempts`` times."""
    target = _seeded_table(spark, tables_dir, "upflow-once")
    lines = day_lines(spark, tables_dir, day)
    key = day_folder(day).replace("/", "-")
    for _ in range(attempts):
        export_day_traffic(lines, target, key)
    return traffic_table.read_traffic_table(spark, target)


def _catalog_table(spark: SparkSession, tables_dir: str) -> str:
    """The name of a new catalog table that holds the rows of ``upflow``."""
    name = f"upflow_{run_dir(spark, 'm').rsplit('-', 1)[-1]}"
    traffic_table.create_traffic_catalog_table(spark, name, read_table(spark, tables_dir, "upflow"))
    return name


def upflow_merge(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The traffic table after merging one day's totals into one cumulative row per IP."""
    name = _catalog_table(spark, tables_dir)
    totals = day_traffic(day_lines(spark, tables_dir, day))
    traffic_table.merge_totals(spark, name, totals)
    return spark.table(name)


def upflow_audit(spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """``ip, stored, logged, difference`` of the IPs whose total in the traffic table differs from the log.

    ``first`` and ``last`` bound the day folders that the table should hold; by default it should hold all.
    """
    lines, day = access_lines(spark, tables_dir), folder_day(F.col("file"))
    if first:
        lines = lines.where(day >= day_folder(first))
    if last:
        lines = lines.where((day <= day_folder(last)) & (day != ""))
    return traffic.audit_totals(read_table(spark, tables_dir, "upflow"), logs.parse_access_log(lines))


def _days(first: str, last: str) -> list[str]:
    start = dt.datetime.strptime(day_folder(first), "%Y/%m/%d").date()
    end = dt.datetime.strptime(day_folder(last), "%Y/%m/%d").date()
    return [(start + dt.timedelta(days=i)).strftime("%Y/%m/%d") for i in range((end - start).days + 1)]


def export_day_range(lines: DataFrame, first: str, last: str, target: str) -> list[str]:
    """Export every day folder from ``first`` to ``last`` to ``target`` in one job, one load per
    day, skipping days already exported. Returns the load keys of the range."""
    spark = lines.sparkSession
    days = _days(first, last)
    keys = {d: d.replace("/", "-") for d in days}
    done = traffic_table.exported_loads(spark, target)
    todo = [d for d in days if keys[d] not in done]
    if todo:
        day = folder_day(F.col("file"))
        parsed = logs.parse_access_log(lines.where(day.isin(todo)).withColumn("_day", day))
        totals = parsed.groupBy("_day", "ip").agg(F.sum("upflow").cast("bigint").alias("sum"))
        rows = totals.select("ip", "sum", F.translate("_day", "/", "-").alias(traffic_table.LOAD))
        rows.write.partitionBy(traffic_table.LOAD).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(target)
    return [keys[d] for d in days]


def traffic_day_range(
    spark: SparkSession, tables_dir: str, first: str = "2021/11/16", last: str = "2021/11/22"
) -> DataFrame:
    """``day, ip, sum`` of the per-day exports from ``first`` to ``last``, read from the table."""
    target = run_dir(spark, "upflow-days")
    table = read_table(spark, tables_dir, "access_log")
    lines = table.where(_days_filter(table, _days(first, last), LOG_ROOT)).select(*LINE_COLUMNS)
    keys = export_day_range(lines, first, last, target)
    stored = traffic_table.read_loads(spark, target).where(F.col(traffic_table.LOAD).isin(keys))
    return stored.select(F.translate(traffic_table.LOAD, "-", "/").alias("day"), "ip", "sum")


def traffic_top_ips(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """``rank, ip, sum`` of the ``k`` busiest IPs of one day folder."""
    return traffic.top_ips(logs.parse_access_log(day_lines(spark, tables_dir, day)), k)


def traffic_report_lines(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write ``ip: sum`` report lines of one day to a folder; return the lines read back."""
    totals = day_totals(spark, tables_dir, day)
    path = run_dir(spark, "traffic-report")
    text_sink.write_lines(totals.select(text_sink.report_line("{}: {}", "ip", "sum")), path)
    return text_sink.read_lines(spark, path)


# --- parsing and cleaning -----------------------------------------------------------------


def access_log_parse(spark: SparkSession, tables_dir: str, on_malformed: str = "drop") -> DataFrame:
    """``file, byte_offset, ip, date, url, upflow`` for every line that parses.

    The rejected lines are written to a quarantine folder; parsed lines are not written again. With
    ``on_malformed="fail"`` the first malformed line fails the job instead.
    """
    if on_malformed == "drop":
        access_log_rejects(spark, tables_dir)
    return logs.parse_access_log(access_lines(spark, tables_dir), on_malformed=on_malformed)


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that do not parse, with their reason, from the quarantine folder."""
    return materialize(logs.access_log_rejects(access_lines(spark, tables_dir)), "access-log-rejects")


def access_log_day_lines(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """``file, byte_offset, value``: the lines of one day folder, whatever their stamps say."""
    return day_lines(spark, tables_dir, day).select("file", "byte_offset", F.col("line").alias("value"))


def access_log_drop_short(spark: SparkSession, tables_dir: str, min_tokens: int = 11) -> DataFrame:
    """Lines with at least ``min_tokens`` space-separated tokens, unchanged."""
    return logs.drop_short_lines(access_lines(spark, tables_dir), min_tokens)


def access_log_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, byte_offset, date``: the stamped day of every line, ``""`` when unreadable."""
    return logs.with_stamp_date(access_lines(spark, tables_dir)).select("file", "byte_offset", "date")


def access_log_epoch_millis(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """``file, byte_offset, epoch_ms``: every line's stamp in milliseconds, 0 when unreadable."""
    return logs.with_epoch_millis(access_lines(spark, tables_dir), tz).select("file", "byte_offset", "epoch_ms")


def log_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``ip,date,url,bytes`` lines (11+ tokens) as a text folder; return the lines read back."""
    path = run_dir(spark, "log-clean")
    text_sink.write_lines(logs.clean_log_lines(access_lines(spark, tables_dir)), path)
    return text_sink.read_lines(spark, path)


def log_clean_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned fields as quoted CSV; return the four columns read back as CSV."""
    path = run_dir(spark, "log-clean-csv")
    text_sink.write_quoted_csv(logs.clean_log_fields(access_lines(spark, tables_dir)), path)
    schema = "ip string, date string, url string, bytes string"
    return text_sink.read_quoted_csv(spark, path, schema)


def access_log_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day folder: lines, parsed, too_few_tokens, bad_bytes, bad_date, late."""
    return logs.quality_by_day(access_lines(spark, tables_dir))


def access_log_archive(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """``file, byte_offset, ip, date, url, upflow``: the archive of the whole log, filed by stamped day.

    All day folders but the last are loaded at once; the last one is added by itself, as a daily run would do,
    and then loaded again, as after a failed run.
    """
    archive = archive or run_dir(spark, "log-archive")
    lines, day = access_lines(spark, tables_dir), folder_day(F.col("file"))
    newest = lines.agg(F.max(day)).first()[0]
    if newest:
        log_archive.load_folders(lines.where(day < newest), archive)
        for _ in range(2):
            log_archive.load_folders(lines, archive, [newest])
    return log_archive.read_archive(spark, archive)


def forget_clients(spark: SparkSession, archive: str, table: str, ips: Sequence[str]) -> None:
    """Erase clients from the log ``archive`` and from catalog table ``table`` of exported totals.

    The archive remembers them, so its later loads leave them out; exports do so by
    :func:`log_archive.without_forgotten`. After a stop, run it again.
    """
    log_archive.forget_clients(spark, archive, ips)
    traffic_table.erase_clients(spark, table, log_archive.forgotten_clients(spark, archive))


def access_log_forget_clients(
    spark: SparkSession, tables_dir: str, ips: Sequence[str] = ("192.168.77.10", "172.20.1.1")
) -> DataFrame:
    """``file, byte_offset, ip, date, url, upflow``: the archive of the whole log after the clients ``ips`` were erased
    from it and from the traffic table, and the whole log was loaded again."""
    archive, lines = run_dir(spark, "log-archive"), access_lines(spark, tables_dir)
    log_archive.load_folders(lines, archive)
    forget_clients(spark, archive, _catalog_table(spark, tables_dir), ips)
    log_archive.load_folders(lines, archive)
    return log_archive.read_archive(spark, archive)


# --- totals over the whole log ------------------------------------------------------------


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_access_log(access_lines(spark, tables_dir))


def traffic_by_day_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, ip, sum, lines`` per day folder and IP over the whole tree."""
    return traffic.bytes_by_day_ip(_parsed(spark, tables_dir))


def traffic_spikes(spark: SparkSession, tables_dir: str, factor: float = 3) -> DataFrame:
    """``day, ip, sum, week_before``: days on which a client that came every day of the week before sent more than
    ``factor`` times its daily average."""
    return traffic.traffic_spikes(traffic.bytes_by_day_ip(_parsed(spark, tables_dir)), factor)


def traffic_by_stamp_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``date, ip, sum, lines`` per stamped day and IP, late lines gathered from later folders."""
    return traffic.bytes_by_stamp_day(_parsed(spark, tables_dir))


def traffic_by_hour(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """``hour_ms, requests, bytes`` per hour of the stamp in zone ``tz``."""
    fields, positions = [("stamp", "string"), ("upflow", "bigint")], [logs.STAMP, logs.BYTES]
    parsed = logs.parse_access_log(access_lines(spark, tables_dir), fields, positions)
    return traffic.traffic_by_hour(parsed.withColumn("epoch_ms", stamp_epoch_millis(F.col("stamp"), tz)))


def url_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``url, count`` of parsed requests per URL, exact text."""
    return traffic.url_hits(_parsed(spark, tables_dir))


def distinct_ips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, ips, lines``: distinct client IPs and parsed lines per day folder."""
    return traffic.distinct_ips_by_day(_parsed(spark, tables_dir))


def distinct_ips_by_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, approx_ips``: sketch estimate of distinct IPs per day folder."""
    return traffic.approx_distinct_ips_by_day(_parsed(spark, tables_dir))


def heavy_hitter_ips_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """``ip, approx_sum`` for IPs carrying at least ``share`` of all parsed bytes."""
    return traffic.heavy_hitter_ips(_parsed(spark, tables_dir), share)


def bytes_quantiles_by_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, p50, p90, p99`` of response bytes per day folder."""
    return traffic.bytes_quantiles_by_day(_parsed(spark, tables_dir))


def access_log_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, status, requests, bytes``: parsed requests and bytes per day folder and status
    code (token 8, as written), to read error rates next to the traffic totals."""
    fields = [("ip", "string"), ("status", "string"), ("upflow", "bigint")]
    parsed = logs.parse_access_log(access_lines(spark, tables_dir), fields=fields, positions=[0, 8, 9])
    return traffic.status_by_day(parsed)
