"""Streaming jobs over landing folders of log lines or text lines.

Log sources are folders of files holding ``file, byte_offset, line`` rows (``fmt="parquet"``),
or raw log text files (``fmt="text"``, where ``file`` is the path of the file). Text sources
are folders of text files, one line per row.

Sinks:
* cleaned lines go to a file sink, whose commit log makes each line appear exactly once;
* running totals (per IP, per word) are stateful aggregations in update mode; every
  micro-batch stores the rows it changed (see ``totals_store``), replacing its own if the batch is
  replayed after a restart, and the current table is the latest row per key;
* per-day totals with late lines use an event-time watermark and append mode, so each
  day's rows are written once, when no accepted line can still change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators import access_log as logs
from logloom.operators import words
from logloom.sources.text import folder_day
from logloom.streaming import totals_store

LINE_TABLE_SCHEMA = "file string, byte_offset bigint, line string"


def _options(max_files_per_trigger: int | None) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}


def log_line_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of ``file, line`` rows (plus ``byte_offset`` for line tables) from ``source``."""
    reader = spark.readStream.options(**_options(max_files_per_trigger)).option("recursiveFileLookup", "true")
    if fmt == "parquet":
        return reader.schema(LINE_TABLE_SCHEMA).parquet(source)
    if fmt == "text":
        raw = reader.option("lineSep", "\n").text(source)
        return raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    raise ValueError("fmt must be 'parquet' or 'text'")


def text_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``value`` rows, one per line of the text files landing in ``source``."""
    reader = spark.readStream.options(**_options(max_files_per_trigger)).option("recursiveFileLookup", "true")
    return reader.option("lineSep", "\n").text(source)


def _run(
    writer,
    available_now: bool,
    processing_time: str | None,
    state_partitions: int | None = None,
    spark: SparkSession | None = None,
) -> StreamingQuery:
    """Start ``writer``. ``state_partitions`` fixes the number of state partitions of a new
    stateful query (it is read once, when the query first starts, and kept in its checkpoint);
    the session setting is restored right after the start."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


# --- cleaned lines --------------------------------------------------------------------------


def start_log_clean(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Write ``ip,date,url,bytes`` lines of every incoming log line with 11+ tokens to ``out``."""
    cleaned = logs.clean_log_lines(lines)
    writer = cleaned.writeStream.format("text").option("checkpointLocation", checkpoint).option("path", out)
    return _run(writer.outputMode("append"), available_now, processing_time)


# --- running totals -------------------------------------------------------------------------


def start_running_totals(
    totals: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, storing each batch's changed rows."""
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changed, batch: totals_store.write_changes(changed, out, batch))
    )
    return _run(writer, available_now, processing_time, state_partitions, totals.sparkSession)


def start_traffic_by_ip(
    lines: DataFrame,
    out: str,
    rejects_out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running ``ip, sum, lines`` totals over incoming log lines; rejected lines, with their
    reason, go to ``rejects_out``. Returns the totals query and the rejects query."""
    parsed = logs.parse_access_log(lines)
    totals = parsed.groupBy("ip").agg(
        F.sum("upflow").cast("bigint").alias("sum"), F.count(F.lit(1)).alias("lines")
    )
    q_totals = start_running_totals(
        totals, out, f"{checkpoint}/totals", available_now, processing_time, state_partitions
    )
    rejects = logs.access_log_rejects(lines)
    writer = (
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .option("path", rejects_out)
        .outputMode("append")
    )
    return q_totals, _run(writer, available_now, processing_time)


def read_traffic_by_ip(spark: SparkSession, out: str) -> DataFrame:
    return totals_store.read_totals(spark, out, ["ip"], ["sum", "lines"])


def compact_traffic_by_ip(spark: SparkSession, out: str) -> bool:
    """Shrink the stored totals to one row per IP; the stream may be running or stopped."""
    return totals_store.compact(spark, out, ["ip"], ["sum", "lines"])


def start_word_count(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running ``word, count`` totals over incoming text lines."""
    counts = words.word_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start_running_totals(counts, out, checkpoint, available_now, processing_time, state_partitions)


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    return totals_store.read_totals(spark, out, ["word"], ["count"])


# --- per-day totals with a lateness bound -------------------------------------------------


def _day_ts(day_text: Column) -> Column:
    return F.to_timestamp(day_text, "yyyy/MM/dd")


def accepted_and_late(lines: DataFrame, allowed_days: int) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines with a readable stamp into accepted and too-late lines.

    A line is too late when its folder day is more than ``allowed_days`` after its stamped
    day. The rule looks at the line alone, so the split never depends on batching.
    """
    parsed = logs.parse_access_log(lines).where(F.col("date") != "")
    staged = parsed.select(
        "file",
        "date",
        "ip",
        "upflow",
        folder_day(F.col("file")).alias("folder_day"),
    ).withColumn("_lag", F.datediff(_day_ts(F.col("folder_day")), _day_ts(F.col("date"))))
    accepted = staged.where(F.col("_lag") <= allowed_days).drop("_lag")
    late = staged.where(F.col("_lag") > allowed_days).drop("_lag")
    return accepted, late


def start_late_day_totals(
    lines: DataFrame,
    out: str,
    late_out: str,
    checkpoint: str,
    allowed_days: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    arrival_slack_days: int = 0,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Per (stamped day, IP) totals that accept lines up to ``allowed_days`` late.

    Files must arrive in the order of their day folders, or at most ``arrival_slack_days``
    folders out of order. The event time of a line is the earlier of its stamped day and its
    folder day, and the watermark trails the latest event time by ``allowed_days`` + 1 +
    ``arrival_slack_days`` days: every line the lateness rule accepts is at or after the
    watermark, so Spark never drops it, and a day's groups are written once the watermark has
    passed them. Lines rejected by the rule are written to ``late_out``.
    """
    accepted, late = accepted_and_late(lines, allowed_days)
    event = F.least(_day_ts(F.col("date")), _day_ts(F.col("folder_day")))
    totals = (
        accepted.withColumn("event_day", event)
        .withWatermark("event_day", f"{allowed_days + 1 + arrival_slack_days} days")
        .groupBy("event_day", "date", "ip")
        .agg(F.sum("upflow").cast("bigint").alias("sum"), F.count(F.lit(1)).alias("lines"))
    )
    writer = (
        totals.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .option("path", out)
        .outputMode("append")
    )
    q_totals = _run(writer, available_now, processing_time, state_partitions, lines.sparkSession)
    late_writer = (
        late.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late")
        .option("path", late_out)
        .outputMode("append")
    )
    return q_totals, _run(late_writer, available_now, processing_time)


def read_late_day_totals(spark: SparkSession, out: str, checkpoint: str, include_open: bool = True) -> DataFrame:
    """``date, ip, sum, lines``: the days already written, plus (with ``include_open``) the
    groups still open in the query's state. A (date, ip) pair can be split over several event
    days when stamps run ahead of their folder; the parts are added up here."""
    parts = spark.read.parquet(out).select("date", "ip", "sum", "lines")
    if include_open:
        state = spark.read.format("statestore").load(f"{checkpoint}/totals")
        open_rows = state.select(
            F.col("key.date").alias("date"),
            F.col("key.ip").alias("ip"),
            F.col("value.sum").alias("sum"),
            F.col("value.count").alias("lines"),
        )
        parts = parts.unionByName(open_rows)
    return parts.groupBy("date", "ip").agg(
        F.sum("sum").cast("bigint").alias("sum"), F.sum("lines").cast("bigint").alias("lines")
    )


def start_late_drops(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    allowed_days: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running ``date, lines, bytes`` totals of what :func:`start_late_day_totals` drops, by stamped day.

    The totals are kept in the query's state, one row per day, so a restart goes on from the last batch and
    counts no line twice.
    """
    late = accepted_and_late(lines, allowed_days)[1]
    drops = late.groupBy("date").agg(F.count(F.lit(1)).alias("lines"), F.sum("upflow").alias("bytes"))
    return start_running_totals(drops, out, checkpoint, available_now, processing_time, state_partitions)


def read_late_drops(spark: SparkSession, out: str) -> DataFrame:
    return totals_store.read_totals(spark, out, ["date"], ["lines", "bytes"])


__all__ = [
    "log_line_stream",
    "text_line_stream",
    "start_log_clean",
    "start_running_totals",
    "start_traffic_by_ip",
    "read_traffic_by_ip",
    "compact_traffic_by_ip",
    "start_word_count",
    "read_word_count",
    "accepted_and_late",
    "start_late_day_totals",
    "read_late_day_totals",
    "start_late_drops",
    "read_late_drops",
]
