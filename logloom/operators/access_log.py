"""Parsing and cleaning nginx access-log lines.

Input is any DataFrame with a ``line`` column holding one log line; other columns (such as
``file`` and ``byte_offset``, which identify the line) are carried through. A combined-format
line split on single spaces has the client IP in token 0, the stamp in token 3, the URL in
token 6 and the body size in token 9:

    10.0.0.1 - - [22/Nov/2021:21:07:01 +0800] "GET /a HTTP/1.1" 200 512 "-" "Mozilla/5.0"

A line *parses* when it has at least 10 tokens and token 9 is a whole decimal number within
64 bits; other lines are rejected with reason ``too_few_tokens`` or ``bad_bytes``. The cleaning
job is stricter about length (11 tokens) and keeps the byte field as text. All work is
narrow: no operator here shuffles.

Lines are split once. The token array comes out of a one-element ``explode``: a filter on a
generator's output stays above the generator, so Catalyst cannot copy the split into the
filter condition and evaluate it again there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import is_whole_number, whole_long
from logloom.functions.stamps import stamp_date_text, stamp_epoch_millis
from logloom.functions.tokens import space_tokens
from logloom.sources.binding import FieldList, as_struct_type, bind_fields
from logloom.sources.text import folder_day

IP, STAMP, URL, BYTES = 0, 3, 6, 9

# The run-time schema of a parsed line and the token each field comes from.
LOG_FIELDS: list[tuple[str, str]] = [("ip", "string"), ("date", "string"), ("url", "string"), ("upflow", "bigint")]
LOG_POSITIONS: list[int] = [IP, STAMP, URL, BYTES]

MIN_PARSE_TOKENS = 10
MIN_CLEAN_TOKENS = 11

TOO_FEW_TOKENS = "too_few_tokens"
BAD_BYTES = "bad_bytes"


def _tokens(df: DataFrame, line: str) -> Column:
    return space_tokens(F.col(line))


def with_tokens(lines: DataFrame, line: str = "line", name: str = "_tokens") -> DataFrame:
    """Add the space tokens of ``line`` as ``name``, computed once per row."""
    return lines.select("*", F.explode(F.array(_tokens(lines, line))).alias(name))


def reject_reason(tokens: Column) -> Column:
    """Why a tokenized line does not parse, or null when it does."""
    return (
        F.when(F.size(tokens) < MIN_PARSE_TOKENS, F.lit(TOO_FEW_TOKENS))
        .when(whole_long(F.get(tokens, BYTES)).isNull(), F.lit(BAD_BYTES))
    )


def _carry(df: DataFrame, line: str) -> list[str]:
    return [c for c in df.columns if c != line]


def parse_access_log(
    lines: DataFrame,
    fields: FieldList = LOG_FIELDS,
    positions: list[int] | None = None,
    on_malformed: str = "drop",
    line: str = "line",
) -> DataFrame:
    """Typed columns from token positions, for every line that parses.

    ``fields`` is the run-time schema (default ip, date, url, upflow from tokens 0, 3, 6, 9); a
    field named ``date`` is read from the stamp token as ``yyyy/MM/dd`` or ``""``. Lines that do
    not parse are dropped (``on_malformed="drop"``; see :func:`access_log_rejects`) or make the
    job fail (``on_malformed="fail"``).
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    positions = positions if positions is not None else LOG_POSITIONS
    tok = F.col("_tokens")
    staged = with_tokens(lines, line)
    reason = reject_reason(tok)
    bound = bind_fields(tok, fields, positions, converters={"date": stamp_date_text}, trim=False)
    carry = _carry(lines, line)
    if on_malformed == "fail":
        # A filter that passes every parsed line and raises on the first malformed one; as a
        # filter it cannot be pruned away with unused columns.
        message = F.concat(F.lit("malformed access-log line ("), reason, F.lit("): "), F.col(line))
        check = F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
        return staged.where(check).select(*carry, *bound)
    return staged.where(reason.isNull()).select(*carry, *bound)


def tag_access_log(
    lines: DataFrame, fields: FieldList = LOG_FIELDS, positions: list[int] | None = None, line: str = "line"
) -> DataFrame:
    """Every line with its parsed fields (null when it does not parse), the raw ``line`` and
    the ``reason`` (null when it parses): the input of a one-pass parse and quarantine."""
    positions = positions if positions is not None else LOG_POSITIONS
    tok = F.col("_tokens")
    staged = with_tokens(lines, line).withColumn("reason", reject_reason(tok))
    ok = F.col("reason").isNull()
    schema = as_struct_type(fields)
    bound = bind_fields(tok, schema, positions, converters={"date": stamp_date_text}, trim=False)
    kept = [F.when(ok, value).alias(f.name) for value, f in zip(bound, schema.fields)]
    return staged.select(*_carry(lines, line), *kept, F.when(~ok, F.col(line)).alias(line), "reason")


def access_log_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines :func:`parse_access_log` does not keep, each with its ``reason``."""
    staged = with_tokens(lines, line)
    reason = reject_reason(F.col("_tokens"))
    return staged.select(*lines.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def drop_short_lines(lines: DataFrame, min_tokens: int = MIN_CLEAN_TOKENS, line: str = "line") -> DataFrame:
    """Keep lines with at least ``min_tokens`` space-separated tokens, unchanged."""
    return with_tokens(lines, line).where(F.size("_tokens") >= min_tokens).select(*lines.columns)


def with_stamp_date(lines: DataFrame, line: str = "line", name: str = "date") -> DataFrame:
    """Add the stamp's day as ``yyyy/MM/dd`` (``""`` when unreadable); no line is dropped."""
    return lines.withColumn(name, stamp_date_text(F.get(_tokens(lines, line), STAMP)))


def with_epoch_millis(lines: DataFrame, tz: str = "UTC", line: str = "line", name: str = "epoch_ms") -> DataFrame:
    """Add the stamp as epoch milliseconds of its wall-clock time in ``tz`` (0 when unreadable)."""
    return lines.withColumn(name, stamp_epoch_millis(F.get(_tokens(lines, line), STAMP), tz))


def clean_log_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """``ip, date, url, bytes`` text fields of every line with at least 11 tokens."""
    return (
        with_tokens(lines, line)
        .where(F.size("_tokens") >= MIN_CLEAN_TOKENS)
        .select(
            F.get("_tokens", IP).alias("ip"),
            stamp_date_text(F.get("_tokens", STAMP)).alias("date"),
            F.get("_tokens", URL).alias("url"),
            F.get("_tokens", BYTES).alias("bytes"),
        )
    )


def clean_log_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``ip,date,url,bytes`` joined by commas, unquoted, one ``value`` per line of 11+ tokens."""
    fields = clean_log_fields(lines, line)
    return fields.select(F.concat_ws(",", "ip", "date", "url", "bytes").alias("value"))


def quality_by_day(lines: DataFrame, line: str = "line", file: str = "file") -> DataFrame:
    """Per day folder: lines read, parsed, rejected by reason, unreadable and late stamps."""
    staged = with_tokens(lines.select(file, line), line).select(folder_day(F.col(file)).alias("day"), "_tokens")
    reason = reject_reason(F.col("_tokens"))
    date = stamp_date_text(F.get("_tokens", STAMP))
    tagged = staged.select("day", reason.alias("reason"), date.alias("date"))
    parsed = F.col("reason").isNull()
    return tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(F.col("reason") == TOO_FEW_TOKENS).alias("too_few_tokens"),
        F.count_if(F.col("reason") == BAD_BYTES).alias("bad_bytes"),
        F.count_if(parsed & (F.col("date") == "")).alias("bad_date"),
        F.count_if(parsed & (F.col("date") != "") & (F.col("date") < F.col("day"))).alias("late"),
    )


__all__ = [
    "LOG_FIELDS",
    "LOG_POSITIONS",
    "parse_access_log",
    "access_log_rejects",
    "drop_short_lines",
    "with_stamp_date",
    "with_epoch_millis",
    "clean_log_fields",
    "clean_log_lines",
    "quality_by_day",
    "reject_reason",
    "is_whole_number",
]
