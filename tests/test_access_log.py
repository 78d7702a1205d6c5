"""Access-log operators and the traffic export, on small made-up log lines and files."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logloom.operators import access_log as logs
from logloom.operators import traffic
from logloom.plans import access_log_jobs as jobs
from logloom.sinks import text as text_sink
from logloom.sinks import traffic_table

# Made-up log lines for these tests; IPs and URLs are invented.
GOOD = '10.0.0.1 - - [22/Nov/2021:21:07:01 +0800] "GET /a HTTP/1.1" 200 512 "-" "Mozilla/5.0"'
LINES = [
    ("weblogs/2021/11/22/web01.log", 0, GOOD),
    ("weblogs/2021/11/22/web01.log", 90, GOOD),  # a repeated line counts twice
    ("weblogs/2021/11/22/web01.log", 180, '10.0.0.2 - - [22/Nov/2021:21:07:02 +0800] "GET /b,c HTTP/1.1" 200 100'),
    ("weblogs/2021/11/22/web01.log", 260, '10.0.0.2 - - [22/Nov/2021:21:07:02 +0800] "GET /b HTTP/1.1" 200 100  '),
    ("weblogs/2021/11/22/web01.log", 340, '10.0.0.3 - - [22/Nov/2021:21:07:03 +0800] "GET /c HTTP/1.1" 200 - "-" "x"'),
    ("weblogs/2021/11/22/web01.log", 420, '10.0.0.4 - - [22/Nov/2021:21:07:04 +0800] "GET'),
    ("weblogs/2021/11/22/web01.log", 470, ""),
    ("weblogs/2021/11/22/web01.log", 471, "   "),
    ("weblogs/2021/11/22/web02.log", 0, '10.0.0.3 - - [21/Nov/2021:23:59:59 +0800] "GET /d HTTP/1.1" 304 0 "-" "y"'),
    ("weblogs/2021/11/22/web02.log", 80, '10.0.0.5 - - [22/Nov/2021:xx:00:00 +0800] "GET /e HTTP/1.1" 200 2147483648 "-" "z"'),
    ("weblogs/2021/11/22/web02.log", 160, '10.0.0.1  - - [22/Nov/2021:21:07:01 +0800] "GET /f HTTP/1.1" 200 7 "-" "w"'),
    ("weblogs/2021/11/23/web01.log", 0, GOOD),
    ("weblogs/2021/11/22/old/web01.log", 0, GOOD),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file string, byte_offset bigint, line string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parse_and_rejects_cover_every_line_once(lines):
    parsed = logs.parse_access_log(lines)
    rejects = logs.access_log_rejects(lines)
    keys = _rows(parsed.select("file", "byte_offset")) + _rows(rejects.select("file", "byte_offset"))
    assert sorted(keys) == sorted((f, o) for f, o, _ in LINES)
    reasons = {(r.byte_offset, r.file[-9:]): r.reason for r in rejects.collect()}
    assert reasons[(340, "web01.log")] == "bad_bytes"
    assert reasons[(420, "web01.log")] == "too_few_tokens"
    assert reasons[(470, "web01.log")] == "too_few_tokens"


def test_parse_fields(lines):
    parsed = {(r.file, r.byte_offset): r for r in logs.parse_access_log(lines).collect()}
    first = parsed[("weblogs/2021/11/22/web01.log", 0)]
    assert (first.ip, first.date, first.url, first.upflow) == ("10.0.0.1", "2021/11/22", "/a", 512)
    ten = parsed[("weblogs/2021/11/22/web01.log", 180)]
    assert ten.upflow == 100 and ten.url == "/b,c"
    big = parsed[("weblogs/2021/11/22/web02.log", 80)]
    assert (big.date, big.upflow) == ("", 2147483648)
    shifted = parsed[("weblogs/2021/11/22/web02.log", 160)]
    assert shifted.ip == "10.0.0.1" and shifted.url == '"GET'


def test_parse_with_runtime_field_list(lines):
    fields = [("client", "string"), ("status", "int")]
    parsed = logs.parse_access_log(lines, fields=fields, positions=[0, 8])
    assert parsed.columns == ["file", "byte_offset", "client", "status"]
    assert parsed.where(F.col("byte_offset") == 0).select("status").distinct().collect()[0][0] == 200


def test_parse_fails_when_asked(lines):
    with pytest.raises(PySparkException):
        logs.parse_access_log(lines, on_malformed="fail").collect()
    clean = lines.where(F.col("byte_offset").isin(0, 90) & F.col("file").endswith("22/web01.log"))
    assert logs.parse_access_log(clean, on_malformed="fail").count() == 2


def test_drop_short_keeps_eleven_tokens(lines):
    kept = _rows(logs.drop_short_lines(lines).select("byte_offset", "file"))
    offsets = [o for o, f in kept if f == "weblogs/2021/11/22/web01.log"]
    assert offsets == [0, 90, 340]


def test_clean_lines(lines):
    values = sorted(r.value for r in logs.clean_log_lines(lines).collect())
    assert "10.0.0.3,2021/11/22,/c,-" in values
    assert "10.0.0.5,,/e,2147483648" in values
    assert values.count("10.0.0.1,2021/11/22,/a,512") == 4


def test_quoted_csv_round_trip(spark, scratch):
    # Made-up fields holding commas, quotes, a line break and edge spaces.
    rows = [("1.1.1.1", "2021/11/22", "/a,b", "1"), ("2.2.2.2", "", ' /q"x" ', "-"), ("3.3.3.3", "", "a\nb", "")]
    df = spark.createDataFrame(rows, "ip string, date string, url string, bytes string")
    path = os.path.join(scratch, "csv")
    text_sink.write_quoted_csv(df, path)
    back = text_sink.read_quoted_csv(spark, path, "ip string, date string, url string, bytes string")
    assert _rows(back) == sorted(rows)


def test_day_folder_selection(lines):
    day = lines.where(jobs.in_day_folder("file", "weblogs", "2021/11/22"))
    assert day.count() == 11
    assert jobs.in_day_folder is not None


def test_traffic_totals_and_order(lines):
    day = lines.where(jobs.in_day_folder("file", "weblogs", "2021-11-22"))
    rows = [tuple(r) for r in jobs.day_traffic(day).collect()]
    assert rows == [("10.0.0.5", 2147483648), ("10.0.0.1", 1224), ("10.0.0.2", 200), ("10.0.0.3", 0)]
    parsed_total = logs.parse_access_log(day).agg(F.sum("upflow")).first()[0]
    assert sum(s for _, s in rows) == parsed_total


def test_traffic_ties_break_by_ip(spark):
    parsed = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9)], "ip string, upflow bigint")
    assert [r.ip for r in traffic.bytes_by_ip(parsed).collect()] == ["c", "a", "b"]
    top = traffic.top_ips(parsed, 2).collect()
    assert [(r.rank, r.ip) for r in top] == [(1, "c"), (2, "a")]


def test_empty_sum_is_null(spark):
    parsed = spark.createDataFrame([], "ip string, upflow bigint")
    assert traffic.bytes_by_ip(parsed).count() == 0
    assert parsed.agg(F.sum("upflow")).first()[0] is None


def _write_log_tree(scratch):
    root = os.path.join(scratch, "weblogs")
    for file, _, line in LINES:
        path = os.path.join(scratch, file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as out:
            out.write(line + "\n")
    return root


def test_export_from_day_folder_files(spark, scratch):
    root = _write_log_tree(scratch)
    target = os.path.join(scratch, "upflow")
    totals = jobs.export_day_traffic_from_files(spark, root, "2021/11/22", target)
    stored = _rows(traffic_table.read_traffic_table(spark, target))
    assert stored == _rows(totals)
    assert dict(stored)["10.0.0.1"] == 1224
    jobs.export_day_traffic_from_files(spark, root, "2021/11/22", target)
    assert _rows(traffic_table.read_traffic_table(spark, target)) == stored
    rejected = dict(_rows(jobs.rejected_in_files(spark, root, "2021/11/22")))
    assert rejected == {"bad_bytes": 1, "too_few_tokens": 3}


def test_append_twice_stores_rows_twice(spark, scratch):
    target = os.path.join(scratch, "upflow")
    seed = spark.createDataFrame([("10.0.0.9", 1), ("10.0.0.9", 1)], "ip string, sum bigint")
    traffic_table.seed_traffic_table(seed, target)
    totals = spark.createDataFrame([("10.0.0.1", 5)], "ip string, sum bigint")
    traffic_table.append_totals(totals, target)
    traffic_table.append_totals(totals, target)
    assert _rows(traffic_table.read_traffic_table(spark, target)) == [
        ("10.0.0.1", 5),
        ("10.0.0.1", 5),
        ("10.0.0.9", 1),
        ("10.0.0.9", 1),
    ]


def test_export_once_survives_a_failed_attempt(spark, scratch):
    target = os.path.join(scratch, "upflow")
    seed = spark.createDataFrame([("10.0.0.9", 1)], "ip string, sum bigint")
    traffic_table.seed_traffic_table(seed, target)
    totals = spark.createDataFrame([(f"10.0.0.{i}", i) for i in range(20)], "ip string, sum bigint").repartition(4)
    failing = totals.withColumn(
        "sum", F.when(F.col("sum") == 13, F.raise_error(F.lit("stopped"))).otherwise(F.col("sum"))
    )
    with pytest.raises(Exception):
        traffic_table.export_totals_once(failing, target, "2021-11-22")
    traffic_table.export_totals_once(totals, target, "2021-11-22")
    traffic_table.export_totals_once(totals, target, "2021-11-22")
    stored = _rows(traffic_table.read_traffic_table(spark, target))
    assert stored == sorted([("10.0.0.9", 1)] + [(f"10.0.0.{i}", i) for i in range(20)])
    assert traffic_table.exported_loads(spark, target) == {"seed", "2021-11-22"}


def test_merge_keeps_one_cumulative_row_per_ip(spark):
    name = "upflow_merge_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    seed = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "ip string, sum bigint")
    traffic_table.create_traffic_catalog_table(spark, name, seed)
    totals = spark.createDataFrame([("a", 10), ("c", 5)], "ip string, sum bigint")
    traffic_table.merge_totals(spark, name, totals)
    assert _rows(spark.table(name)) == [("a", 13), ("b", 3), ("c", 5)]
    spark.sql(f"DROP TABLE {name}")


def test_quality_by_day(lines):
    rows = {r.day: r for r in logs.quality_by_day(lines).collect()}
    day = rows["2021/11/22"]
    assert day.lines == day.parsed + day.too_few_tokens + day.bad_bytes
    assert (day.too_few_tokens, day.bad_bytes, day.bad_date) == (3, 1, 2)
    assert day.late == 1


def test_totals_do_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    base = _rows(jobs.traffic_by_day_ip(spark, tables))
    lines = jobs.access_lines(spark, tables)
    for n in (1, 3, 17):
        parsed = logs.parse_access_log(lines.repartition(n))
        assert _rows(traffic.bytes_by_day_ip(parsed)) == base


def test_status_by_day(lines):
    fields = [("ip", "string"), ("status", "string"), ("upflow", "bigint")]
    parsed = logs.parse_access_log(lines, fields=fields, positions=[0, 8, 9])
    rows = {(r.day, r.status): (r.requests, r.bytes) for r in traffic.status_by_day(parsed).collect()}
    assert rows[("2021/11/22", "304")] == (1, 0)


def test_day_range_export_skips_days_already_exported(spark, scratch, lines):
    target = os.path.join(scratch, "upflow")
    earlier = spark.createDataFrame([("9.9.9.9", 1)], "ip string, sum bigint")
    traffic_table.export_totals_once(earlier, target, "2021-11-23")
    keys = jobs.export_day_range(lines, "2021/11/22", "2021/11/24", target)
    assert keys == ["2021-11-22", "2021-11-23", "2021-11-24"]
    stored = traffic_table.read_loads(spark, target)
    assert _rows(stored.where(F.col("load") == "2021-11-23").select("ip", "sum")) == [("9.9.9.9", 1)]
    first = _rows(stored.select("load", "ip", "sum"))
    jobs.export_day_range(lines, "2021/11/22", "2021/11/24", target)
    assert _rows(traffic_table.read_loads(spark, target).select("load", "ip", "sum")) == first
    assert traffic_table.exported_loads(spark, target) == {"2021-11-22", "2021-11-23"}


def test_parsed_and_rejected_lines_cover_the_table(spark, scratch, lines):
    lines.write.parquet(os.path.join(scratch, "access_log.parquet"))
    kept, rejected = jobs.access_log_parse(spark, scratch), jobs.access_log_rejects(spark, scratch)
    assert kept.columns == ["file", "byte_offset", "ip", "date", "url", "upflow"]
    assert rejected.columns == ["file", "byte_offset", "line", "reason"]
    places = lambda df: [tuple(r) for r in df.select("file", "byte_offset").collect()]
    assert sorted(places(kept) + places(rejected)) == sorted(places(lines))


def test_jdbc_append_is_batched_and_typed(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    calls = []

    def capture(self, url, table, mode=None, properties=None):
        calls.append((url, table, mode, dict(properties), self._df.rdd.getNumPartitions(), self._df.dtypes))

    monkeypatch.setattr(DataFrameWriter, "jdbc", capture)
    totals = spark.createDataFrame([("1.1.1.1", 5)], "ip string, sum int").repartition(6)
    # A made-up connection address; nothing connects to it.
    traffic_table.append_jdbc(totals, "jdbc:example://db/stats", "upflow", {"user": "u"}, batch_size=500, max_connections=2)
    url, table, mode, props, partitions, dtypes = calls[0]
    assert (url, table, mode) == ("jdbc:example://db/stats", "upflow", "append")
    assert props["batchsize"] == "500" and props["user"] == "u"
    assert "sum BIGINT" in props["createTableColumnTypes"]
    assert partitions <= 2 and dtypes == [("ip", "string"), ("sum", "bigint")]
