"""Streaming jobs over landing folders written by the tests: files arrive in several steps,
queries stop and restart, and the end result equals the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logloom.operators import access_log as logs
from logloom.operators import traffic, words
from logloom.streaming import jobs, totals_store

# Made-up log lines for these tests, filed by day folder.
def _line(ip, stamp, nbytes, url="/a"):
    return f'{ip} - - [{stamp} +0800] "GET {url} HTTP/1.1" 200 {nbytes} "-" "agent"'


DAYS = {
    "2021/11/20": [_line("1.1.1.1", "20/Nov/2021:10:00:00", 10), _line("2.2.2.2", "20/Nov/2021:11:00:00", 5)],
    "2021/11/21": [
        _line("1.1.1.1", "21/Nov/2021:10:00:00", 7),
        _line("1.1.1.1", "20/Nov/2021:23:00:00", 3),  # one day late: accepted
        "short line",
    ],
    "2021/11/22": [
        _line("2.2.2.2", "22/Nov/2021:09:00:00", 1),
        _line("2.2.2.2", "20/Nov/2021:22:00:00", 100),  # two days late: dropped
        _line("3.3.3.3", "22/Nov/2021:xx:00:00", 4),  # unreadable stamp
    ],
    "2021/11/23": [_line("1.1.1.1", "23/Nov/2021:01:00:00", 2), _line("1.1.1.1", "23/Nov/2021:01:00:00", 2)],
}


def _land(spark, landing, day):
    rows = [(f"weblogs/{day}/web01.log", i * 100, line) for i, line in enumerate(DAYS[day])]
    df = spark.createDataFrame(rows, jobs.LINE_TABLE_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(landing, "day=" + day.replace("/", "-")))


def _all_lines(spark):
    rows = [(f"weblogs/{d}/web01.log", i * 100, line) for d, ls in DAYS.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, jobs.LINE_TABLE_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_traffic_stream_restarts_without_double_counting(spark, scratch):
    landing, out, rejects, ck = (os.path.join(scratch, n) for n in ("in", "out", "rej", "ck"))
    for day in DAYS:
        _land(spark, landing, day)
        for q in jobs.start_traffic_by_ip(jobs.log_line_stream(spark, landing, max_files_per_trigger=1), out, rejects, ck):
            q.awaitTermination()
    for q in jobs.start_traffic_by_ip(jobs.log_line_stream(spark, landing), out, rejects, ck):
        q.awaitTermination()
    parsed = logs.parse_access_log(_all_lines(spark))
    expected = parsed.groupBy("ip").agg(F.sum("upflow").alias("sum"), F.count(F.lit(1)).alias("lines"))
    assert _rows(jobs.read_traffic_by_ip(spark, out)) == _rows(expected)
    assert spark.read.parquet(rejects).count() == 1


def test_log_clean_stream_writes_each_line_once(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    for i, day in enumerate(DAYS):
        _land(spark, landing, day)
        if i % 2:
            jobs.start_log_clean(jobs.log_line_stream(spark, landing, max_files_per_trigger=1), out, ck).awaitTermination()
    jobs.start_log_clean(jobs.log_line_stream(spark, landing), out, ck).awaitTermination()
    jobs.start_log_clean(jobs.log_line_stream(spark, landing), out, ck).awaitTermination()
    got = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert got == sorted(r.value for r in logs.clean_log_lines(_all_lines(spark)).collect())


def test_late_days_do_not_depend_on_batching(spark, scratch):
    results = []
    for per_trigger in (1, 2, 10):
        base = os.path.join(scratch, f"run{per_trigger}")
        landing, out, late, ck = (os.path.join(base, n) for n in ("in", "out", "late", "ck"))
        for day in DAYS:
            _land(spark, landing, day)
        stream = jobs.log_line_stream(spark, landing, max_files_per_trigger=per_trigger)
        for q in jobs.start_late_day_totals(stream, out, late, ck, allowed_days=1):
            q.awaitTermination()
        results.append(_rows(jobs.read_late_day_totals(spark, out, ck)))
        assert spark.read.parquet(late).count() == 1
    assert results[0] == results[1] == results[2]
    assert results[0] == [
        ("2021/11/20", "1.1.1.1", 13, 2),
        ("2021/11/20", "2.2.2.2", 5, 1),
        ("2021/11/21", "1.1.1.1", 7, 1),
        ("2021/11/22", "2.2.2.2", 1, 1),
        ("2021/11/23", "1.1.1.1", 4, 2),
    ]


def test_late_days_write_closed_days_once(spark, scratch):
    landing, out, late, ck = (os.path.join(scratch, n) for n in ("in", "out", "late", "ck"))
    for day in DAYS:
        _land(spark, landing, day)
    for q in jobs.start_late_day_totals(jobs.log_line_stream(spark, landing, max_files_per_trigger=1), out, late, ck):
        q.awaitTermination()
    written = _rows(spark.read.parquet(out).select("date", "ip", "sum", "lines"))
    assert ("2021/11/20", "1.1.1.1", 13, 2) in written
    assert all(date != "2021/11/23" for date, *_ in written)


def test_word_count_stream(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    # Made-up text lines.
    batches = [["a b a", "", "   "], ["b  c\r", "A a"]]
    for i, batch in enumerate(batches):
        spark.createDataFrame([(v,) for v in batch], "value string").coalesce(1).write.text(f"{landing}/b{i}")
        jobs.start_word_count(jobs.text_line_stream(spark, landing), out, ck).awaitTermination()
    jobs.start_word_count(jobs.text_line_stream(spark, landing), out, ck).awaitTermination()
    all_lines = spark.createDataFrame([(v,) for b in batches for v in b], "value string")
    assert _rows(jobs.read_word_count(spark, out)) == _rows(words.word_counts(all_lines))
    assert dict(_rows(jobs.read_word_count(spark, out)))[""] == 2


def test_batch_and_stream_totals_agree(spark):
    parsed = logs.parse_access_log(_all_lines(spark))
    assert [tuple(r) for r in traffic.bytes_by_ip(parsed).collect()] == [("2.2.2.2", 106), ("1.1.1.1", 24), ("3.3.3.3", 4)]


def _traffic(spark, scratch):
    landing, out, rejects, ck = (os.path.join(scratch, n) for n in ("in", "out", "rej", "ck"))
    for q in jobs.start_traffic_by_ip(jobs.log_line_stream(spark, landing, max_files_per_trigger=1), out, rejects, ck):
        q.awaitTermination()
    return out


def _expected_totals(spark, days):
    rows = [(f"weblogs/{d}/web01.log", i, line) for d in days for i, line in enumerate(DAYS[d])]
    parsed = logs.parse_access_log(spark.createDataFrame(rows, jobs.LINE_TABLE_SCHEMA))
    return _rows(parsed.groupBy("ip").agg(F.sum("upflow").alias("sum"), F.count(F.lit(1)).alias("lines")))


def test_compacted_totals_hold_one_row_per_ip(spark, scratch):
    stored = lambda: _rows(totals_store.stored_rows(spark, out).select("ip", "sum", "lines"))
    days = list(DAYS)
    for i, day in enumerate(days):
        _land(spark, os.path.join(scratch, "in"), day)
        out = _traffic(spark, scratch)
        expected = _expected_totals(spark, days[: i + 1])
        assert _rows(jobs.read_traffic_by_ip(spark, out)) == expected
        if i % 2:
            assert len(stored()) > len(expected)
            assert jobs.compact_traffic_by_ip(spark, out)
            assert stored() == _rows(jobs.read_traffic_by_ip(spark, out)) == expected
            assert not jobs.compact_traffic_by_ip(spark, out)
            assert stored() == expected


def test_a_stopped_compaction_changes_nothing(spark, scratch):
    for day in DAYS:
        _land(spark, os.path.join(scratch, "in"), day)
    out = _traffic(spark, scratch)
    expected = _expected_totals(spark, DAYS)
    # What a compaction leaves that stopped while it was writing: rows, but no mark that they are complete.
    half = f"{out}/tables/upto=3.half"
    totals_store.stored_rows(spark, out).drop("batch").limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert "_SUCCESS" not in os.listdir(half)
    assert _rows(jobs.read_traffic_by_ip(spark, out)) == expected
    assert jobs.compact_traffic_by_ip(spark, out)
    assert _rows(totals_store.stored_rows(spark, out).select("ip", "sum", "lines")) == expected


def test_totals_stay_right_over_many_blocks_of_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(totals_store, "BLOCK", 2)
    write = lambda batch, rows: totals_store.write_changes(spark.createDataFrame(rows, "k string, v long"), scratch, batch)
    read = lambda: dict(_rows(totals_store.read_totals(spark, scratch, ["k"], ["v"])))
    for batch in range(7):
        write(batch, [("a", batch), (f"b{batch}", 1)])
        if batch in (2, 3):
            totals_store.compact(spark, scratch, ["k"], ["v"])
        assert read() == {"a": batch} | {f"b{i}": 1 for i in range(batch + 1)}
    write(6, [("a", 6), ("b6", 1)])  # repeated after a restart
    assert read()["a"] == 6


def test_late_drops_and_kept_lines_add_up(spark, scratch):
    landing, out, late, ck = (os.path.join(scratch, n) for n in ("in", "out", "late", "ck"))
    drops, drops_ck = os.path.join(scratch, "drops"), os.path.join(scratch, "drops-ck")
    for day in [*DAYS, None]:  # the last start finds no new files
        if day:
            _land(spark, landing, day)
        stream = lambda: jobs.log_line_stream(spark, landing, max_files_per_trigger=1)
        for q in (*jobs.start_late_day_totals(stream(), out, late, ck), jobs.start_late_drops(stream(), drops, drops_ck)):
            q.awaitTermination()
    assert _rows(jobs.read_late_drops(spark, drops)) == [("2021/11/20", 1, 100)]
    lines = {}
    for date, n in [(r.date, r.lines) for r in jobs.read_late_day_totals(spark, out, ck).collect()] + [("2021/11/20", 1)]:
        lines[date] = lines.get(date, 0) + n
    parsed = logs.parse_access_log(_all_lines(spark)).where("date != ''")
    assert lines == dict(_rows(parsed.groupBy("date").count()))
