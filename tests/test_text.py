"""Text files: reading lines unchanged, counting words from files, streaming raw log files."""

from __future__ import annotations

import os
from collections import Counter

from logloom.operators import access_log as logs
from logloom.operators import words
from logloom.plans import text_jobs
from logloom.sources.text import read_text_lines
from logloom.streaming import jobs

# Made-up text lines with the awkward cases: empty, spaces only, tabs, a carriage return,
# combining accents, non-Latin script.
LINES = ["the cat", "", "   ", "the  dog ", "a\tb", "end\r", "café café", "Ｔｈｅ 猫", "  lead"]


def _java_split(line: str) -> list[str]:
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if line and not line.strip(" "):
        return []
    return parts


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))


def test_read_text_lines_keeps_lines_unchanged(spark, scratch):
    _write(os.path.join(scratch, "a"), "part1.txt", LINES[:4])
    _write(os.path.join(scratch, "a", "deeper"), "part2.txt", LINES[4:])
    got = sorted(r.value for r in read_text_lines(spark, scratch).collect())
    assert got == sorted(LINES)
    with_file = read_text_lines(spark, scratch, with_file=True)
    assert with_file.columns == ["file", "value"]


def test_word_count_from_files(spark, scratch):
    _write(os.path.join(scratch, "in"), "t.txt", LINES)
    counts = text_jobs.word_count_files(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    expected = Counter(w for line in LINES for w in _java_split(line))
    assert dict((r.word, r["count"]) for r in counts.collect()) == dict(expected)
    assert expected[""] == 4 and expected["end\r"] == 1


def test_word_pairs_add_up(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    pairs = words.word_pairs(df)
    summed = dict((r.key, r.value) for r in words.add_by_key(pairs).collect())
    assert summed == dict((r.word, r["count"]) for r in words.word_counts(df).collect())


def test_stream_over_raw_log_files(spark, scratch):
    tree = os.path.join(scratch, "weblogs")
    # Made-up log lines for this test.
    day1 = ['1.1.1.1 - - [20/Nov/2021:10:00:00 +0800] "GET / HTTP/1.1" 200 10 "-" "a"', "bad"]
    day2 = ['1.1.1.1 - - [21/Nov/2021:10:00:00 +0800] "GET / HTTP/1.1" 200 5 "-" "a"']
    out, rejects, ck = (os.path.join(scratch, n) for n in ("out", "rej", "ck"))
    _write(os.path.join(tree, "2021/11/20"), "web01.log", day1)
    for q in jobs.start_traffic_by_ip(jobs.log_line_stream(spark, tree, fmt="text"), out, rejects, ck):
        q.awaitTermination()
    _write(os.path.join(tree, "2021/11/21"), "web01.log", day2)
    for q in jobs.start_traffic_by_ip(jobs.log_line_stream(spark, tree, fmt="text"), out, rejects, ck):
        q.awaitTermination()
    assert [tuple(r) for r in jobs.read_traffic_by_ip(spark, out).collect()] == [("1.1.1.1", 15, 2)]
    rejected = spark.read.parquet(rejects).collect()
    assert [(r.line, r.reason) for r in rejected] == [("bad", "too_few_tokens")]
    assert rejected[0].file.endswith("2021/11/20/web01.log")


def test_clean_lines_from_text_files(spark, scratch):
    tree = os.path.join(scratch, "weblogs")
    _write(os.path.join(tree, "2021/11/20"), "web01.log", ['1.1.1.1 - - [20/Nov/2021:10:00:00 +0800] "GET /a,b HTTP/1.1" 200 - "-" "a"'])
    lines = read_text_lines(spark, tree, with_file=True).withColumnRenamed("value", "line")
    assert [r.value for r in logs.clean_log_lines(lines).collect()] == ["1.1.1.1,2021/11/20,/a,b,-"]
