"""The command line, run in-process on small made-up files."""

from __future__ import annotations

import os

from logloom.__main__ import run


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))


# Made-up log lines for this test.
LOG = [
    '1.1.1.1 - - [22/Nov/2021:10:00:00 +0800] "GET /a HTTP/1.1" 200 10 "-" "a"',
    '1.1.1.1 - - [22/Nov/2021:10:00:01 +0800] "GET /b HTTP/1.1" 200 5 "-" "a"',
    '2.2.2.2 - - [22/Nov/2021:10:00:02 +0800] "GET /c HTTP/1.1" 200 - "-" "a"',
    "short",
]


def test_traffic_export_and_clean(spark, scratch):
    root = os.path.join(scratch, "weblogs")
    _write(os.path.join(root, "2021/11/22/web01.log"), LOG)
    target = os.path.join(scratch, "upflow")
    result = run(spark, ["traffic-export", "--log-root", root, "--day", "2021/11/22", "--target", target])
    assert result == {"command": "traffic-export", "ips": 1, "rejected": {"bad_bytes": 1, "too_few_tokens": 1}}
    out = os.path.join(scratch, "clean")
    run(spark, ["log-clean", "--input", root, "--output", out])
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "1.1.1.1,2021/11/22,/a,10",
        "1.1.1.1,2021/11/22,/b,5",
        "2.2.2.2,2021/11/22,/c,-",
    ]


def test_word_count_roster_and_people(spark, scratch):
    _write(os.path.join(scratch, "text/a.txt"), ["a b a", ""])
    assert run(spark, ["word-count", "--input", os.path.join(scratch, "text"), "--output", os.path.join(scratch, "wc")])["words"] == 3
    # Made-up roster and people lines.
    _write(os.path.join(scratch, "roster/r.csv"), ["1,Ann,17", "2,Bo,30", "x,Cy,1"])
    result = run(
        spark,
        [
            "roster",
            "--input", os.path.join(scratch, "roster"),
            "--output", os.path.join(scratch, "young"),
            "--rejects", os.path.join(scratch, "rej"),
        ],
    )
    assert result["records"] == 1
    _write(os.path.join(scratch, "people/p.json"), ['{"id": 1, "name": "A", "age": 3}', "[1]", ""])
    result = run(spark, ["people-report", "--input", os.path.join(scratch, "people"), "--output", os.path.join(scratch, "rep")])
    assert result["ages"] == 1
    assert spark.read.parquet(os.path.join(scratch, "rep/malformed")).count() == 1


def test_usage_errors_exit_before_spark_starts():
    import pytest

    from logloom.__main__ import main

    with pytest.raises(SystemExit):
        main(["no-such-command"])
    with pytest.raises(SystemExit):
        main(["traffic-export", "--day", "2021/11/22"])
