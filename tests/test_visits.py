"""Visits, click paths and the daily report on small logs, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from logloom.operators import visits

EPOCH = dt.datetime(1970, 1, 1)


# Made-up log lines for these tests.
def _line(ip: str, second: int, url: str, nbytes: int = 1) -> str:
    stamp = (EPOCH + dt.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{ip} - - [{stamp} +0800] "GET {url} HTTP/1.1" 200 {nbytes} "-" "agent"'


def _requests(spark, rows):
    """rows: (file, byte_offset, ip, second, url, bytes)"""
    lines = [(f, o, _line(ip, s, url, n)) for f, o, ip, s, url, n in rows] + [("f", 10**9, "short"), ("f", 10**9 + 1, _line("a", 1, "/x").replace("1970", "xx"))]
    return visits.page_requests(spark.createDataFrame(lines, "file string, byte_offset bigint, line string").repartition(5))


def _by_visit(rows, pause: int):
    found, last = defaultdict(list), {}
    for f, o, ip, s, url, n in sorted(rows, key=lambda r: (r[2], r[3], r[0], r[1])):
        if ip not in last or s - last[ip] > pause:
            found[ip].append([])
        found[ip][-1].append((s, url, n))
        last[ip] = s
    return [(ip, v) for ip, all_ in found.items() for v in all_]


def _random_rows(seed: int, start: int):
    rng = random.Random(seed)
    ips = ["hot"] * 6 + ["b", "c", "2001:db8::1"]
    return [
        (rng.choice("fg"), i, rng.choice(ips), start + rng.choice([60, 600, 1800]) * rng.randrange(200), rng.choice("/a /b /c".split()), rng.randrange(5))
        for i in range(800)
    ]


# Around a midnight in 2021, and across the start of the epoch.
@pytest.mark.parametrize("start", [1_637_500_000, -90_000])
@pytest.mark.parametrize("pause", [0, 59, 60, 1800])
def test_equals_python(spark, start, pause):
    rows = _random_rows(pause, start)
    requests = _requests(spark, rows)
    expected = _by_visit(rows, pause)
    got = sorted(tuple(r) for r in visits.visits(requests, pause * 1000).collect())
    assert got == sorted(
        (ip, v[0][0] * 1000, v[-1][0] * 1000, len(v), sum(n for *_, n in v), v[0][1], v[-1][1]) for ip, v in expected
    )
    steps = Counter((a[1], b[1]) for _, v in expected for a, b in zip(v, v[1:]))
    assert {(r.url, r.next_url): r.steps for r in visits.page_steps(requests, pause * 1000).collect()} == steps

    day = lambda s: (EPOCH + dt.timedelta(seconds=s)).strftime("%Y/%m/%d")
    first = {}
    for ip, v in expected:
        first.setdefault(ip, day(v[0][0]))
    report = defaultdict(lambda: [0, 0, set(), 0, 0, 0, 0])
    for ip, v in expected:
        for s, _, n in v:
            totals = report[day(s)]
            totals[0], totals[1] = totals[0] + 1, totals[1] + n
            totals[2].add(ip)
        begun = report[day(v[0][0])]
        begun[4], begun[5], begun[6] = begun[4] + 1, begun[5] + (len(v) == 1), begun[6] + v[-1][0] - v[0][0]
    for ip, date in first.items():
        report[date][3] += 1
    got = {r[0]: tuple(r[1:]) for r in visits.visit_report(requests, pause * 1000).collect()}
    assert got == {d: (a, b, len(c), *rest) for d, (a, b, c, *rest) in report.items()}


def test_no_requests(spark):
    requests = _requests(spark, [])
    assert [f(requests).count() for f in (visits.visits, visits.page_steps, visits.visit_report)] == [0, 0, 0]


def test_lines_of_a_client_are_spread(spark):
    requests = _requests(spark, _random_rows(1, 0))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    # Totals are made before the first shuffle; click paths divide a client by minutes.
    for df in (visits.visits(requests), visits.visit_report(requests)):
        lowest = plan(df).rsplit("Exchange hashpartitioning(", 1)
        assert "partial_count" in lowest[1] and lowest[1].split(")")[0].count("#") > 1
    shuffles = plan(visits.page_steps(requests)).split("Exchange hashpartitioning(")[1:]
    lines = [s for s in shuffles if "byte_offset" in s.splitlines()[1]]
    assert lines and all("stretch" in s.split(")")[0] for s in lines)
