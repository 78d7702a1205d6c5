"""Site jobs on small made-up requests, against plain Python."""

from __future__ import annotations

import calendar
import math
import random
from collections import Counter, defaultdict

import pytest

from logloom.operators import site
from logloom.operators.components import connected_components


def _requests(spark, rows):
    """rows: (ip, second, url, bytes, user); the file is the server's."""
    rows = [(f"weblogs/2021/11/22/web{i % 2}.log", i, ip, url, n, s * 1000, user) for i, (ip, s, url, n, user) in enumerate(rows)]
    return spark.createDataFrame(rows, "file string, byte_offset bigint, ip string, url string, bytes bigint, at_ms bigint, user string").repartition(5)


def _random_rows(seed: int, start: int = 1_637_500_000, span: int = 20_000):
    rng = random.Random(seed)
    return [
        (rng.choice(["hot"] * 5 + ["b", "c", "d", "e"]), start + rng.randrange(span), rng.choice("/ /cart /x /checkout".split()), rng.randrange(-3, 90), "-")
        for _ in range(600)
    ]


@pytest.mark.parametrize("window_s", [1, 60, 5000])
@pytest.mark.parametrize("start", [1_637_500_000, -9000])
def test_request_peaks(spark, window_s, start):
    rows = _random_rows(window_s, start)
    times = defaultdict(list)
    for ip, s, *_ in rows:
        times[ip].append(s)
    expected = {}
    for ip, own in times.items():
        n, early = max((sum(t <= other < t + window_s for other in own), -t) for t in own)
        expected[ip] = (n, -early * 1000)
    assert {r.ip: (r.requests, r.start_ms) for r in site.request_peaks(_requests(spark, rows), window_s).collect()} == expected


def _reached(own, pages, limit_s):
    """The longest beginning of ``pages`` found in ``own`` (second, url), trying every first request."""
    best = 0
    for i, (since, url) in enumerate(own):
        step = 0
        for s, url in own[i:]:
            if step < len(pages) and url == pages[step] and s - since <= limit_s:
                step += 1
            elif step == 0:
                break
        best = max(best, step)
    return best


@pytest.mark.parametrize("pages", [["/"], ["/", "/cart", "/checkout"], ["/", "/", "/x", "/"], ["/", "/nowhere", "/x"]])
def test_page_funnel(spark, pages):
    rng = random.Random(len(pages))
    rows = [(f"c{rng.randrange(60)}", 1_637_500_000 + rng.randrange(30) * 900, rng.choice("/ /cart /x /checkout".split()), 1, "-") for _ in range(300)]
    own = defaultdict(list)
    # Requests at the same second follow each other by file and place in it, as _requests numbers them.
    for i, (ip, s, url, *_) in sorted(enumerate(rows), key=lambda r: (r[1][1], r[0] % 2, r[0])):
        own[ip].append((s, url))
    for limit_s in (0, 3600, 10**6):
        depth = [_reached(o, pages, limit_s) for o in own.values()]
        expected = [(i, page, sum(d >= i for d in depth)) for i, page in enumerate(pages, 1)]
        assert sorted(map(tuple, site.page_funnel(_requests(spark, rows), pages, limit_s).collect())) == expected
    assert [r.clients for r in site.page_funnel(_requests(spark, []), pages, 60).collect()] == [0] * len(pages)


def test_linked_clients(spark):
    chain = [(f"ip{i:02}", 1, "/", 1, f"user{u}") for i in range(20) for u in (i, i + 1)]
    rows = chain + [("z", 1, "/", 1, "ip00"), ("y", 1, "/", 1, "-"), ("x", 1, "/", 1, ""), ("w", 1, "/", 1, "User1"), ("ip00", 2, "/", 1, "-")]
    got = {tuple(r) for r in site.linked_clients(_requests(spark, rows * 2)).collect()}
    assert got == {(f"ip{i:02}", "ip00", 20, 21) for i in range(20)} | {("z", "z", 1, 1), ("w", "w", 1, 1)}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("busy", [3, 400, 433, 434, 8000, 8640])
def test_billed_bandwidth(spark, busy):
    first = calendar.timegm((2021, 11, 1, 0, 0, 0))
    rng = random.Random(busy)
    values = {slot: rng.choice([-5, 0, 7, rng.randrange(1000)]) for slot in rng.sample(range(288 * 30), busy)}
    rows = [(f"a/b/web.log{'.log' * (slot % 2)}", slot, "ip", "/", n, (first + slot * 300 + slot % 300) * 1000) for slot, n in values.items()]
    requests = spark.createDataFrame(rows, "file string, byte_offset bigint, ip string, url string, bytes bigint, at_ms bigint")
    expected = set()
    for odd, server in enumerate(["web", "web.log"]):
        own = {slot: n for slot, n in values.items() if slot % 2 == odd}
        if own:
            every = sorted(own.get(slot, 0) for slot in range(288 * 30))
            expected.add((server, "2021/11", sum(own.values()), every[-1], every[math.ceil(0.95 * len(every)) - 1]))
    assert {tuple(r) for r in site.billed_bandwidth(requests).collect()} == expected


def test_broken_links(spark):
    line = lambda ip, url, status, referer: f'{ip} - - [22/Nov/2021:21:07:01 +0800] "GET {url} HTTP/1.1" {status} - {referer}'
    seen = [("a", "/x", "404", '"-"'), ("a", "/x", "404", '"-"'), ("b", "/x", "404", '"-"'), ("b", "/x", "404", '"http://h/""'), ("b", "/y", "4040", '"-"'), ("c", "/X", "404", '"')]
    lines = [(line(*s) + " agent",) for s in seen] + [(line("d", "/z", "404", ""),), ("",)]
    got = Counter(tuple(r) for r in site.broken_links(spark.createDataFrame(lines, "line string")).collect())
    assert got == Counter([("/x", "-", 3, 2), ("/x", 'http://h/"', 1, 1), ("/X", "", 1, 1)])


def test_busy_clients_are_ordered_in_parts(spark):
    requests = _requests(spark, _random_rows(1))
    peaks = site.request_peaks(requests)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in peaks.rsplit("Exchange hashpartitioning(", 1)[1]
    funnel = site.page_funnel(requests, ["/", "/cart"], 60)._jdf.queryExecution().optimizedPlan().toString()
    orders = [line for line in funnel.splitlines() if "Window [" in line and "byte_offset" in line]
    assert orders and all("slot" in line.split("], [")[1] for line in orders)
