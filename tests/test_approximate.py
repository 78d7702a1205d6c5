"""Approximate jobs checked against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from logloom.plans import access_log_jobs as A
from logloom.plans import access_log_sql as AS
from logloom.plans import roster_jobs as R
from logloom.plans import text_jobs as T
from logloom.plans import text_sql as TS

from . import sql_check

SCALES = ["sf0.01", "odd"]


def _tables(data_root, scale):
    return os.path.join(data_root, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ips_within_five_percent(spark, data_root, scale):
    tables = _tables(data_root, scale)
    exact = dict((d, n) for d, n, _ in sql_check.rows_of_sql(tables, AS.DISTINCT_IPS_BY_DAY)[1])
    approx = dict(tuple(r) for r in A.distinct_ips_by_day_approx(spark, tables).collect())
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, data_root, scale):
    tables = _tables(data_root, scale)
    totals = dict(sql_check.rows_of_sql(tables, AS.EXACT_IP_TOTALS)[1])
    grand = sum(totals.values())
    got = dict(tuple(r) for r in A.heavy_hitter_ips_approx(spark, tables).collect())
    for ip, s in totals.items():
        if s >= 0.01 * grand:
            assert ip in got
        if s < 0.005 * grand:
            assert ip not in got
    for ip, s in got.items():
        assert abs(s - totals[ip]) <= 0.001 * grand


def _rank_ok(values, q, got, tolerance_rank):
    values = sorted(values)
    n = len(values)
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact_rank) <= tolerance_rank for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_bytes_quantiles(spark, data_root, scale):
    tables = _tables(data_root, scale)
    by_day: dict[str, list[int]] = {}
    for day, upflow in sql_check.rows_of_sql(tables, AS.EXACT_BYTES_BY_DAY)[1]:
        by_day.setdefault(day, []).append(upflow)
    got = {r.day: r for r in A.bytes_quantiles_by_day_approx(spark, tables).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        tol = max(1, 0.01 * len(values))
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, getattr(got[day], field), tol), (day, field)


@pytest.mark.parametrize("scale", SCALES)
def test_class_quantiles(spark, data_root, scale):
    tables = _tables(data_root, scale)
    scores = sql_check.rows_of_sql(tables, "SELECT class, score FROM scores WHERE score IS NOT NULL")[1]
    by_class: dict[str, list[int]] = {}
    for cls, score in scores:
        by_class.setdefault(cls, []).append(score)
    got = {r["class"]: r for r in R.class_score_quantiles_approx(spark, tables).collect()}
    assert set(got) == set(by_class)
    for cls, values in by_class.items():
        tol = max(1, 0.01 * len(values))
        assert _rank_ok(values, 0.5, got[cls].p50, tol), cls
        assert _rank_ok(values, 0.9, got[cls].p90, tol), cls


@pytest.mark.parametrize("scale", SCALES)
def test_top_words_approx(spark, data_root, scale):
    tables = _tables(data_root, scale)
    counts = Counter(dict(sql_check.rows_of_sql(tables, TS.WORD_COUNT)[1]))
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = dict(tuple(r) for r in T.word_count_top_approx(spark, tables).collect())
    assert len(got) <= 20
    for word, c in counts.items():
        if c >= c20 + 0.002 * total:
            assert word in got
        if c < c20 - 0.002 * total:
            assert word not in got
    for word, c in got.items():
        assert abs(c - counts[word]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_within_three_percent(spark, data_root, scale):
    tables = _tables(data_root, scale)
    exact = len(sql_check.rows_of_sql(tables, TS.WORD_COUNT)[1])
    approx = T.distinct_words_approx(spark, tables).first()[0]
    assert abs(approx - exact) <= 0.03 * exact
