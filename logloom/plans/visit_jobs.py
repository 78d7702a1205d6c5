"""Jobs ``(spark, tables_dir, ...) -> DataFrame`` on how clients move through the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import visits
from logloom.plans.access_log_jobs import access_lines


def visit_sessions(spark: SparkSession, tables_dir: str, pause_minutes: float = 30) -> DataFrame:
    """Every visit with its start, end, size, entry page and exit page."""
    return visits.visits(visits.page_requests(access_lines(spark, tables_dir)), int(pause_minutes * 60_000))


def visit_next_pages(spark: SparkSession, tables_dir: str, pause_minutes: float = 30) -> DataFrame:
    """``url, next_url, steps``: the click paths of all visits."""
    return visits.page_steps(visits.page_requests(access_lines(spark, tables_dir)), int(pause_minutes * 60_000))


def visit_report_by_day(spark: SparkSession, tables_dir: str, pause_minutes: float = 30) -> DataFrame:
    """Requests, visitors, new visitors, visits, single-request visits and time on site per stamped day."""
    return visits.visit_report(visits.page_requests(access_lines(spark, tables_dir)), int(pause_minutes * 60_000))
