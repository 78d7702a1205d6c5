"""Jobs ``(spark, tables_dir, ...) -> DataFrame`` for those who run the site: links to mend, limits to set, bills to expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import site
from logloom.operators.visits import page_requests
from logloom.plans.access_log_jobs import access_lines

SHOP_PATH = ("/", "/cart", "/checkout")


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``url, referer, requests, clients``: missing pages that were asked for, by the page that linked to them."""
    return site.broken_links(access_lines(spark, tables_dir))


def request_peaks_by_ip(spark: SparkSession, tables_dir: str, window_s: int = 60) -> DataFrame:
    """``ip, requests, start_ms``: each client's busiest minute, to set a limit that ordinary visitors never meet."""
    return site.request_peaks(page_requests(access_lines(spark, tables_dir)), window_s)


def page_funnel(spark: SparkSession, tables_dir: str, pages: Sequence[str] = SHOP_PATH, limit_days: float = 7) -> DataFrame:
    """``step, url, clients``: how many clients get how far on the way to the checkout."""
    return site.page_funnel(page_requests(access_lines(spark, tables_dir)), pages, int(limit_days * site.DAY_S))


def linked_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ip, group_ip, ips, users``: groups of clients that share user names."""
    return site.linked_clients(page_requests(access_lines(spark, tables_dir), user=site.USER))


def bandwidth_billing_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``server, month, bytes, peak, billed``: what each web server's traffic is billed by."""
    return site.billed_bandwidth(page_requests(access_lines(spark, tables_dir)))
