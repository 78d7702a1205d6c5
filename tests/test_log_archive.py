"""The log archive: folders loaded in any order, again, and after a stopped load."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from logloom.plans.access_log_jobs import forget_clients
from logloom.sinks import log_archive, traffic_table


# Made-up log lines for these tests.
def _line(ip, stamp, nbytes=1):
    return f'{ip} - - [{stamp}:10:00:00 +0800] "GET /a HTTP/1.1" 200 {nbytes} "-" "agent"'


LINES = [
    ("weblogs/2021/11/20/a.log", 0, _line("1", "20/Nov/2021")),
    ("weblogs/2021/11/20/a.log", 90, _line("1", "20/Nov/2021")),  # shipped again
    ("weblogs/2021/11/20/a.log", 180, _line("1", "20/Nov/2021") + " "),  # another text
    ("weblogs/2021/11/20/b.log", 0, _line("1", "20/Nov/2021")),  # another file
    ("weblogs/2021/11/21/a.log", 0, _line("2", "20/Nov/2021")),  # late
    ("weblogs/2021/11/21/a.log", 90, _line("3", "xx/Nov/2021")),
    ("weblogs/2021/11/21/a.log", 180, "short"),
    ("weblogs/elsewhere.log", 0, _line("4", "20/Nov/2021")),
]
STORED = [
    ("weblogs/2021/11/20/a.log", 0, "1", "2021/11/20", "/a", 1),
    ("weblogs/2021/11/20/a.log", 180, "1", "2021/11/20", "/a", 1),
    ("weblogs/2021/11/20/b.log", 0, "1", "2021/11/20", "/a", 1),
    ("weblogs/2021/11/21/a.log", 0, "2", "2021/11/20", "/a", 1),
    ("weblogs/2021/11/21/a.log", 90, "3", "", "/a", 1),
]


def _table(spark, rows=LINES):
    return spark.createDataFrame(rows, "file string, byte_offset bigint, line string").repartition(3)


def _stored(spark, archive, **kw):
    return sorted(tuple(r) for r in log_archive.read_archive(spark, archive, **kw).collect())


@pytest.mark.parametrize("order", [[None], ["2021/11/20", "2021/11/21"], ["2021-11-21", "2021/11/20", "2021/11/21", None]])
def test_order_and_repeats_change_nothing(spark, scratch, order):
    for day in order:
        log_archive.load_folders(_table(spark), scratch, day and [day])
    assert _stored(spark, scratch) == STORED


def test_stamped_days(spark, scratch):
    log_archive.load_folders(_table(spark), scratch)
    assert _stored(spark, scratch, dates=["2021/11/20"]) == STORED[:4]
    assert _stored(spark, scratch, dates=[""]) == STORED[4:]
    assert _stored(spark, scratch, dates=["2021/11/22"]) == []
    plan = log_archive.read_archive(spark, scratch, dates=["2021/11/20"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stamped" in plan


def test_a_folder_that_changed_is_replaced(spark, scratch):
    log_archive.load_folders(_table(spark), scratch)
    fewer = [row for row in LINES if row[0] != "weblogs/2021/11/21/a.log"]
    log_archive.load_folders(_table(spark, fewer), scratch, ["2021/11/21"])
    assert _stored(spark, scratch) == STORED[:3]


def test_a_stopped_load_is_not_read(spark, scratch, monkeypatch):
    log_archive.load_folders(_table(spark), scratch, ["2021/11/20"])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(log_archive, "_rows", stopped)  # after the rows, before the load is entered
        with pytest.raises(KeyboardInterrupt):
            log_archive.load_folders(_table(spark), scratch)
    assert _stored(spark, scratch) == STORED[:3]
    log_archive.load_folders(_table(spark), scratch)
    assert _stored(spark, scratch) == STORED


def test_nothing_loaded(spark, scratch):
    assert _stored(spark, f"{scratch}/none") == []


def _traffic(spark, rows):
    name = f"traffic_{uuid.uuid4().hex}"
    traffic_table.create_traffic_catalog_table(spark, name, spark.createDataFrame(rows, "ip string, sum bigint"))
    return name


def test_forgotten_clients_stay_away(spark, scratch):
    table = _traffic(spark, [("1", 5), ("1", 5), ("10", 7), ("10", 7), ("2", 1)])
    log_archive.load_folders(_table(spark), scratch)
    forget_clients(spark, scratch, table, ["1", "1", "nobody"])
    others = [row for row in STORED if row[2] != "1"]
    assert _stored(spark, scratch) == others
    assert sorted(map(tuple, spark.table(table).collect())) == [("10", 7), ("10", 7), ("2", 1)]
    log_archive.load_folders(_table(spark), scratch)
    assert _stored(spark, scratch) == others
    totals = spark.createDataFrame([("1", 9), ("2", 9)], "ip string, sum bigint")
    traffic_table.merge_totals(spark, table, log_archive.without_forgotten(totals, scratch))
    assert sorted(map(tuple, spark.table(table).collect())) == [("10", 14), ("2", 10)]


def test_no_file_in_use_holds_a_forgotten_client(spark, scratch):
    for day in ("2021/11/20", "2021/11/21"):
        log_archive.load_folders(_table(spark), scratch, [day])
    log_archive.forget_clients(spark, scratch, ["2"])
    unread = log_archive.unread_loads(spark, scratch)
    assert len(unread) == 1  # the other day's load didn't hold the client
    held = spark.read.parquet(f"{scratch}/rows").where("ip = '2'").select(F.concat(F.lit(f"{scratch}/rows/load="), "load"))
    assert {row[0] for row in held.collect()} == set(unread)
    log_archive.forget_clients(spark, scratch, ["2", "nobody"])
    assert log_archive.unread_loads(spark, scratch) == unread


def test_a_stopped_erasure_hides_its_clients_and_can_be_finished(spark, scratch, monkeypatch):
    log_archive.load_folders(_table(spark), scratch)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(log_archive, "_store", stopped)
        with pytest.raises(KeyboardInterrupt):
            log_archive.forget_clients(spark, scratch, ["1"])
    others = [row for row in STORED if row[2] != "1"]
    assert _stored(spark, scratch) == others
    assert log_archive.unread_loads(spark, scratch) == []
    log_archive.forget_clients(spark, scratch)
    assert _stored(spark, scratch) == others
    assert len(log_archive.unread_loads(spark, scratch)) == 1


def test_forgetting_before_anything_is_loaded(spark, scratch):
    log_archive.forget_clients(spark, scratch, ["1", "2", "3"])
    log_archive.load_folders(_table(spark), scratch)
    assert _stored(spark, scratch) == []
