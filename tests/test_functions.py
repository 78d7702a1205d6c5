"""Column functions: tokens, strict numbers, log stamps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logloom.functions import java_trim, space_tokens, stamp_date_text, stamp_epoch_millis, whole_int, whole_long
from logloom.operators.roster import split_dropping_trailing


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a b  ", ["a", "b"]),
        (" a  b", ["", "a", "", "b"]),
        ("", [""]),
        ("   ", []),
        ("a\tb\t", ["a\tb\t"]),
        ("x \t", ["x", "\t"]),
        ("a\r", ["a\r"]),
        ("é é", ["é", "é"]),
    ],
)
def test_space_tokens(spark, line, tokens):
    assert _one(spark, space_tokens(F.col("v")), line) == tokens


@pytest.mark.parametrize(
    "text, as_long, as_int",
    [
        ("12", 12, 12),
        ("+5", 5, 5),
        ("-0", 0, 0),
        ("007", 7, 7),
        ("1.5", None, None),
        (" 7", None, None),
        ("7\r", None, None),
        ("1e2", None, None),
        ("-", None, None),
        ("", None, None),
        ("2147483648", 2147483648, None),
        ("9223372036854775807", 9223372036854775807, None),
        ("9223372036854775808", None, None),
        ("٣", None, None),
    ],
)
def test_whole_numbers(spark, text, as_long, as_int):
    assert _one(spark, whole_long(F.col("v")), text) == as_long
    assert _one(spark, whole_int(F.col("v")), text) == as_int


def test_java_trim_removes_control_characters(spark):
    assert _one(spark, java_trim(F.col("v")), "\t 18 \r\x00") == "18"
    assert _one(spark, java_trim(F.col("v")), " a b ") == "a b"


@pytest.mark.parametrize(
    "stamp, date, millis",
    [
        ("[22/Nov/2021:21:07:01", "2021/11/22", 1637615221000),
        ("[22/nov/2021:21:07:01", "2021/11/22", 1637615221000),
        ("[22/NOV/2021:21:07:01", "2021/11/22", 1637615221000),
        ("22/Nov/2021:21:07:01", "2021/11/22", 1637615221000),
        ("[5/Nov/2021:1:2:3", "2021/11/05", 1636074123000),
        ("[05/Sep/2021:00:00:00", "2021/09/05", 1630800000000),
        ("[05/Sept/2021:00:00:00", "2021/09/05", 1630800000000),
        ("[05/SEPT/2021:00:00:00", "2021/09/05", 1630800000000),
        ("[31/Feb/2021:00:00:00", "", 0),
        ("[31/Sep/2021:00:00:00", "", 0),
        ("[22/Nov/2021:21:07:01]", "", 0),
        ("[22/Nov/2021:xx:00:00", "", 0),
        ("[22/Nov/2021:24:00:00", "", 0),
        ("[22/Nov/2021:23:59:60", "", 0),
        ("[22/Foo/2021:21:07:01", "", 0),
        ("[[22/Nov/2021:21:07:01", "", 0),
        ("[022/Nov/2021:21:07:01", "", 0),
        ("[22/Nov/21:21:07:01", "", 0),
        ("-", "", 0),
        (None, "", 0),
    ],
)
def test_stamps(spark, stamp, date, millis):
    assert _one(spark, stamp_date_text(F.col("v")), stamp) == date
    assert _one(spark, stamp_epoch_millis(F.col("v")), stamp) == millis


def test_stamp_epoch_in_other_zone(spark):
    assert _one(spark, stamp_epoch_millis(F.col("v"), "Asia/Shanghai"), "[22/Nov/2021:21:07:01") == 1637586421000


def test_stamp_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert _one(spark, stamp_date_text(F.col("v")), "[22/Nov/2021:23:30:00") == "2021/11/22"
        assert _one(spark, stamp_epoch_millis(F.col("v")), "[22/Nov/2021:21:07:01") == 1637615221000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "line, fields",
    [
        ("7,Ann,18", ["7", "Ann", "18"]),
        ("7,Ann,", ["7", "Ann"]),
        ("7,,18", ["7", "", "18"]),
        (",,,", []),
        ("", [""]),
        (",a", ["", "a"]),
        ("7,Ann,18,\r", ["7", "Ann", "18", "\r"]),
    ],
)
def test_split_dropping_trailing(spark, line, fields):
    assert _one(spark, split_dropping_trailing(F.col("v")), line) == fields
