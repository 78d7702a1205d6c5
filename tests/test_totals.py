"""Traffic spikes, the audit of the traffic table and class rankings on small tables."""

from __future__ import annotations

from logloom.operators import scores, traffic


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_spikes_need_a_whole_week_and_compare_exactly(spark):
    dates = ["2021/10/29", "2021/10/30", "2021/10/31", "2021/11/01", "2021/11/02", "2021/11/03", "2021/11/04", "2021/11/05", "2021/11/06"]
    rows = [(d, "equal", 7) for d in dates[:7]] + [(dates[7], "equal", 21)]
    rows += [(d, "above", 7) for d in dates[:7]] + [(dates[7], "above", 22), (dates[8], "above", 1)]
    rows += [(d, "nothing", 0) for d in dates[:7]] + [(dates[7], "nothing", 1)]
    rows += [(d, "gap", 1) for d in dates[:8] if d != dates[3]] + [(dates[8], "gap", 10**6)]
    rows += [(d, "large", 2**60) for d in dates[:7]] + [(dates[7], "large", 3 * 2**60 + 1)]  # seven times this is beyond 64 bits
    totals = spark.createDataFrame([*rows, ("", "above", 5)], "day string, ip string, sum bigint")
    spikes = _rows(traffic.traffic_spikes(totals))
    assert spikes == [("2021/11/05", "above", 22, 49), ("2021/11/05", "large", 3 * 2**60 + 1, 7 * 2**60), ("2021/11/05", "nothing", 1, 0)]
    assert ("2021/11/05", "equal", 21, 49) in _rows(traffic.traffic_spikes(totals, factor=2.999))


def test_audit_keeps_one_sided_ips(spark):
    stored = spark.createDataFrame([("same", 2), ("same", 1), ("twice", 5), ("twice", 5), ("stored", 0)], "ip string, sum bigint")
    logged = spark.createDataFrame([("same", 3), ("twice", 5), ("logged", 0), ("less", 1)], "ip string, upflow bigint")
    assert _rows(traffic.audit_totals(stored, logged)) == [
        ("less", None, 1, -1), ("logged", None, 0, 0), ("stored", 0, None, 0), ("twice", 10, 5, 5),
    ]


def test_rankings_share_ranks_and_count_scores_once(spark):
    rows = [
        (1, 1, "class1", 90), (1, 1, "class1", 90),  # sent twice
        (2, 1, "CLASS1 ", 80), (3, 2, " class1", 85), (4, 3, "class1", 84), (5, 4, "class1", 100),
        (6, 5, "class1", 101), (7, None, "class1", 50), (8, 6, "class1", None), (9, 1, "É", 0), (10, 1, "é", 0),
    ]
    ranked = scores.class_rankings(spark.createDataFrame(rows, "score_id bigint, student_id bigint, class string, score int"))
    assert _rows(ranked) == sorted([
        ("class1", 4, 1, 100.0, 1), ("class1", 1, 2, 85.0, 2), ("class1", 2, 1, 85.0, 2), ("class1", 3, 1, 84.0, 4),
        ("É", 1, 1, 0.0, 1), ("é", 1, 1, 0.0, 1),
    ], key=str)
