"""Every job whose result SQL can state, compared with that SQL (DuckDB) on the same tables:
the small scale and the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from logloom.plans import access_log_jobs as A
from logloom.plans import access_log_sql as AS
from logloom.plans import people_jobs as P
from logloom.plans import people_sql as PS
from logloom.plans import roster_jobs as R
from logloom.plans import roster_sql as RS
from logloom.plans import site_jobs as S
from logloom.plans import site_sql as SS
from logloom.plans import text_jobs as T
from logloom.plans import text_sql as TS
from logloom.plans import visit_jobs as V
from logloom.plans import visit_sql as VS

from . import sql_check

CASES = {
    "traffic_by_ip": (A.traffic_by_ip, AS.TRAFFIC_BY_IP, True),
    "access_log_parse": (A.access_log_parse, AS.ACCESS_LOG_PARSE, False),
    "access_log_rejects": (A.access_log_rejects, AS.ACCESS_LOG_REJECTS, False),
    "log_clean": (A.log_clean, AS.LOG_CLEAN, False),
    "log_clean_quoted": (A.log_clean_quoted, AS.LOG_CLEAN_QUOTED, False),
    "access_log_day_lines": (A.access_log_day_lines, AS.ACCESS_LOG_DAY_LINES, False),
    "access_log_drop_short": (A.access_log_drop_short, AS.ACCESS_LOG_DROP_SHORT, False),
    "access_log_dates": (A.access_log_dates, AS.ACCESS_LOG_DATES, False),
    "access_log_epoch_millis": (A.access_log_epoch_millis, AS.ACCESS_LOG_EPOCH_MILLIS, False),
    "access_log_quality_by_day": (A.access_log_quality_by_day, AS.ACCESS_LOG_QUALITY_BY_DAY, False),
    "traffic_day_range": (A.traffic_day_range, AS.TRAFFIC_DAY_RANGE, False),
    "traffic_export_rerun": (A.traffic_export_rerun, AS.UPFLOW_EXPORT_ONCE, False),
    "upflow_append": (A.upflow_append, AS.UPFLOW_APPEND_TWICE, False),
    "upflow_merge": (A.upflow_merge, AS.UPFLOW_MERGED, False),
    "traffic_top_ips": (A.traffic_top_ips, AS.TRAFFIC_TOP_IPS, False),
    "traffic_by_day_ip": (A.traffic_by_day_ip, AS.TRAFFIC_BY_DAY_IP, False),
    "traffic_by_stamp_day": (A.traffic_by_stamp_day, AS.TRAFFIC_BY_STAMP_DAY, False),
    "traffic_by_hour": (A.traffic_by_hour, AS.TRAFFIC_BY_HOUR, False),
    "traffic_report_lines": (A.traffic_report_lines, AS.TRAFFIC_REPORT_LINES, False),
    "url_hits": (A.url_hits, AS.URL_HITS, False),
    "distinct_ips_by_day": (A.distinct_ips_by_day, AS.DISTINCT_IPS_BY_DAY, False),
    "access_log_status_by_day": (A.access_log_status_by_day, AS.ACCESS_LOG_STATUS_BY_DAY, False),
    "access_log_archive": (A.access_log_archive, AS.ACCESS_LOG_ARCHIVE, False),
    "access_log_forget_clients": (A.access_log_forget_clients, AS.ACCESS_LOG_FORGET_CLIENTS, False),
    "traffic_spikes": (A.traffic_spikes, AS.TRAFFIC_SPIKES, False),
    "upflow_audit": (A.upflow_audit, AS.UPFLOW_AUDIT, False),
    "visit_sessions": (V.visit_sessions, VS.VISIT_SESSIONS, False),
    "visit_next_pages": (V.visit_next_pages, VS.VISIT_NEXT_PAGES, False),
    "visit_report_by_day": (V.visit_report_by_day, VS.VISIT_REPORT_BY_DAY, False),
    "broken_links": (S.broken_links, SS.BROKEN_LINKS, False),
    "request_peaks_by_ip": (S.request_peaks_by_ip, SS.REQUEST_PEAKS_BY_IP, False),
    "page_funnel": (S.page_funnel, SS.PAGE_FUNNEL, False),
    "linked_clients": (S.linked_clients, SS.LINKED_CLIENTS, False),
    "bandwidth_billing_by_month": (S.bandwidth_billing_by_month, SS.BANDWIDTH_BILLING_BY_MONTH, False),
    "word_count": (T.word_count, TS.WORD_COUNT, False),
    "word_tokens": (T.word_tokens, TS.WORD_TOKENS, False),
    "word_pairs": (T.word_pairs, TS.WORD_PAIRS, False),
    "word_count_top": (T.word_count_top, TS.WORD_COUNT_TOP, False),
    "word_count_report": (T.word_count_report, TS.WORD_COUNT_REPORT, False),
    "people_json_load": (P.people_json_load, PS.PEOPLE_JSON_LOAD, False),
    "people_names": (P.people_names, PS.PEOPLE_NAMES, False),
    "people_next_age": (P.people_next_age, PS.PEOPLE_NEXT_AGE, False),
    "people_over_18": (P.people_over_18, PS.PEOPLE_OVER_18, False),
    "people_count_by_age": (P.people_count_by_age, PS.PEOPLE_COUNT_BY_AGE, False),
    "people_json_report": (P.people_json_report, PS.PEOPLE_COUNT_BY_AGE, False),
    "people_json_rejects": (P.people_json_rejects, PS.PEOPLE_JSON_REJECTS, False),
    "people_first_rows": (P.people_first_rows, PS.PEOPLE_FIRST_ROWS, False),
    "people_to_delimited": (P.people_to_delimited, PS.PEOPLE_TO_DELIMITED, False),
    "roster_by_age": (R.roster_by_age, RS.ROSTER_BY_AGE, False),
    "roster_load": (R.roster_load, RS.ROSTER_LOAD, False),
    "roster_runtime_schema": (R.roster_runtime_schema, RS.ROSTER_RUNTIME_SCHEMA, False),
    "roster_class_schema": (R.roster_class_schema, RS.ROSTER_CLASS_SCHEMA, False),
    "roster_rejects": (R.roster_rejects, RS.ROSTER_REJECTS, False),
    "roster_sorted_by_age": (R.roster_sorted_by_age, RS.ROSTER_SORTED_BY_AGE, False),
    "roster_report_lines": (R.roster_report_lines, RS.ROSTER_REPORT_LINES, False),
    "scores_doubled": (R.scores_doubled, RS.SCORES_DOUBLED, False),
    "scores_even": (R.scores_even, RS.SCORES_EVEN, False),
    "scores_total": (R.scores_total, RS.SCORES_TOTAL, False),
    "scores_by_class": (R.scores_by_class, RS.SCORES_BY_CLASS, False),
    "scores_sum_by_class": (R.scores_sum_by_class, RS.SCORES_SUM_BY_CLASS, False),
    "scores_sorted_desc": (R.scores_sorted_desc, RS.SCORES_SORTED_DESC, False),
    "roster_join_scores": (R.roster_join_scores, RS.ROSTER_JOIN_SCORES, False),
    "class_labels": (R.class_labels, RS.CLASS_LABELS, False),
    "student_score_totals": (R.student_score_totals, RS.STUDENT_SCORE_TOTALS, False),
    "top_classes_by_total": (R.top_classes_by_total, RS.TOP_CLASSES_BY_TOTAL, False),
    "class_rankings": (R.class_rankings, RS.CLASS_RANKINGS, False),
    "score_report_lines": (R.score_report_lines, RS.SCORE_REPORT_LINES, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, data_root, scale, name):
    job, sql, ordered = CASES[name]
    tables = os.path.join(data_root, scale)
    problem = sql_check.diff(job(spark, tables), tables, sql, ordered)
    assert problem is None, f"{name} at {scale}: {problem}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roster_records_hold_the_roster_rows(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    records = R.roster_records(spark, tables)
    assert records.schema.simpleString() == "struct<student:struct<id:int,name:string,age:int>>"
    flat = records.select("student.id", "student.name", "student.age")
    assert sql_check.diff(flat, tables, RS.ROSTER_BY_AGE) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_schema_covers_every_top_level_key(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    keys_sql = PS.PEOPLE_ROWS.replace("people AS (", "unused AS (") + """
    SELECT DISTINCT unnest(json_keys(value)) AS field FROM kinds WHERE kind = 'object'"""
    expected = sorted(r[0] for r in sql_check.rows_of_sql(tables, keys_sql)[1])
    got = P.people_json_schema(spark, tables).collect()
    assert [r.field for r in got] == expected
    assert [r.position for r in got] == list(range(1, len(expected) + 1))


def _scalar_type(kinds: set[str]) -> str | None:
    kinds = kinds - {"NULL"}
    if kinds & {"OBJECT", "ARRAY"}:
        return None if kinds <= {"OBJECT"} or kinds <= {"ARRAY"} else "string"
    if not kinds:
        return "string"
    if kinds <= {"BIGINT", "UBIGINT"}:
        return "bigint"
    if kinds <= {"BIGINT", "UBIGINT", "DOUBLE"}:
        return "double"
    if kinds == {"VARCHAR"}:
        return "string"
    if kinds == {"BOOLEAN"}:
        return "boolean"
    return "string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_schema_scalar_types(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    sql = PS.PEOPLE_ROWS.replace("people AS (", "unused AS (") + """,
    pairs AS (SELECT unnest(json_keys(value)) AS k, value FROM kinds WHERE kind = 'object')
    SELECT k, list(DISTINCT json_type(value, '$."' || k || '"')) FROM pairs GROUP BY k"""
    kinds = {k: set(t) for k, t in sql_check.rows_of_sql(tables, sql)[1]}
    got = {r.field: r.type for r in P.people_json_schema(spark, tables).collect()}
    for key, seen in kinds.items():
        expected = _scalar_type(seen)
        if expected is not None:
            assert got[key] == expected, (key, seen)
