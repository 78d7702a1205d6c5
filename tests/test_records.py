"""People (JSON Lines), roster (delimited text) and score operators on small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logloom.operators import people, roster, scores
from logloom.operators.ordering import ranked_top, with_position
from logloom.plans import people_jobs

# Made-up JSON Lines input: clean, dirty and malformed lines.
JSON_LINES = [
    '{"id": 1, "name": "Ann", "age": 17}',
    '{"age": 30, "name": "  Bo ", "id": 2, "city": "X", "tags": ["a"], "address": {"zip": "1", "n": 2}}',
    '{"id": 3, "name": null, "age": "18"}',
    '{"id": 4, "name": "Cy", "age": 17.0}',
    '{"id": 5, "name": "Dé", "age": 1e2}',
    '{"id": 6, "name": 7, "age": -1}',
    '{"id": 7, "age": 300}',
    "",
    "   ",
    '{"id": 8, "name": "trunc',
    '[{"id": 9}]',
    "42",
    '{"id": 10} trailing',
    '{"id": 1, "name": "Ann", "age": 17}',
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_people_load_types_strictly(spark):
    got = sorted(
        (tuple(r) for r in people.load_people(_lines(spark, JSON_LINES)).collect()), key=lambda r: r[0]
    )
    assert got == [
        (1, "Ann", 17),
        (1, "Ann", 17),
        (2, "  Bo ", 30),
        (3, None, None),
        (4, "Cy", None),
        (5, "Dé", None),
        (6, None, -1),
        (7, None, 300),
    ]


def test_people_rejects_and_blanks(spark):
    rejects = sorted(r.value for r in people.json_rejects(_lines(spark, JSON_LINES)).collect())
    assert rejects == sorted(['{"id": 8, "name": "trunc', '[{"id": 9}]', "42", '{"id": 10} trailing'])


def test_people_questions(spark):
    loaded = people.load_people(_lines(spark, JSON_LINES))
    assert sorted(r.age for r in people.older_than(loaded).collect()) == [30, 300]
    counts = {r.age: r["count"] for r in people.count_by_age(loaded).collect()}
    assert counts == {17: 2, 30: 1, None: 3, -1: 1, 300: 1}
    next_ages = {(r.name, r.next_age) for r in people.next_ages(loaded).collect()}
    assert ("Ann", 18) in next_ages and ("Cy", None) in next_ages
    first = people.first_rows(loaded, 3).collect()
    assert [(r["rank"], r.id) for r in first] == [(1, 1), (2, 1), (3, 2)]


def test_schema_inference(spark, scratch):
    path = os.path.join(scratch, "objects")
    objects = people.classify_lines(_lines(spark, JSON_LINES)).where(F.col("kind") == people.OBJECT)
    objects.select("value").write.text(path)
    rows = [tuple(r) for r in people.schema_rows(spark, people.infer_object_schema(spark, path)).collect()]
    assert rows == [
        (1, "address", "struct<n:bigint,zip:string>"),
        (2, "age", "string"),
        (3, "city", "string"),
        (4, "id", "bigint"),
        (5, "name", "string"),
        (6, "tags", "array<string>"),
    ]


def test_people_schema_on_tables(spark, data_root):
    rows = people_jobs.people_json_schema(spark, os.path.join(data_root, "sf0.01")).collect()
    fields = {r.field: r.type for r in rows}
    assert fields["id"] == "bigint" and fields["name"] == "string"
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.field for r in rows] == sorted(r.field for r in rows)


# Made-up roster lines: clean, dirty and rejected ones.
ROSTER = [
    "1,Ann,17",
    " 7 , Ann, 18,x",
    "id,name,age",
    "8,Bo,",
    "9,Cy,n/a",
    "10,Di,17.0",
    "a11,Ed,16",
    "4294967296,Fi,10",
    "",
    '12,"Lee, Jo",15',
    "13\tGus\t14",
    "14,,12",
    "15,Hal,+19",
    "1,Ann,17",
]


def test_roster_load_and_rejects(spark):
    lines = _lines(spark, ROSTER)
    loaded = sorted(tuple(r) for r in roster.load_roster(lines).collect())
    assert loaded == [(1, "Ann", 17), (1, "Ann", 17), (7, " Ann", 18), (14, "", 12), (15, "Hal", 19)]
    reasons = {r.value: r.reason for r in roster.roster_rejects(lines).collect()}
    assert reasons == {
        "id,name,age": "bad_id",
        "8,Bo,": "too_few_fields",
        "9,Cy,n/a": "bad_age",
        "10,Di,17.0": "bad_age",
        "a11,Ed,16": "bad_id",
        "4294967296,Fi,10": "bad_id",
        "": "too_few_fields",
        '12,"Lee, Jo",15': "bad_age",
        "13\tGus\t14": "too_few_fields",
    }
    assert loaded.__len__() + sum(1 for v in ROSTER if v in reasons) == len(ROSTER)


def test_record_schema_and_records(spark):
    assert [f.name for f in roster.record_schema(roster.Student).fields] == ["age", "id", "name"]
    lines = _lines(spark, ["7, Ann,18"])
    bound = roster.apply_record_schema(roster.load_roster(lines))
    assert bound.columns == ["age", "id", "name"]
    assert tuple(bound.first()) == (18, 7, " Ann")
    records = roster.as_records(bound.select("name", "age", "id")).first()["student"]
    assert (records.id, records.name, records.age) == (7, " Ann", 18)
    line = roster.record_lines(roster.load_roster(lines)).first().value
    assert line == "Student [id=7, name= Ann, age=18]" == str(roster.Student(7, " Ann", 18))


def test_runtime_schema_keeps_empty_fields(spark):
    lines = _lines(spark, ["7,,", " 8 ,Bo", "x,Cy,9,10"])
    bound = roster.bind_runtime_schema(lines, [("id", "int"), ("name", "string"), ("age", "int")])
    assert sorted((tuple(r) for r in bound.collect()), key=str) == sorted(
        [(7, "", None), (8, "Bo", None), (None, "Cy", 9)], key=str
    )


def test_scores_by_class_keeps_nulls_first(spark):
    rows = [(1, 1, "c", 5), (2, 1, "c", None), (3, 1, "c", 5), (4, 2, "c ", 1), (5, 2, "c", 0)]
    df = spark.createDataFrame(rows, "score_id bigint, student_id bigint, class string, score int")
    got = {r["class"]: r.scores for r in scores.scores_by_class(df).collect()}
    assert got == {"c": [None, 0, 5, 5], "c ": [1]}


def test_student_totals_count_each_score_once(spark):
    ros = spark.createDataFrame([(1, "a", 10), (1, "a2", 11), (2, "b", 12)], "id int, name string, age int")
    sc = spark.createDataFrame(
        [(1, 1, "c", 5), (2, 1, "c", None), (3, 3, "c", 7), (4, None, "c", 1)],
        "score_id bigint, student_id bigint, class string, score int",
    )
    assert [tuple(r) for r in scores.student_totals(ros, sc).collect()] == [(1, 5, 2)]
    assert scores.join_roster(ros, sc).count() == 4


def test_positions_match_a_sorted_list(spark):
    data = [(i % 7, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b int").repartition(5)
    got = [tuple(r) for r in with_position(df, [F.desc("a"), F.asc("b")]).orderBy("position").collect()]
    expected = sorted(data, key=lambda r: (-r[0], r[1]))
    assert [(p, a, b) for p, a, b in got] == [(i + 1, a, b) for i, (a, b) in enumerate(expected)]


def test_ranked_top(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, v int")
    got = [tuple(r) for r in ranked_top(df, [F.desc("v"), F.asc("k")], 3).collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_null_safe_join(spark):
    ros = spark.createDataFrame([(None, "nobody", 1), (1, "a", 10)], "id int, name string, age int")
    sc = spark.createDataFrame([(1, None, "c", 5), (2, 1, "c", 6)], "score_id bigint, student_id bigint, class string, score int")
    assert sorted(tuple(r) for r in scores.join_roster(ros, sc).collect()) == [(1, "a", 2, 6)]
    both = sorted((tuple(r) for r in scores.join_roster(ros, sc, null_safe=True).collect()), key=str)
    assert both == sorted([(1, "a", 2, 6), (None, "nobody", 1, 5)], key=str)


def test_roster_and_people_from_files(spark, scratch):
    from logloom.plans import people_jobs, roster_jobs

    roster_dir = os.path.join(scratch, "roster")
    os.makedirs(roster_dir)
    with open(os.path.join(roster_dir, "r.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(ROSTER) + "\n")
    rejects = os.path.join(scratch, "roster-rejects")
    young = roster_jobs.roster_by_age_from_files(spark, roster_dir, 18, rejects)
    assert young.columns == ["id", "name", "age"]
    assert sorted(tuple(r) for r in young.collect()) == [(1, "Ann", 17), (1, "Ann", 17), (7, " Ann", 18), (14, "", 12)]
    assert spark.read.parquet(rejects).count() == 9

    people_dir = os.path.join(scratch, "people")
    os.makedirs(people_dir)
    with open(os.path.join(people_dir, "p.json"), "w", encoding="utf-8") as out:
        out.write("\n".join(JSON_LINES) + "\n")
    assert people_jobs.people_from_files(spark, people_dir).count() == 8


def test_kept_and_rejected_lines_cover_roster_and_people_tables(spark, scratch):
    from logloom.plans import people_jobs, roster_jobs

    _lines(spark, ROSTER).write.parquet(os.path.join(scratch, "roster_lines.parquet"))
    _lines(spark, JSON_LINES).write.parquet(os.path.join(scratch, "people_json.parquet"))
    kept, rejected = roster_jobs.roster_load(spark, scratch), roster_jobs.roster_rejects(spark, scratch)
    assert kept.columns == ["id", "name", "age"] and rejected.columns == ["value", "reason"]
    assert rejected.count() == 9 and kept.count() + rejected.count() == len(ROSTER)
    people, malformed = people_jobs.people_json_load(spark, scratch), people_jobs.people_json_rejects(spark, scratch)
    blank = sum(not line.strip() for line in JSON_LINES)
    assert people.count() == 8 and people.count() + malformed.count() + blank == len(JSON_LINES)


def test_sorted_roster_files_follow_the_order(spark, scratch, monkeypatch):
    from logloom import session
    from logloom.operators import ordering

    written = []
    monkeypatch.setattr(ordering, "materialize", lambda df, label: written.append(session.materialize(df, label)) or written[-1])
    rows = spark.createDataFrame([(i * 37 % 101,) for i in range(400)], "age int").repartition(5)
    with_position(rows, [F.desc("age")]).collect()
    ages = []
    for path in sorted(written[0].inputFiles()):
        ages += [r.age for r in spark.read.parquet(path).collect()]
    assert ages == sorted((i * 37 % 101 for i in range(400)), reverse=True)


def test_runtime_schema_from_struct_type(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("code", T.LongType()), T.StructField("label", T.StringType())])
    lines = _lines(spark, ["12, x", "9999999999,y,z", "bad"])
    bound = roster.bind_runtime_schema(lines, schema)
    assert bound.schema.simpleString() == "struct<code:bigint,label:string>"
    assert [tuple(r) for r in bound.collect()] == [(12, " x"), (9999999999, "y"), (None, None)]


def test_schema_keys_are_case_sensitive(spark, scratch):
    path = os.path.join(scratch, "cased")
    # Made-up object lines whose keys differ only in case.
    _lines(spark, ['{"name": "a", "Name": 1}', '{"name": "b"}']).write.text(path)
    rows = [tuple(r) for r in people.schema_rows(spark, people.infer_object_schema(spark, path)).collect()]
    assert rows == [(1, "Name", "bigint"), (2, "name", "string")]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_object_with_a_repeated_key_is_an_object(spark):
    # Made-up lines: a repeated key, and JSON extensions that standard JSON does not allow.
    lines = _lines(spark, ['{"id": 1, "id": 2, "age": 5}', "{'id': 3}", '{"id": 4, "age": NaN}'])
    kinds = {r.value: r.kind for r in people.classify_lines(lines).collect()}
    assert kinds == {
        '{"id": 1, "id": 2, "age": 5}': "object",
        "{'id': 3}": "malformed",
        '{"id": 4, "age": NaN}': "malformed",
    }
    assert people.load_people(lines).count() == 1


def test_people_report_without_objects(spark, scratch):
    counts = people_jobs.people_report(_lines(spark, ["", "[1]"]), f"{scratch}/report")
    assert counts.count() == 0
    assert [r.value for r in spark.read.parquet(f"{scratch}/report/malformed").collect()] == ["[1]"]
    assert spark.read.parquet(f"{scratch}/report/schema").count() == 0


def test_schema_inference_leaves_the_session_alone(spark, scratch, monkeypatch):
    _lines(spark, ['{"a": 1, "A": "x"}']).write.text(f"{scratch}/objects")
    conf = type(spark.conf)
    changed, plain_set = [], conf.set
    monkeypatch.setattr(conf, "set", lambda self, key, value: (changed.append(self), plain_set(self, key, value)))
    assert people.infer_object_schema(spark, f"{scratch}/objects").names == ["A", "a"]
    assert changed and spark.conf not in changed
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
