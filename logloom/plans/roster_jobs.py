"""Roster and score jobs over ``roster_lines`` (``value``: one ``id,name,age`` line) and
``scores`` (``score_id, student_id, class, score, recorded_at``)."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import roster, scores
from logloom.operators.ordering import with_position
from logloom.session import materialize, run_dir
from logloom.sinks import text as text_sink
from logloom.sources.tables import read_table
from logloom.sources.text import read_text_lines

DEFAULT_FIELDS = [("id", "int"), ("name", "string"), ("age", "int")]


def roster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_lines")


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scores")


# --- roster -----------------------------------------------------------------------------


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.load_roster(roster_lines(spark, tables_dir))


def roster_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name, age`` of every roster line that parses; the others are written to a
    quarantine folder."""
    roster_rejects(spark, tables_dir)
    return _loaded(spark, tables_dir)


def roster_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that do not parse, with their reason, from the quarantine folder."""
    return materialize(roster.roster_rejects(roster_lines(spark, tables_dir)), "roster-rejects")


def roster_runtime_schema(
    spark: SparkSession, tables_dir: str, fields: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Every roster line bound to a field list given at run time (default id, name, age)."""
    return roster.bind_runtime_schema(roster_lines(spark, tables_dir), fields or DEFAULT_FIELDS)


def roster_class_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded roster rows with the schema of the record class: columns ``age, id, name``."""
    return roster.apply_record_schema(_loaded(spark, tables_dir), roster.Student)


def students_aged_at_most(records: DataFrame, limit: int = 18) -> DataFrame:
    """Query typed records as a named SQL view: every record with ``age <= limit``."""
    spark = records.sparkSession
    return spark.sql("SELECT * FROM {students} WHERE age <= {limit}", students=records, limit=limit)


def roster_by_age(spark: SparkSession, tables_dir: str, limit: int = 18) -> DataFrame:
    """``id, name, age`` of the roster records aged ``limit`` or under.

    Lines become records with the class-derived schema (the lines that do not parse go to a
    quarantine folder), are queried as a SQL view, and the result rows are
    turned back into records by field name.
    """
    records = roster.apply_record_schema(roster_load(spark, tables_dir), roster.Student)
    young = students_aged_at_most(records, limit)
    return roster.as_records(young).select("student.*")


def roster_by_age_from_files(spark: SparkSession, path: str, limit: int = 18, rejects_path: str | None = None) -> DataFrame:
    """The roster job on text files: read ``id,name,age`` lines under ``path``, set the lines
    that do not parse aside in ``rejects_path`` (if given), and return the records aged
    ``limit`` or under, queried as a SQL view and bound back to records by field name."""
    lines = read_text_lines(spark, path)
    if rejects_path:
        roster.roster_rejects(lines).write.parquet(rejects_path)
    records = roster.apply_record_schema(roster.load_roster(lines), roster.Student)
    return roster.as_records(students_aged_at_most(records, limit)).select("student.*")


def roster_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``student`` struct per roster record aged 18 or under."""
    records = roster_class_schema(spark, tables_dir)
    return roster.as_records(students_aged_at_most(records, 18))


def roster_sorted_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, id, name, age``: all records, oldest first.

    They are written to a folder whose files, in name order, follow that order; positions are added on reading.
    """
    rows = _loaded(spark, tables_dir)
    return with_position(rows, [F.desc("age"), F.asc("id"), F.asc("name")])


def roster_report_lines(spark: SparkSession, tables_dir: str, limit: int = 18) -> DataFrame:
    """Write ``Student [id=.., name=.., age=..]`` lines for records aged ``limit`` or under."""
    folder = run_dir(spark, "roster-report")
    text_sink.write_lines(roster.record_lines(roster_by_age(spark, tables_dir, limit)), folder)
    return text_sink.read_lines(spark, folder)


# --- scores -----------------------------------------------------------------------------


def scores_doubled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.doubled(score_rows(spark, tables_dir))


def scores_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.even_scores(score_rows(spark, tables_dir))


def scores_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.total(score_rows(spark, tables_dir))


def scores_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.scores_by_class(score_rows(spark, tables_dir))


def scores_sum_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.sum_by_class(score_rows(spark, tables_dir))


def scores_sorted_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, score_id, score`` of all score rows, highest score first, nulls last."""
    rows = score_rows(spark, tables_dir).select("score_id", "score")
    return with_position(rows, [F.desc_nulls_last("score"), F.asc("score_id")])


def roster_join_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.join_roster(_loaded(spark, tables_dir), score_rows(spark, tables_dir))


def class_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.label_classes(score_rows(spark, tables_dir))


def student_score_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.student_totals(_loaded(spark, tables_dir), score_rows(spark, tables_dir))


def top_classes_by_total(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return scores.top_classes(score_rows(spark, tables_dir), k)


def class_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``class, student_id, scored, average, rank``: each class's students by their average score."""
    return scores.class_rankings(score_rows(spark, tables_dir))


def class_score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.class_quantiles(score_rows(spark, tables_dir))


def score_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, value``: ``score: name`` lines, highest score first, written in that order."""
    # A join may order its rows anew when a task is repeated; stored rows keep their places, so ties do too.
    lines = materialize(scores.score_lines(roster_join_scores(spark, tables_dir)), "score-lines")
    ordered = with_position(lines, [F.desc("score"), F.asc("name"), F.asc("id")])
    folder = run_dir(spark, "score-report")
    # A range-partitioned sort on the position: part files, taken in name order, follow it.
    text_sink.write_lines(ordered.orderBy("position").select("value"), folder)
    return ordered.select("position", "value")
