"""People jobs over the ``people_json`` table (``value``: one line of a JSON Lines file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators import people
from logloom.session import materialize, run_dir
from logloom.sinks import text as text_sink
from logloom.sources.tables import read_table
from logloom.sources.text import read_text_lines


def json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people_json")


def people_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, name, age`` of every object line of the JSON Lines files under ``path``."""
    return people.load_people(read_text_lines(spark, path))


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.load_people(json_lines(spark, tables_dir))


def people_json_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name, age`` of every object line; malformed lines are written to a
    quarantine folder."""
    people_json_rejects(spark, tables_dir)
    return _loaded(spark, tables_dir)


def people_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, field, type`` of the schema inferred from the object lines."""
    lines = people.classify_lines(json_lines(spark, tables_dir))
    folder = run_dir(spark, "people-objects")
    text_sink.write_lines(lines.where(F.col("kind") == people.OBJECT).select("value"), folder)
    return people.schema_rows(spark, people.infer_object_schema(spark, folder))


def people_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.names(_loaded(spark, tables_dir))


def people_next_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.next_ages(_loaded(spark, tables_dir))


def people_over_18(spark: SparkSession, tables_dir: str, threshold: int = 18) -> DataFrame:
    return people.older_than(_loaded(spark, tables_dir), threshold)


def people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.count_by_age(_loaded(spark, tables_dir))


def people_json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed lines, from the quarantine folder."""
    return materialize(people.json_rejects(json_lines(spark, tables_dir)), "people-rejects")


def people_first_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return people.first_rows(_loaded(spark, tables_dir), n)


def people_to_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``id,age,name`` lines (nulls empty, nothing quoted); return them read back."""
    folder = run_dir(spark, "people-delimited")
    rows = _loaded(spark, tables_dir).select(text_sink.delimited_line("id", "age", "name"))
    text_sink.write_lines(rows, folder)
    return text_sink.read_lines(spark, folder)


def people_report(lines: DataFrame, out: str) -> DataFrame:
    """The JSON report over a DataFrame of JSON Lines lines (``value``): writes the lines by kind, the
    malformed lines, the inferred schema, all names, names with age plus one, people older than 18
    and the count per age to folders under ``out``; returns the count per age read back.

    Each line is classified once, when it is filed under ``lines/kind=<kind>``; everything else reads
    the lines of its kind from there.
    """
    spark = lines.sparkSession
    people.classify_lines(lines).select("value", "kind").write.partitionBy("kind").text(f"{out}/lines")
    filed = spark.read.schema("value string, kind string").option("lineSep", "\n").text(f"{out}/lines")
    filed.where(F.col("kind") == people.MALFORMED).select("value").write.parquet(f"{out}/malformed")
    objects = filed.where(F.col("kind") == people.OBJECT).select("value")
    schema = T.StructType() if objects.isEmpty() else people.infer_object_schema(spark, f"{out}/lines/kind={people.OBJECT}")
    people.schema_rows(spark, schema).write.parquet(f"{out}/schema")
    # The four answers share the parsed records; they stay cached only while they are written.
    loaded = people.read_objects(objects).cache()
    try:
        people.names(loaded).write.parquet(f"{out}/names")
        people.next_ages(loaded).write.parquet(f"{out}/next_age")
        people.older_than(loaded, 18).write.parquet(f"{out}/over_18")
        people.count_by_age(loaded).write.parquet(f"{out}/count_by_age")
    finally:
        loaded.unpersist()
    return spark.read.parquet(f"{out}/count_by_age")


def people_json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON report over the ``people_json`` table, written under a new run folder."""
    return people_report(json_lines(spark, tables_dir), run_dir(spark, "people-report"))
