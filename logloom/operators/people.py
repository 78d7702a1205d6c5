"""People records from JSON Lines (``id``, ``name``, ``age``).

A line is an *object line* when it is not blank and holds one JSON object; blank lines (empty
or only white space) are skipped; everything else (truncated objects, arrays, bare values,
other text) is malformed and set aside. Fields are typed strictly: ``id`` and ``age`` are JSON
whole numbers (no fraction, no exponent, not quoted) and ``name`` is a JSON string, each null
otherwise. One ``from_json`` pass reads all three; ``name`` is read as VARIANT so that its JSON
type can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators.ordering import ranked_top

OBJECT, BLANK, MALFORMED = "object", "blank", "malformed"

_PEOPLE_JSON = "id bigint, name variant, age bigint"
_EDGE_SPACE = r"^\s+|\s+\z"


# Spark's JSON reader, held to standard JSON: no single quotes, no NaN or Infinity.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def line_kind(value: Column) -> Column:
    """``object``, ``blank`` or ``malformed`` for one JSON Lines line.

    A line holds an object when, trimmed, it starts with ``{`` and ends with ``}`` and parses:
    as VARIANT, or, for objects that repeat a key (which VARIANT refuses), with Spark's JSON
    reader held to standard JSON. The second parse only runs for lines the first refuses.
    """
    trimmed = F.regexp_replace(value, _EDGE_SPACE, "")
    reader = F.from_json(value, "_probe string, _corrupt_record string", _STRICT_JSON)
    parses = F.try_parse_json(value).isNotNull() | reader["_corrupt_record"].isNull()
    # The readers stop after the first value of a line; these two see whether anything follows it.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))
    alone &= F.coalesce(F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}"))) == F.array(F.lit("v")), F.lit(False))
    is_object = trimmed.startswith("{") & trimmed.endswith("}") & parses & alone
    return F.when(trimmed == "", F.lit(BLANK)).when(is_object, F.lit(OBJECT)).otherwise(F.lit(MALFORMED))


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``kind`` to every line."""
    return lines.withColumn("kind", line_kind(F.col(value)))


def load_people(lines: DataFrame, value: str = "value") -> DataFrame:
    """``id, name, age`` for every object line; repeated lines give repeated rows."""
    return read_objects(classify_lines(lines, value).where(F.col("kind") == OBJECT), value)


def read_objects(objects: DataFrame, value: str = "value") -> DataFrame:
    """``id, name, age`` of lines that are known to be object lines."""
    # Exploding a list of one keeps the parsed record as a column, so it is parsed once for all fields.
    objects = objects.select(F.explode(F.array(F.from_json(F.col(value), _PEOPLE_JSON))).alias("_record"))
    rec = F.col("_record")
    name = rec["name"]
    name_text = F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string"))
    return objects.select(
        rec["id"].alias("id"), name_text.alias("name"), rec["age"].alias("age")
    )


def json_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that are neither blank nor an object line, unchanged."""
    return classify_lines(lines, value).where(F.col("kind") == MALFORMED).select(value)


def infer_object_schema(spark: SparkSession, object_lines_path: str) -> T.StructType:
    """Spark's JSON schema inference over a folder of object lines.

    Whole numbers give bigint, any fraction or exponent double, text string, mixed kinds
    string, only nulls string; arrays and objects recurse, struct fields in name order. Whole
    numbers beyond 64 bits are bigint too, and a key that only holds ``{}`` is an empty struct. Keys
    are case-sensitive (``Name`` and ``name`` are two fields); inference runs in a session of its own for
    that, so no setting of ``spark`` changes.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    found = exact.read.option("samplingRatio", "1.0").option("lineSep", "\n").json(object_lines_path).schema
    lines = spark.read.option("lineSep", "\n").text(object_lines_path)
    keys = {r[0] for r in lines.select(F.explode(F.json_object_keys("value"))).distinct().collect()}  # as many as the schema has
    fields = [T.StructField(f.name, _whole_as_bigint(f.dataType)) for f in found]
    fields += [T.StructField(name, T.StructType()) for name in keys - set(found.names)]
    return T.StructType(sorted(fields, key=lambda f: f.name))


def _whole_as_bigint(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.DecimalType) and kind.scale == 0:
        return T.LongType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_whole_as_bigint(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _whole_as_bigint(f.dataType)) for f in kind])
    return kind


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """``position, field, type``: one row per top-level field, in the schema's order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    # One row per top-level key of the inferred schema: its size is that of the schema.
    return spark.createDataFrame(rows, "position int, field string, type string")


def names(people: DataFrame) -> DataFrame:
    return people.select("name")


def next_ages(people: DataFrame) -> DataFrame:
    return people.select("name", (F.col("age") + 1).alias("next_age"))


def older_than(people: DataFrame, threshold: int = 18) -> DataFrame:
    return people.where(F.col("age") > threshold)


def count_by_age(people: DataFrame) -> DataFrame:
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def first_rows(people: DataFrame, n: int = 20) -> DataFrame:
    """``rank, id, name, age`` of the first ``n`` rows by id, then name and age (nulls last)."""
    order = [F.asc_nulls_last("id"), F.asc_nulls_last("name"), F.asc_nulls_last("age")]
    return ranked_top(people, order, n)
