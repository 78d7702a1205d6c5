"""Score rows (``score_id, student_id, class, score, recorded_at``) and their summaries.

Classes compare as exact text. Sums are 64-bit and null when a group has no non-null score.
Gathering a class's scores into one list first counts each distinct (class, score) pair in
every task, so the shuffle carries at most one row per score value per class per task, and
the list is expanded from those counts.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.ordering import ranked_top


def doubled(scores: DataFrame) -> DataFrame:
    return scores.select("score_id", (F.col("score").cast("bigint") * 2).alias("doubled"))


def even_scores(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("score") % 2 == 0)


def total(scores: DataFrame) -> DataFrame:
    return scores.agg(F.sum("score").cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows"))


def sum_by_class(scores: DataFrame) -> DataFrame:
    return scores.groupBy("class").agg(
        F.sum("score").cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows")
    )


def scores_by_class(scores: DataFrame) -> DataFrame:
    """``class, scores``: every score of the class, repeats and nulls kept, ascending, nulls first."""
    counted = scores.groupBy("class", "score").agg(F.count(F.lit(1)).alias("n"))
    runs = F.sort_array(F.collect_list(F.struct("score", "n")))
    expanded = F.flatten(F.transform(runs, lambda r: F.array_repeat(r["score"], r["n"].cast("int"))))
    return counted.groupBy("class").agg(expanded.alias("scores"))


def top_classes(scores: DataFrame, k: int = 10) -> DataFrame:
    """``rank, class, total`` of the ``k`` classes with the largest non-null totals."""
    totals = sum_by_class(scores).where(F.col("total").isNotNull()).select("class", "total")
    return ranked_top(totals, [F.desc("total"), F.asc("class")], k)


def class_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``class, p50, p90`` of the non-null scores per class, from mergeable quantile sketches."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        scores.where(F.col("score").isNotNull())
        .groupBy("class")
        .agg(q.alias("_q"))
        .select("class", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# The rooms of three classes, as given with the job.
CLASS_ROOMS = [("class1", "Room A"), ("class2", "Room B"), ("class3", "Room C")]


def label_classes(scores: DataFrame, rooms: list[tuple[str, str]] | None = None) -> DataFrame:
    """``score_id, class, room`` for the score rows of the listed classes."""
    spark: SparkSession = scores.sparkSession
    lookup = spark.createDataFrame(rooms or CLASS_ROOMS, "class string, room string")
    # The lookup list is given in the job, so its size is known when the plan is built.
    return scores.join(F.broadcast(lookup), "class").select("score_id", "class", "room")


def join_roster(roster: DataFrame, scores: DataFrame, null_safe: bool = False) -> DataFrame:
    """``id, name, score_id, score`` for every roster row and score row with id = student_id.

    Repeated ids on either side multiply. Null ids match nothing, unless ``null_safe`` is set,
    in which case a null id matches a null student id.
    """
    left = roster.select(F.col("id").cast("bigint").alias("_rid"), "id", "name")
    right = scores.select(F.col("student_id").alias("_sid"), "score_id", "score")
    cond = left["_rid"].eqNullSafe(right["_sid"]) if null_safe else left["_rid"] == right["_sid"]
    return left.join(right, cond, "inner").select("id", "name", "score_id", "score")


def student_totals(roster: DataFrame, scores: DataFrame) -> DataFrame:
    """``student_id, total, scored`` for roster ids with scores; each score row counts once."""
    per_student = scores.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.sum("score").cast("bigint").alias("total"), F.count(F.lit(1)).alias("scored")
    )
    ids = roster.select(F.col("id").cast("bigint").alias("student_id"))
    return per_student.join(ids, "student_id", "left_semi")


def score_lines(joined: DataFrame) -> DataFrame:
    """``value`` = score, ``: ``, name for joined rows with a score; keeps score, name, id."""
    return joined.where(F.col("score").isNotNull()).select(
        "score",
        "name",
        "id",
        F.concat(F.col("score").cast("string"), F.lit(": "), F.coalesce(F.col("name"), F.lit("null"))).alias("value"),
    )


def class_rankings(scores: DataFrame, lowest: int = 0, highest: int = 100) -> DataFrame:
    """``class, student_id, scored, average, rank``: the students of each class by their average score.

    A score sent twice (same ``score_id``) counts once; scores outside ``lowest`` to ``highest`` and rows without
    student or score don't count. Class names are compared without outer spaces and the case of A-Z. Equal averages share
    a rank and the next ranks are skipped.

    Ranks are counted over the different averages of a class, each with its number of students, so no task
    sorts the students of a large class.
    """
    name = F.translate(F.trim("class"), string.ascii_uppercase, string.ascii_lowercase)
    valid = scores.dropDuplicates(["score_id"]).where(F.col("student_id").isNotNull() & F.col("score").between(lowest, highest))
    students = valid.groupBy(name.alias("class"), "student_id").agg(F.count("score").alias("scored"), F.avg("score").alias("average"))
    better = Window.partitionBy("class").orderBy(F.desc("average")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = students.groupBy("class", "average").agg(F.count(F.lit(1)).alias("_n"))
    ranks = ranks.select("class", "average", (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias("rank"))
    return students.join(ranks, ["class", "average"]).select("class", "student_id", "scored", "average", "rank")
