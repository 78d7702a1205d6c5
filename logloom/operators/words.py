"""Words of free text: tokens, (word, 1) pairs, counts, rankings and sketches.

Words are the tokens of :func:`logloom.functions.tokens.space_tokens` (split on U+0020 only),
compared by exact code points: case, punctuation and accents matter, precomposed and combining
forms differ, and the empty word is a word. Counting is a grouped aggregation with a map-side
partial step, so a handful of very frequent words reach the shuffle as one partial count per
task each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.tokens import space_tokens
from logloom.operators.ordering import ranked_top

REPORT_SEPARATOR = "次数"  # the label printed between a word and its count: "times" in Chinese


def word_tokens(lines: DataFrame, text: str = "value") -> DataFrame:
    """One ``word`` row per token occurrence of every line."""
    return lines.select(F.explode(space_tokens(F.col(text))).alias("word"))


def word_pairs(lines: DataFrame, text: str = "value") -> DataFrame:
    """``key, value``: one (word, 1) pair per token occurrence."""
    return word_tokens(lines, text).select(F.col("word").alias("key"), F.lit(1).cast("bigint").alias("value"))


def add_by_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Sum ``value`` per ``key``: partial sums in each task, then one shuffle on the key."""
    return pairs.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, count``: occurrences of every distinct word."""
    return word_tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 20, text: str = "value") -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent words, ties broken by word."""
    return ranked_top(word_counts(lines, text), [F.desc("count"), F.asc("word")], k)


def approx_top_words(lines: DataFrame, k: int = 20, text: str = "value") -> DataFrame:
    """``word, approx_count`` for the ``k`` most frequent words.

    The counts come from the same partial-then-final aggregation as :func:`word_counts`, so
    they carry no error; only the ``k`` winners leave the executors.
    """
    top = top_words(lines, k, text)
    return top.select("word", F.col("count").alias("approx_count"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, text: str = "value") -> DataFrame:
    """``approx_words``: HyperLogLog++ estimate of the number of distinct words."""
    return word_tokens(lines, text).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_words"))


def count_report_lines(counts: DataFrame) -> DataFrame:
    """``value`` = word, then the count label, then the count: ``the次数7``."""
    return counts.select(F.concat(F.col("word"), F.lit(REPORT_SEPARATOR), F.col("count").cast("string")).alias("value"))
