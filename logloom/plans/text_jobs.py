"""Word jobs over the ``corpus_lines`` table (``value``: one line of free text).

:func:`word_count_files` is the same count over a folder of text files, written to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import words
from logloom.session import run_dir
from logloom.sinks import text as text_sink
from logloom.sources.tables import read_table
from logloom.sources.text import read_text_lines


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_count_files(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Count the words of every line of the text files under ``text_path`` and write
    ``word, count`` to ``out_path`` (parquet); returns the counts read back."""
    counts = words.word_counts(read_text_lines(spark, text_path))
    counts.write.parquet(out_path)
    return spark.read.parquet(out_path)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count`` of every distinct word, written to a folder and read back."""
    out = run_dir(spark, "word-count")
    words.word_counts(corpus(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``word`` per token occurrence."""
    return words.word_tokens(corpus(spark, tables_dir))


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, value`` = (word, 1) per token occurrence."""
    return words.word_pairs(corpus(spark, tables_dir))


def word_count_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent words."""
    return words.top_words(corpus(spark, tables_dir), k)


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``<word>次数<count>`` lines as UTF-8 text files; return them read back."""
    out = run_dir(spark, "word-count-report")
    lines = words.count_report_lines(words.word_counts(corpus(spark, tables_dir)))
    text_sink.write_lines(lines, out)
    return text_sink.read_lines(spark, out)


def word_count_top_approx(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``word, approx_count`` of the ``k`` most frequent words."""
    return words.approx_top_words(corpus(spark, tables_dir), k)


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``approx_words``: estimated number of distinct words."""
    return words.approx_distinct_words(corpus(spark, tables_dir))
