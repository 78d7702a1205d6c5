"""From raw documents to token ids: a cleaning pipeline in stages.

Each stage takes the documents that its predecessor kept and is written as a table before the next one
starts, so a run that loses executors repeats one stage at most.

    documents -> toxicity -> exact duplicates -> near duplicates -> benchmark passages -> token ids
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import byte_bpe, decontamination, exact_duplicates, near_duplicates, toxicity
from logloom.session import materialize
from logloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7, by a judge trained on all labels of these documents."""
    judge = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    score = "toxicity_score"
    while score in docs.columns:
        score += "_"
    return toxicity.with_toxicity(docs, judge, score=score).where(F.col(score) < 0.7).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, ignoring the case of A-Z."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by sharing 80% of all five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies inside passages of benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): ids as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), byte_bpe.multilingual_ranks())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; every stage's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
