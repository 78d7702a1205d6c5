"""Corpus jobs ``(spark, tables_dir) -> DataFrame`` over the tables documents, benchmark, labels and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import byte_bpe, decontamination, exact_duplicates, language_model, near_duplicates, personal_data, source_mixing, token_files, toxicity, warc
from logloom.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies inside passages of benchmark items, and which items they are."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays for its text and how many share that text."""
    groups = exact_duplicates.duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = byte_bpe.multilingual_ranks(tokenizers)
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_ids(encoded.select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as binary token files, then report each document as the files hold it."""
    documents, tokenizer = read_table(spark, tables_dir, "documents"), token_files.library_tokenizer(tokenizers)
    files = token_files.write_token_files(documents, tokenizer, end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages as web archives, give every record its own gzip member, and list the records read back."""
    pages = read_table(spark, tables_dir, "pages")
    records = warc.read_archives(warc.normalise_archives(warc.write_archives(pages), own=True))
    page = lambda name: F.col(name).cast(pages.schema["page_id"].dataType).alias(name)
    return records.select(page("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to (85% of all three-word shingles shared)."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=3, percent=85)
    return groups.drop("print")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, and of the words that would reveal it."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ","
    )
    values = F.filter("spans", lambda s: s["kind"] < 4)
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(values), 256).alias("base_sha256"), listed("spans").alias("spans"))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for documents whose id, as text, has the CRC-32 remainder ``fold``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is never learned from."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    judge = toxicity.train(documents, labels.where(~in_fold("doc_id", 3, 1)))
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), judge)
    held_out, predicted = in_fold("doc_id", 3, 1), (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model that never sees a seventh of them."""
    documents = read_table(spark, tables_dir, "documents")
    model, counts = language_model.learn(documents.where(~in_fold("doc_id", 7, 2)))
    scores = language_model.score(documents, model, counts)
    return scores.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, sources weighing 5, 2 and 1 in turn."""
    plan = source_mixing.planned_copies(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
