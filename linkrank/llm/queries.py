"""Queries that run each operator on a full table in a corpus directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    sha2,
    size,
    to_json,
)

from linkrank.llm.bpe import encode, load_vocabulary
from linkrank.llm.chunk_dedup import remove_repeated_chunks
from linkrank.llm.decontamination import to_question_answer_pairs, find_leaks
from linkrank.llm.near_dedup import near_duplicate_groups
from linkrank.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from linkrank.llm.suffix_dedup import remove_repeated_strings
from linkrank.llm.tables import is_held_out, read_corpus_table, training_labels
from linkrank.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from linkrank.llm.url_filter import Rule, fit_url_model, classify_urls, label_by_rules

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a model trained on a rule-labelled sample."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(label_by_rules(pages, URL_RULES))
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 200-byte substrings and return per-document counts and an output digest."""
    deduplicated = remove_repeated_strings(
        read_corpus_table(spark, data_dir, "documents"), min_length=200
    )
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", _span_count(), digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say for every document whether it holds benchmark items, and which."""
    items = to_question_answer_pairs(read_corpus_table(spark, data_dir, "benchmark"))
    doc_leaks = find_leaks(read_corpus_table(spark, data_dir, "documents"), items)
    n_leaks = size("leaks").cast("bigint")
    leaks_json = to_json("leaks").alias("leaks")
    return doc_leaks.select(
        "doc_id",
        (n_leaks > 0).alias("contaminated"),
        n_leaks.alias("n_leaks"),
        leaks_json,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests to verify both the token ids and the decoded text."""
    return encode(
        read_corpus_table(spark, data_dir, "documents"),
        load_vocabulary(),
        round_trip=True,
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and include its nearest labelled examples as evidence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD), to_json("evidence").alias("evidence")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", _span_count(), "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and report the 1-based index of its highest-attention passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, training_labels(spark, data_dir, "quality"))
    )
    key_passage = array_position("attention", array_max("attention")).alias(
        "key_passage"
    )
    return scored.select(
        *_prediction_columns(QUALITY_THRESHOLD),
        size("attention").alias("n_passages"),
        key_passage
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 over three-word shingles, keeping the first of each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def _span_count() -> Column:
    return size("removed_spans").cast("bigint").alias("n_spans")


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
