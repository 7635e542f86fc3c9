"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Stages read only the ``documents`` columns, and all but the last return them.
Null and empty texts pass through every stage and produce no tokens, long texts are not truncated, nulls in other
columns are preserved, and empty input produces empty output. Duplicate rows are removed by the second stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from linkrank.cli import UsageErrorParser
from linkrank.llm.bpe import encode, load_vocabulary
from linkrank.llm.chunk_dedup import remove_repeated_chunks
from linkrank.llm.decontamination import to_question_answer_pairs, find_leaks
from linkrank.llm.near_dedup import drop_near_duplicates
from linkrank.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, training_labels
from linkrank.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from linkrank.session import build_session
from linkrank.sources.sinks import new_output_paths, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled examples."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "toxic"),
    )
    return (
        score_toxicity(docs, model, DOCUMENT_COLUMNS)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 80%), keeping the lowest id per cluster."""
    return drop_near_duplicates(
        docs, shingle_words=5, threshold=0.8, carry=DOCUMENT_COLUMNS
    ).select(*DOCUMENT_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence of each.

    Recomputes ``n_chars`` for modified documents and drops those whose entire text was removed.
    """
    is_modified = col("n_removed") > 0
    return (
        remove_repeated_chunks(docs, carry=DOCUMENT_COLUMNS)
        .filter(~is_modified | (col("n_removed") < col("n_bytes")))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    qa_pairs = to_question_answer_pairs(read_corpus_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(docs, qa_pairs, carry=DOCUMENT_COLUMNS)
        .filter(size("leaks") == 0)
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and whether decoding reproduces its text."""
    round_trip_matches = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encode(
        docs, load_vocabulary(), round_trip=True, carry=DOCUMENT_COLUMNS
    ).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        round_trip_matches.alias("decodes_back"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table named after it, which the next stage reads.

    Tables are written to ``output_dir`` or a new directory under ``spark.checkpoint.dir``, and must not already exist.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    paths = new_output_paths(spark, output_dir, *(name for name, _ in STAGES))
    for (_, stage), path in zip(STAGES, paths, strict=True):
        docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = UsageErrorParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="folder that gets one table per stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
