"""Schemas, readers and label helpers for corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of ``doc_id`` values held out for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (read from ``label_column``), excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` ids, sampled by hash.

    Ignores labels other than 0 and 1, and documents with conflicting labels or a null id.
    """
    valid = labels.select("doc_id", col("label").try_cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent = (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample = (
        consistent.orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        .withColumn("label", col("label").cast("int"))
    )
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
