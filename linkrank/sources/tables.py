"""Schemas and readers for the input tables, each stored as ``<data_dir>/<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The latest dump, one row per line of its text files.
    "link_lines": "file_name string, byte_offset bigint, line_text string",
    "title_lines": "file_name string, byte_offset bigint, title string",
    # The stored graph and its page metadata.
    "page_links": "src bigint, dst bigint, anchor_text string",
    "page_titles": "page_id bigint, title string, redirect_to bigint",
    "page_topics": "page_id bigint, topic string",
    "page_reviews": "review_id bigint, page_id bigint, verdict string, reviewed_at timestamp",
    "watched_pages": "page_id bigint, remark string",
    "search_terms": "term_id bigint, term_text string",
    # Event feeds, which may contain late or duplicate rows.
    "recrawl_lines": (
        "fetch_id bigint, outcome string, line_text string, fetched_at timestamp, received_at timestamp"
    ),
    "link_edits": (
        "edit_id bigint, src bigint, dst bigint, edit_kind string, edited_at timestamp, received_at timestamp"
    ),
    "page_visits": (
        "visit_id bigint, reader_id bigint, page_id bigint, from_page_id bigint, "
        "visited_at timestamp, received_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_feed(
    spark: SparkSession, path: str, feed_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with the schema declared for ``feed_name``."""
    reader = spark.readStream.schema(SCHEMAS[feed_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``src`` and ``dst`` for every resolved link in ``page_links``, including duplicates and self-links."""
    return (
        read_table(spark, data_dir, "page_links")
        .filter("dst IS NOT NULL")
        .select("src", "dst")
    )
