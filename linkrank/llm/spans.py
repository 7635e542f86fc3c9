"""Helpers for joining byte ranges back to their documents and removing spans from text.

The substring operators identify the *unique* ranges of a document and remove the rest. This avoids joining back
to every occurrence of a heavily duplicated string: its occurrences are aggregated into a single row instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
)

# Composite join key that identifies a text even when ids are null or duplicated.
TEXT_KEY = ("doc_id", "text_hash")

RESULT_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")


def add_text_key(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select :data:`TEXT_KEY` and ``text``, packing any other ``carry`` columns into a ``carried`` struct."""
    text = col("text").cast("string")
    extra_columns = [
        name
        for name in carry
        if name.lower() not in ("doc_id", "text", *RESULT_COLUMNS)
    ]
    carried = [struct(*extra_columns).alias("carried")] if extra_columns else []
    return docs.select(
        "doc_id", F.hash(text).alias("text_hash"), text.alias("text"), *carried
    )


def aggregate_by_text(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by :data:`TEXT_KEY`. Rows arrive in hash order, so map-side aggregation would not help."""
    return df.repartition(*TEXT_KEY).groupBy(*TEXT_KEY).agg(*aggregates)


def attach(texts: DataFrame, annotations: DataFrame, how: str = "left") -> DataFrame:
    """Null-safe join ``texts`` on :data:`TEXT_KEY` to ``annotations``, which must have at most one row per key."""
    key_aliases = {name: f"noted_{name}" for name in TEXT_KEY}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return texts.join(
        annotations.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def concat_arrays(*names: str) -> Column:
    """Concatenate integer array columns, treating null arrays as empty."""
    return concat(*(coalesce(name, array().cast("array<int>")) for name in names))


def gaps(starts: Column, ends: Column, size: Column, min_length: int = 1) -> Column:
    """Return the ranges of at least ``min_length`` in ``[0, size)`` not covered by the given disjoint ranges."""
    candidate_gaps = arrays_zip(
        sort_array(array_append(ends, lit(0))).alias("start"),
        array_append(sort_array(starts), size).alias("end"),
    )
    return F.filter(candidate_gaps, lambda gap: gap["end"] - gap["start"] >= min_length)


def merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i - 1)["end"] < span["start"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return arrays_zip(
        first_spans["start"].alias("start"), last_spans["end"].alias("end")
    )


def byte_count() -> Column:
    return coalesce(octet_length("text"), lit(0))


def remove_spans(texts: DataFrame, spans: Column) -> DataFrame:
    """Remove the sorted ``spans`` and return ``doc_id``, ``text``, the carried columns and :data:`RESULT_COLUMNS`."""
    df = texts.withColumns(
        {"removed_spans": spans, "bytes": coalesce("text", lit("")).cast("binary")}
    )
    removed = col("removed_spans")
    size = octet_length("bytes")
    retained_segments = transform(
        gaps(removed["start"], removed["end"], size),
        lambda gap: substring(
            "bytes", gap["start"] + 1, gap["end"] - gap["start"]
        ).cast("string"),
    )
    n_removed = aggregate(
        removed,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return df.select(
        "doc_id",
        "text",
        *(["carried.*"] if "carried" in texts.columns else []),
        size.cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        "removed_spans",
        array_join(retained_segments, "").cast("binary").alias("kept_bytes"),
    )
