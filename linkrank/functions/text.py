"""Normalization of titles, search terms and anchor text. Whitespace always means ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)


def is_blank(text_col: str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~col(text_col).rlike(r"\S")


def words(text_col: str) -> Column:
    """Extract the distinct alphanumeric tokens from the text, in lowercase."""
    tokens = regexp_extract_all(text_col, lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(tokens, lambda token: lower(token)))


def normalize_anchor(text_col: str) -> Column:
    """Lowercase anchor text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text_col), r"\s+", " "))
