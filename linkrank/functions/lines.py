"""Parsing and formatting for link lines (``source: destination destination ...``) and report lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    regexp_replace,
    split,
    when,
)

from linkrank.functions.text import is_blank

# Spark's casts also skip control characters, so validate the characters separately: only digits, signs and
# ASCII whitespace. They are listed explicitly because Java matches this class several times faster than ranges.
ID_CHARACTERS_PATTERN = r"^[0123456789+\- \t\n\x0B\f\r]*+\z"


def _field(line: Column | str, index: int) -> Column:
    return coalesce(get(split(line, ":", 3), index), lit(""))


def parse_source_id(line: Column | str) -> Column:
    """Parse the id before the first colon, returning null if it is not a signed 64-bit decimal integer."""
    text = _field(line, 0)
    return when(text.rlike(ID_CHARACTERS_PATTERN), text.try_cast("bigint"))


def parse_destination_ids(line: Column | str) -> Column:
    """Parse the ids between the first and second colons, preserving their order.

    An invalid token results in either a null element or a null array.
    """
    text = _field(line, 1)
    tokens = array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")
    return when(text.rlike(ID_CHARACTERS_PATTERN), tokens.try_cast("array<bigint>"))


def malformed_reason(
    line_col: str, src_col: str = "src", dsts_col: str = "dsts"
) -> Column:
    """Return the reason a parsed line is malformed (blank, bad_source or bad_destination), or null if valid."""
    return (
        when(col(line_col).isNull() | is_blank(line_col), "blank")
        .when(col(src_col).isNull(), "bad_source")
        .when(
            col(dsts_col).isNull() | exists(dsts_col, lambda dst: dst.isNull()),
            "bad_destination",
        )
    )


def format_link_line(src_col: str, dsts: Column) -> Column:
    """Format a link line, such as ``1: 2 3``, or ``5:`` if there are no destinations."""
    return concat_ws(
        " ", concat(col(src_col).cast("string"), lit(":")), dsts.cast("array<string>")
    )


def format_preview_line(src_col: str, dsts_col: str) -> Column:
    """Describe a parsed line, such as ``PageID 1 links: [2, 3]``."""
    return concat(
        lit("PageID "),
        col(src_col).cast("string"),
        lit(" links: "),
        col(dsts_col).cast("string"),
    )


def report_line(title_col: str, rank_col: str) -> Column:
    """Format ``(title, rank)`` without quoting or rounding; ranks below 0.001 use scientific notation (``1.0E-4``)."""
    return concat(
        lit("("), col(title_col), lit(", "), col(rank_col).cast("string"), lit(")")
    )
