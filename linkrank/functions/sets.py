"""Column expressions for sets stored as one row per member."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, col, lit, struct, xxhash64


def jaccard(
    intersection_size_col: str, left_size_col: str, right_size_col: str
) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size divided by union size."""
    return col(intersection_size_col) / (
        col(left_size_col) + col(right_size_col) - col(intersection_size_col)
    )


def fingerprint(member_col: str) -> Column:
    """Aggregate a group of distinct members into an order-independent 128-bit fingerprint."""
    return struct(
        *(
            bit_xor(xxhash64(lit(half), member_col)).alias(half)
            for half in ("high", "low")
        )
    )
