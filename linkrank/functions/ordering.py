"""Sort expressions for floating-point scores whose least significant bits depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log10, signum, try_divide, when

SIGNIFICANT_DIGITS = 9

# Added to the decimal exponent so that it is positive for every positive double.
EXPONENT_OFFSET = 400


def rounded_sort_key(score: Column | str) -> Column:
    """Return an integer key with the same ordering and ties as ``score`` rounded to nine significant digits.

    Keys are contiguous across exponent boundaries, so 9.999999999 and 10.0 get the same key.
    """
    magnitude = F.abs(score)
    exponent = floor(log10(magnitude))
    scale = 10 ** (SIGNIFICANT_DIGITS - 1)
    mantissa = floor(try_divide(magnitude, F.pow(lit(10.0), exponent)) * scale + 0.5)
    key = signum(score).cast("bigint") * (
        (exponent + EXPONENT_OFFSET) * 9 * scale + mantissa
    )
    return when(magnitude == 0, 0).otherwise(key)


def score_desc_order(
    score_col: str = "page_rank", tie_break_col: str = "page_id"
) -> list[Column]:
    """Return sort expressions for rounded score descending, then ``tie_break_col`` ascending."""
    return [rounded_sort_key(score_col).desc(), col(tie_break_col).asc()]
