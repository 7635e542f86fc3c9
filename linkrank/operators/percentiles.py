"""Convert ranks to percentile scores, using approximate quantiles instead of a global sort."""

from bisect import bisect_left

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from linkrank.functions.ordering import rounded_sort_key


def with_rank_percentiles(ranks: DataFrame, num_quantiles: int = 1_000) -> DataFrame:
    """Add ``rank_percentile``: the percentage of pages with a lower rank, to within ``200 / num_quantiles`` points.

    It depends on the rounded rank alone, so equal ranks score the same and a higher one never scores less.
    """
    keyed = ranks.withColumn("_key", rounded_sort_key("page_rank").cast("double"))
    quantiles = keyed.approxQuantile(
        "_key",
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)],
        1 / num_quantiles,
    ) or [0.0]
    # Keys are integers, so a bucket that starts at quantile + 0.5 holds only keys above that quantile.
    splits = [float("-inf"), *sorted({quantile + 0.5 for quantile in quantiles})]
    percentiles = lit(
        [100 * bisect_left(quantiles, split) / num_quantiles for split in splits]
    )
    bucketed = Bucketizer(
        splits=[*splits, float("inf")], inputCol="_key", outputCol="_bucket"
    ).transform(keyed)
    return bucketed.select(
        *ranks.columns,
        get(percentiles, col("_bucket").cast("int")).alias("rank_percentile"),
    )
