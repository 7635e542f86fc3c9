"""Ranking and row numbering over whole tables or arbitrarily large groups, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from linkrank.plans.lineage import checkpoint_reliably


def take_top_rows(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task keeps its local top ``k``, avoiding a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return (
        rows.orderBy(*order).limit(k).select(row_number.alias("place"), *rows.columns)
    )


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def sum_preceding(column: str, group: Sequence[str], order: Sequence[str]) -> Column:
    """Sum ``column`` over the preceding rows of the group. Use only for groups of bounded size."""
    preceding_rows = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
    size_column: str | None = None,
) -> DataFrame:
    """Add ``output_column``, a 1-based row number in ``order`` that restarts for each ``within`` group.

    The rows are range-partitioned and sorted. A row's number is its position in its partition plus the sizes of
    the preceding partitions, so windows run only over per-partition summaries. If ``size_column`` is given, it
    holds the group's row count. Group columns must not be null.
    """
    sorted_df = _range_partition(rows, [*within, *order])
    range_stats = sorted_df.groupBy("_range", *within).agg(
        count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offsets = range_stats.withColumns(
        {
            "_shift": sum_preceding("_rows", within, ["_range"]) - col("_first") + 1,
            "_size": F.sum("_rows").over(Window.partitionBy(*within)),
        }
    )
    # Without groups there is only one offset per partition, so broadcasting is safe at any row count.
    joined_df = sorted_df.join(
        offsets if within else broadcast(offsets), ["_range", *within]
    )
    group_size = [col("_size").alias(size_column)] if size_column else []
    return joined_df.select(
        *rows.columns,
        (col("_position") + col("_shift")).alias(output_column),
        *group_size
    )


def forward_fill(
    rows: DataFrame,
    order: Sequence[Column | str],
    fill_column: str,
    within: Sequence[str],
) -> DataFrame:
    """Fill nulls in ``fill_column`` with the previous non-null value in ``order``, in groups of any size.

    The rows are range-partitioned and sorted. Only the last non-null value before a partition can affect it, so one
    row per partition is carried over, and applies only to its own group. Rows with a null group column are dropped.
    """
    sorted_df = _range_partition(rows.dropna(subset=list(within)), [*within, *order])
    keys = ["_range", *within]
    carry_columns = [*within, fill_column]
    non_null_position = when(col(fill_column).isNotNull(), col("_position"))
    last_values = sorted_df.groupBy("_range").agg(
        *(max_by(column, non_null_position).alias(column) for column in carry_columns)
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = last_values.select(
        "_range",
        *(last(column, True).over(preceding_ranges) for column in carry_columns)
    )
    filled = last(fill_column, True).over(
        Window.partitionBy(*keys).orderBy("_position")
    )
    joined_df = sorted_df.withColumn(fill_column, filled).join(
        broadcast(carryover.toDF(*keys, "_last")), keys, "left"
    )
    return joined_df.withColumn(fill_column, coalesce(fill_column, "_last")).select(
        *rows.columns
    )


def _range_partition(rows: DataFrame, sort_key: Sequence[Column | str]) -> DataFrame:
    return checkpoint_reliably(
        rows.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
