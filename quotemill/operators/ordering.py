"""Ranks, running totals and exact medians over groups too large for one task.

A window function or `median` shuffles each group to a single task. That is fine for one ticker's
daily rows, but not for groups that grow with the number of tickers, such as a sector or a month.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    lit,
    rint,
    spark_partition_id,
    struct,
)

from quotemill.session import checkpoint

# Histogram bin width is about 1/64 of the value, and constant within `_LINEAR_RANGE` of zero.
_BINS_PER_LOG_UNIT = 64
_LINEAR_RANGE = 0.01


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` in its group, the `group_size`, and running `totals`.

    Rows are range-partitioned evenly regardless of group size. Each partition is summed separately
    and offset by the totals of the preceding partitions. `order_by` must be unique within a group.
    """
    measures = {"position": lit(1), **(totals or {})}
    # Range boundaries are sampled, so checkpoint to fix the partitioning before it is reused.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": struct(*keys), "_slice": spark_partition_id(), **measures}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [
        coalesce(F.sum(n).over(preceding_window), lit(0)).alias(n) for n in measures
    ]
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_group",
            "_slice",
            struct(*offset_cols).alias("_before"),
            F.sum("position").over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(
            {n: F.sum(n).over(running_window) + col(f"_before.{n}") for n in measures}
        )
        .drop("_group", "_slice", "_before")
    )


def _filter_median_bins(counts: DataFrame, order_by: str) -> DataFrame:
    """Add the preceding bins' counts to `_below` and keep the bins that contain a median rank."""
    running_window = Window.partitionBy("_group").orderBy(order_by)
    return counts.withColumn(
        "_below", col("_below") + F.sum("_count").over(running_window) - col("_count")
    ).filter("2 * _below <= _size AND 2 * (_below + _count) >= _size")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` as `output_col` for each group with non-null values.

    The first pass builds a histogram and finds the one or two bins containing the median. The
    second pass counts each distinct value in those bins only. Both passes aggregate before the
    shuffle, and no group is ever fully sorted. For an even count, the two middle values are
    averaged. Null keys also form groups.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        struct(*keys).alias("_group"),
        rint(asinh(col(value_col) / _LINEAR_RANGE) * _BINS_PER_LOG_UNIT).alias("_bin"),
        col(value_col).alias("_value"),
    )
    histogram = (
        values.groupBy("_group", "_bin")
        .agg(count("*").alias("_count"))
        .withColumns(
            {
                "_size": F.sum("_count").over(Window.partitionBy("_group")),
                "_below": lit(0),
            }
        )
    )
    median_bins = _filter_median_bins(histogram, "_bin").drop("_count")
    candidates = (
        values.join(median_bins, ["_group", "_bin"])
        .groupBy("_group", "_size", "_below", "_value")
        .agg(count("*").alias("_count"))
        .withColumn("_below", F.min("_below").over(Window.partitionBy("_group")))
    )
    return (
        _filter_median_bins(candidates, "_value")
        .groupBy("_group")
        .agg(avg("_value").alias(output_col))
        .select("_group.*", output_col)
    )
