"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    bucket_width: int,
) -> DataFrame:
    """Compute each group's exact `median` from its distinct values and their counts.

    Spark's built-in median holds all of a group's values in one task's memory. This instead splits
    them into buckets of `bucket_width`, uses cumulative counts to find the buckets containing the
    two middle ranks, and sorts only those. Each window partition is limited to one group's bucket
    totals or one bucket's distinct values.
    """
    bucketed_df = value_counts.withColumn(
        "_band", F.floor(F.col(value_col) / bucket_width)
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_counts = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(F.sum(count_col).alias("_size"))
        .withColumns(
            {
                "_total": F.sum("_size").over(group_window),
                "_before": F.sum("_size").over(group_window.orderBy("_band"))
                - F.col("_size"),
            }
        )
    )
    # True if a run of `_size` values contains either of the group's two middle ranks.
    contains_middle_rank = "2 * _before <= _total AND _total <= 2 * (_before + _size)"
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    return (
        bucketed_df.join(
            bucket_counts.where(contains_middle_rank).drop("_size"),
            [*group_cols, "_band"],
        )
        .withColumnRenamed(count_col, "_size")
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_size").over(bucket_window) - F.col("_size"),
        )
        .where(contains_middle_rank)
        .groupBy(*group_cols)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).cast("double").alias("median"))
    )
