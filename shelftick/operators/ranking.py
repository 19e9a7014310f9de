"""Top-N and deduplication operators.

Spark plans a rank filter with a literal limit as a partial limit before the shuffle. Each input
task emits at most that many rows per group, so a skewed group is never sent to one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[str | Column]


def top_per_group(
    df: DataFrame,
    group_by: SortOrder,
    order_by: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows per group by `order_by`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on `key`, keeping the first row when sorted by `order_by`."""
    return top_per_group(df, key, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the highest `order_by` values (nulls last)."""
    return first_per_key(df, key, [F.desc(name) for name in order_by])


def latest_struct(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return a struct aggregate equivalent to `latest_per_key`, for use with other aggregates."""
    return F.max_by(F.struct(*columns), F.struct(*order_by))
