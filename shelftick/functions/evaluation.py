"""Helpers that control how often Spark evaluates an expensive expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Predicate pushdown inlines a projected expression into each filter, but not generator output.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def lookup_array_per_task(lookup_df: DataFrame) -> Column:
    """Return a small lookup table as an array on each task's first row, and null on other rows."""
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    return F.when(
        is_first_row,
        lookup_df.agg(F.collect_list(F.struct(*lookup_df.columns))).scalar(),
    )
