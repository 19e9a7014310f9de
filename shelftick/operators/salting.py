"""Salted many-to-one joins that spread skewed keys across tasks.

Each row on the many side is assigned a salt, and the matching row on the other side is replicated
only for the salts its key uses. Rare keys add little overhead, so there is no need to count rows
to detect hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def salt_column(*columns: str) -> Column:
    """Return a `_salt` column computed by hashing `columns`."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALT_BUCKETS)).alias("_salt")


def explode_salts() -> Column:
    """Return an aggregate that emits one row per distinct `_salt` in the group."""
    return F.explode(F.collect_set("_salt")).alias("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Perform `df.join(lookup_df, key, how)`, salting the join key with a hash of column `by`."""
    salted_df = df.select("*", salt_column(by))
    replicated_df = salted_df.groupBy(key).agg(explode_salts()).join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, key: str, by: str, *aggregates: Column, having: Column | bool = True
) -> DataFrame:
    """Add per-key `aggregates` to each row, dropping null keys and groups that fail `having`."""
    salted_df = df.select("*", salt_column(by))
    agg_df = salted_df.groupBy(key).agg(
        *aggregates, F.lit(having).alias("_wanted"), explode_salts()
    )
    return salted_df.join(agg_df.where("_wanted"), [key, "_salt"]).drop(
        "_salt", "_wanted"
    )
