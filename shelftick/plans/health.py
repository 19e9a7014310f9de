"""Table health checks: size, freshness and constraint violations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.functions.text import sql_text
from shelftick.functions.times import (
    EPOCH,
    micros_since,
    timestamp_literal,
    parse_iso_time,
)
from shelftick.operators.frames import create_report_df, union_all
from shelftick.plans.datasets import Dataset
from shelftick.session import SPARK_EXCEPTIONS, describe_failure, run_concurrently
from shelftick.storage.tables import Table

logger = logging.getLogger(__name__)

FRESHNESS_THRESHOLD = timedelta(hours=24)
MICROS_PER_HOUR = 3_600_000_000

TABLE_STATS_SCHEMA = """
    table_name string, row_count bigint, column_names array<string>, column_types array<string>,
    latest_update timestamp_ntz, failed boolean, error string
"""


def compute_table_stats(
    spark: SparkSession,
    table_names: Iterable[str],
    open_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Return each table's schema, row count and last load time, or an `error` if the read fails."""
    stats = run_concurrently(
        spark, *(partial(_describe_table, name, open_table) for name in table_names)
    )
    return create_report_df(spark, stats, TABLE_STATS_SCHEMA)


def get_warehouse_status(existing_tables: Collection[str]) -> str:
    """Return `healthy` if any table exists, regardless of freshness, otherwise `initializing`."""
    return "healthy" if existing_tables else "initializing"


def check_freshness(
    spark: SparkSession, existing_tables: Mapping[str, DataFrame], now: datetime
) -> DataFrame:
    """Report the hours since the last load and the freshness of each non-empty table as of `now`."""
    empty_df = create_report_df(
        spark, [], "table_name string, last_update timestamp_ntz"
    )
    last_load_dfs = [
        df.agg(
            F.lit(name).alias("table_name"), F.max("created_at").alias("last_update")
        )
        for name, df in existing_tables.items()
        if "created_at" in df.columns
    ]
    loaded_df = union_all([empty_df, *last_load_dfs]).where("last_update IS NOT NULL")
    return loaded_df.select(
        "*",
        *freshness_columns(now),
        F.lit(get_warehouse_status(existing_tables)).alias("status"),
    )


def freshness_columns(now: datetime) -> list[Column]:
    """Derive `hours_ago` and `is_fresh` from `last_update`. Both are null when it is null."""
    hours_ago = (
        -micros_since(now, "last_update").cast("decimal(19,0)") / MICROS_PER_HOUR
    )
    return [
        hours_ago.cast("decimal(12,2)").alias("hours_ago"),
        (F.col("last_update") > timestamp_literal(now - FRESHNESS_THRESHOLD)).alias(
            "is_fresh"
        ),
    ]


def compute_control_totals(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the daily row count, distinct id count and price sum for feed reconciliation."""
    return df.groupBy("partition_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(dataset.rules.row_id).alias("distinct_records"),
        F.sum(dataset.price).alias("price_sum"),
    )


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicate keys with their row counts, ignoring keys that contain a null."""
    key_cols = list(table.key)
    counts_df = (
        df.dropna(subset=key_cols)
        .groupBy(key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.where("row_count > 1")


def find_null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per NOT NULL violation, with the offending column in `column_name`."""
    null_checks = ", ".join(
        f"IF({name} IS NULL, {sql_text(name)}, NULL)" for name in table.required
    )
    return (
        df.where(" OR ".join(f"{name} IS NULL" for name in table.required))
        .selectExpr("*", f"explode(array({null_checks})) AS column_name")
        .where("column_name IS NOT NULL")
    )


def _load_time(df: DataFrame) -> Column:
    """Convert `created_at` to a UTC timestamp, or null if it is missing or of an unsupported type."""
    dtype = dict(df.dtypes).get("created_at")
    if dtype == "timestamp":
        return timestamp_literal(EPOCH) + F.expr(
            "INTERVAL '0.000001' SECOND * unix_micros(created_at)"
        )
    if dtype == "string":
        return parse_iso_time("created_at")
    created_at = (
        F.col("created_at") if dtype in ("timestamp_ntz", "date") else F.lit(None)
    )
    return created_at.cast("timestamp_ntz")


def _describe_table(
    name: str, open_table: Callable[[str], DataFrame]
) -> dict[str, Any]:
    try:
        df = open_table(name)
        row_count, latest_update = df.agg(F.count("*"), F.max(_load_time(df))).first()
    except SPARK_EXCEPTIONS as exc:
        logger.warning("Could not read %s: %s", name, describe_failure(exc))
        return {"table_name": name, "failed": True, "error": describe_failure(exc)}
    logger.info("%s has %d rows of %s", name, row_count, dict(df.dtypes))
    return {
        "table_name": name,
        "row_count": row_count,
        "column_names": df.columns,
        "column_types": [dtype for _, dtype in df.dtypes],
        "latest_update": latest_update,
        "failed": False,
    }
