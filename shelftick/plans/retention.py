"""Retention jobs that delete expired rows from warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.config import Settings
from shelftick.operators.frames import create_report_df
from shelftick.quality.history import newest_per_source
from shelftick.session import SPARK_EXCEPTIONS, describe_failure, run_concurrently
from shelftick.storage import tables
from shelftick.storage.scratch import materialize
from shelftick.storage.tables import Table
from shelftick.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

EXPIRING_TABLES = (
    tables.RAW_PRODUCTS,
    tables.RAW_STOCK_DATA,
    tables.DATA_QUALITY_METRICS,
    tables.DAILY_SUMMARIES,
    tables.PRICE_HISTORY,
)

CLEANUP_REPORT_SCHEMA = """
    table_name string, rows_before bigint, rows_deleted bigint, rows_kept bigint,
    oldest_kept date, error string
"""


def drop_expired_partitions(
    warehouse: Warehouse,
    today: date,
    retention_days: int = Settings.retention_days,
    target_tables: Sequence[Table] = EXPIRING_TABLES,
) -> DataFrame:
    """Drop partitions more than `retention_days` before `today` and return a per-table report.

    Only whole partitions are dropped, so retained rows are never rewritten. If a table fails,
    its `error` is reported and the other tables are still cleaned up.
    """
    if retention_days < 0:
        raise ValueError("The number of days to keep cannot be negative")
    oldest_day = today - timedelta(days=retention_days)
    results = run_concurrently(
        warehouse.spark,
        *(
            partial(_expire_table_partitions, warehouse, table, oldest_day)
            for table in target_tables
        ),
    )
    deleted_count = sum(result.get("rows_deleted", 0) for result in results)
    logger.info("Retention deleted %d rows from before %s", deleted_count, oldest_day)
    return create_report_df(warehouse.spark, results, CLEANUP_REPORT_SCHEMA)


def trim_quality_history(
    warehouse: Warehouse, max_reports: int = Settings.reports_kept
) -> None:
    """Retain only the latest `max_reports` quality reports for each source.

    Fully expired partitions are dropped, partially expired ones are rewritten, and the rest are
    untouched. Only old reports are deleted, so an interrupted run is safe to retry.
    """
    table = tables.DATA_QUALITY_METRICS
    partition_cols = list(table.partition_by)
    stored = warehouse.read(table)
    retained = materialize(newest_per_source(stored, max_reports))
    retained_counts = retained.groupBy(partition_cols).agg(F.count("*").alias("kept"))
    counts = materialize(
        stored.groupBy(partition_cols)
        .count()
        .join(retained_counts, partition_cols, "left")
    )
    warehouse.replace(
        table, retained.join(counts.where("kept < count"), partition_cols, "left_semi")
    )
    expired_partitions = counts.where("kept IS NULL").collect()
    warehouse.drop_partitions(
        table, ({c: str(row[c]) for c in partition_cols} for row in expired_partitions)
    )


def _expire_table_partitions(
    warehouse: Warehouse, table: Table, oldest_day: date
) -> dict[str, Any]:
    try:
        expired_partitions = [
            partition
            for partition in warehouse.partitions(table)
            if date.fromisoformat(partition["partition_date"]) < oldest_day
        ]
        deleted_count = (
            warehouse.read(table).where(F.col("partition_date") < oldest_day).count()
        )
        warehouse.drop_partitions(table, expired_partitions)
        retained_count, min_date = (
            warehouse.read(table).agg(F.count("*"), F.min("partition_date")).first()
        )
    except SPARK_EXCEPTIONS as exc:
        logger.error("Could not clean %s: %s", table.name, describe_failure(exc))
        return {"table_name": table.name, "error": describe_failure(exc)}
    return {
        "table_name": table.name,
        "rows_before": deleted_count + retained_count,
        "rows_deleted": deleted_count,
        "rows_kept": retained_count,
        "oldest_kept": min_date,
    }
