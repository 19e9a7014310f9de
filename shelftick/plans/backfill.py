"""Resumable backfill of historical data into the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.config import ALL_DAYS, DayRange
from shelftick.operators.frames import create_report_df, union_all
from shelftick.plans.datasets import DATASETS, Dataset
from shelftick.session import run_concurrently
from shelftick.sources.feeds import Feeds
from shelftick.storage.tables import LOAD_LOG
from shelftick.storage.warehouse import Warehouse, days_of, filter_by_days

logger = logging.getLogger(__name__)


def backfill(
    feeds: Feeds,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
    days_per_step: int = 60,
) -> int:
    """Load the `days` missing from the load log and return the number of days loaded.

    Days are written in batches of `days_per_step`, then logged with metrics computed from the
    stored data. A partially written day has no log entry, so the next run overwrites it.
    """
    log_entries, *feed_days = run_concurrently(
        warehouse.spark,
        warehouse.read(LOAD_LOG).collect,
        *(
            partial(days_of, days.select(feeds.read(dataset.raw.name)))
            for dataset in DATASETS
        ),
    )
    run_no = 1 + max((entry.run_no for entry in log_entries), default=0)
    completed = {(entry.table_name, entry.partition_date) for entry in log_entries}
    pending = {
        dataset: {
            day for day in available_days if (dataset.raw.name, day) not in completed
        }
        for dataset, available_days in zip(DATASETS, feed_days, strict=True)
    }
    pending_days = sorted(set().union(*pending.values()))
    for batch in batched(pending_days, days_per_step):
        load_tasks = [
            partial(
                _load_days, feeds, warehouse, dataset, dataset_days.intersection(batch)
            )
            for dataset, dataset_days in pending.items()
        ]
        metrics_df = union_all(run_concurrently(warehouse.spark, *load_tasks))
        warehouse.append(LOAD_LOG, metrics_df.withColumn("run_no", F.lit(run_no)))
        logger.info("Backfill run %d finished %s to %s", run_no, batch[0], batch[-1])
    if not pending_days:
        noop_run_df = create_report_df(
            warehouse.spark, [{"run_no": run_no}], "run_no int"
        )
        warehouse.append(LOAD_LOG, noop_run_df)
    return len(pending_days)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the load log entry for each table and day, excluding undated no-op run entries."""
    return warehouse.read(LOAD_LOG).where("partition_date IS NOT NULL")


def _load_days(
    feeds: Feeds, warehouse: Warehouse, dataset: Dataset, days: Collection[date]
) -> DataFrame:
    warehouse.replace(dataset.raw, filter_by_days(feeds.read(dataset.raw.name), days))
    return dataset.load_figures(warehouse.read_days(dataset.raw, days))
