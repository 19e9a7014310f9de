"""Jobs that validate raw rows. Rerunning a day overwrites that day's output."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.config import Settings
from shelftick.functions.times import timestamp_literal
from shelftick.operators.frames import create_report_df, union_all
from shelftick.plans.datasets import Dataset
from shelftick.quality.reports import (
    BATCH_KEY,
    batch_reports,
    summarize_drop_reasons,
    format_reports,
    with_batch_score,
)
from shelftick.quality.rules import RuleSet
from shelftick.session import run_concurrently
from shelftick.storage.tables import COLLECTION_AUDIT, DATA_QUALITY_METRICS, QUARANTINE
from shelftick.storage.warehouse import Days, Warehouse

logger = logging.getLogger(__name__)


def validate(
    warehouse: Warehouse,
    dataset: Dataset,
    raw: DataFrame,
    threshold: float = Settings.quality_threshold,
    run_days: Days | None = None,
) -> DataFrame:
    """Store valid rows with their daily score, and store and return the daily quality reports.

    A day that scores below `threshold` logs a warning but is still loaded.
    Overwrites `run_days`, which defaults to the days present in `raw`.
    """
    reports = materialize_and_check_reports(
        batch_reports(raw, dataset.rules, threshold)
    )
    _store_validation_results(warehouse, dataset, raw, reports, run_days)
    return reports


def validate_and_explain(
    warehouse: Warehouse,
    raw: Mapping[Dataset, DataFrame],
    threshold: float = Settings.quality_threshold,
    run_days: Days | None = None,
    reply_days: Mapping[Dataset, Collection[date]] | None = None,
) -> None:
    """Validate each dataset's stored raw rows, quarantine invalid ones and store batch audits.

    A dataset gets a batch for each of its `reply_days`, even if the responses yielded no records.
    """

    def build_reports(dataset: Dataset) -> DataFrame:
        extra_days = (reply_days or {}).get(dataset, ())
        return materialize_and_check_reports(
            batch_reports(raw[dataset], dataset.rules, threshold, extra_days)
        )

    reports = run_concurrently(
        warehouse.spark, *(partial(build_reports, dataset) for dataset in raw)
    )
    batches = list(zip(raw, raw.values(), reports))

    def store_audits() -> None:
        is_other_source = ~F.col("source").isin(
            [dataset.rules.source for dataset in raw]
        )
        warehouse.replace_within_days(
            COLLECTION_AUDIT,
            union_all(_build_audit_records(warehouse, *batch) for batch in batches),
            days=union_all(reports) if run_days is None else run_days,
            spare=lambda stored: stored.where(is_other_source),
        )

    run_concurrently(
        warehouse.spark,
        store_audits,
        *(
            partial(_store_validation_results, warehouse, *batch, run_days)
            for batch in batches
        ),
        *(
            partial(quarantine, warehouse, dataset.rules, raw[dataset], run_days)
            for dataset in raw
        ),
    )


def store_valid(
    warehouse: Warehouse,
    dataset: Dataset,
    valid: DataFrame,
    days: Days,
    *,
    gathered: bool = False,
) -> None:
    """Overwrite the validated rows for `days`, preserving landed records, which have no raw row."""

    def filter_landed(stored: DataFrame) -> DataFrame:
        return stored.where("landing_id IS NOT NULL")

    warehouse.replace_within_days(
        dataset.validated, valid, days, filter_landed, gathered=gathered
    )


def report_quality(
    warehouse: Warehouse,
    rules: RuleSet,
    raw: DataFrame,
    threshold: float = Settings.quality_threshold,
) -> None:
    """Compute and store daily quality reports for `raw` without storing any of its rows."""
    reports = materialize_and_check_reports(batch_reports(raw, rules, threshold))
    file_reports(warehouse, rules, reports, days=reports)


def quarantine(
    warehouse: Warehouse, rules: RuleSet, raw: DataFrame, run_days: Days | None = None
) -> None:
    """Store each invalid row in full, with all of its rejection reasons."""
    days = raw if run_days is None else run_days
    warehouse.replace_days(QUARANTINE, rules.rejected(raw), days, source=rules.source)


def materialize_and_check_reports(reports: DataFrame) -> DataFrame:
    """Materialize one source's `reports` (one row per day) and warn about any below threshold."""
    rows = [row.asDict() for row in sorted(reports.collect())]
    for report in rows:
        if report["below_threshold"]:
            logger.warning(
                "%(source)s scored only %(quality_score)s on %(partition_date)s", report
            )
    return create_report_df(reports.sparkSession, rows, reports.schema.toDDL())


def with_validation_metadata(
    valid: DataFrame, reports: DataFrame, validated_at: datetime
) -> DataFrame:
    """Add the batch score and validation timestamp columns used by the validated tables."""
    return with_batch_score(valid, reports).withColumn(
        "validation_timestamp", timestamp_literal(validated_at)
    )


def validate_rows(rules: RuleSet, raw: DataFrame, validated_at: datetime) -> DataFrame:
    """Return the valid rows of `raw` with validation metadata, without storing any reports."""
    return with_validation_metadata(
        rules.valid(raw), batch_reports(raw, rules), validated_at
    )


def file_reports(
    warehouse: Warehouse, rules: RuleSet, reports: DataFrame, days: Days
) -> None:
    """Store `reports` as the quality metrics of `rules.source` for `days`.

    The report ID increases with the date, so the latest day wins ties among reports stored together.
    """
    report_id = F.expr(
        "shiftleft(bigint(unix_date(partition_date)), 32) + crc32(source)"
    )
    metrics = reports.drop("below_threshold").withColumns(
        {"report_id": report_id, "generated_at": timestamp_literal(warehouse.now())}
    )
    warehouse.replace_days(DATA_QUALITY_METRICS, metrics, days, filed_by=rules.source)


def _store_validation_results(
    warehouse: Warehouse,
    dataset: Dataset,
    raw: DataFrame,
    reports: DataFrame,
    days: Days | None,
) -> None:
    valid = with_validation_metadata(dataset.rules.valid(raw), reports, warehouse.now())
    days = reports if days is None else days
    run_concurrently(
        warehouse.spark,
        partial(store_valid, warehouse, dataset, valid, days),
        partial(file_reports, warehouse, dataset.rules, reports, days),
    )


def _build_audit_records(
    warehouse: Warehouse, dataset: Dataset, raw: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build one audit row per report, with record counts, drop reasons and the formatted report."""
    rules = dataset.rules
    arrival_cols = dataset.arrival
    issues = rules.issues(raw, "partition_date", *arrival_cols)
    formatted_reports = format_reports(
        reports, issues, warehouse.now(), arrival=arrival_cols
    )
    drop_reasons = summarize_drop_reasons(
        warehouse.read_days(dataset.skipped, reports), rules.rejected(raw)
    )
    return (
        reports.join(formatted_reports, list(BATCH_KEY))
        .join(drop_reasons, "partition_date", "left")
        .selectExpr(
            *BATCH_KEY,
            "coalesce(skipped, 0) AS skipped",
            "total_records",
            "valid_records",
            "invalid_records AS quarantined",
            "coalesce(reasons, array()) AS reasons",
            "report",
        )
    )
