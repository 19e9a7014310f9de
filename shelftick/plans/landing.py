"""Load valid semi-structured records into the validated tables and quarantine the rest."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.config import Settings
from shelftick.functions.numbers import parse_amount, parse_bigint
from shelftick.functions.times import timestamp_literal
from shelftick.operators.frames import union_all
from shelftick.operators.salting import salted_join
from shelftick.plans.datasets import PRODUCTS, STOCKS
from shelftick.quality import reports
from shelftick.quality.landed import (
    INTEGER,
    FIELD_TYPES,
    NUMBER,
    build_landed_rules,
    filter_unknown_types,
    report_unknown_types,
    parse_typed_records,
)
from shelftick.session import run_concurrently
from shelftick.storage.scratch import staged
from shelftick.storage.tables import (
    DATA_QUALITY_METRICS,
    LANDED_QUARANTINE,
    BATCH_POSITION_COLUMNS,
    Table,
)
from shelftick.storage.warehouse import Warehouse, days_of

logger = logging.getLogger(__name__)

DATASETS_BY_DATA_TYPE = {"product": PRODUCTS, "stock": STOCKS}
LOADED = "loaded"
INVALID = "invalid"
OUT_OF_RANGE = "out_of_range"
UNKNOWN_TYPE = "unknown_type"
REPORT_PRODUCER = "landed_records"
# Log only this many of the lowest-scoring batches; the metrics table has all of them.
MAX_LOGGED_BATCHES = 20


def load_landed(
    warehouse: Warehouse,
    landed_df: DataFrame,
    threshold: float = Settings.quality_threshold,
) -> None:
    """Write each landed record to its validated table or quarantine, partitioned by landing day.

    `landed_df` must contain complete batches. Each batch overwrites its existing rows on the
    affected days, and all other rows are preserved. A quality report is written per batch and known
    source, dated by its last record. A score below `threshold` logs a warning but does not block
    the load.
    """
    report_unknown_types(landed_df)
    with staged(classify_records(landed_df)) as records_df:
        days = days_of(records_df)
        now = timestamp_literal(warehouse.now())
        batches = records_df.select("batch_id").distinct()
        scores = _build_batch_reports(records_df, threshold)

        def overwrite_batches(
            table: Table,
            df: DataFrame,
            row_id: str = "landing_id",
            **partition_values: str,
        ) -> None:
            projected_df = df.select(
                [name for name in df.columns if name in table.columns]
            )
            keep_other_rows = partial(_exclude_batches, batches=batches, row_id=row_id)
            warehouse.replace_within_days(
                table, projected_df, days, keep_other_rows, **partition_values
            )

        def write_validated(data_type: str) -> None:
            dataset = DATASETS_BY_DATA_TYPE[data_type]
            matches_source = F.col("source") == dataset.rules.source
            source_scores_df = scores.where(matches_source).selectExpr(
                "batch_id", "quality_score AS validation_score"
            )
            valid_df = records_df.where(matches_source & (F.col("outcome") == LOADED))
            metadata_cols = {
                dataset.rules.row_id: F.col("landing_id"),
                "validation_timestamp": now,
            }
            scored_df = salted_join(
                valid_df, source_scores_df, "batch_id", by="landing_id"
            )
            overwrite_batches(dataset.validated, scored_df.withColumns(metadata_cols))

        metrics_df = scores.withColumn("generated_at", now)
        run_concurrently(
            warehouse.spark,
            *(
                partial(write_validated, data_type)
                for data_type in DATASETS_BY_DATA_TYPE
            ),
            partial(
                overwrite_batches,
                LANDED_QUARANTINE,
                records_df.where(F.col("outcome") != LOADED),
            ),
            partial(
                overwrite_batches,
                DATA_QUALITY_METRICS,
                metrics_df,
                "report_id",
                filed_by=REPORT_PRODUCER,
            ),
            partial(_warn_of_low_scores, scores),
        )


def classify_records(landed_df: DataFrame) -> DataFrame:
    """Return each record with its `outcome`, `reasons`, issue counts and typed values.

    An otherwise valid record is out of range if a number overflows its column type after rounding.
    The payload is retained only for records that are not loaded.
    """
    unknown_type_df = filter_unknown_types(landed_df).withColumns(
        {
            "outcome": F.lit(UNKNOWN_TYPE),
            "reasons": F.lit([f"data_type:{UNKNOWN_TYPE}"]),
        }
    )
    known_type_dfs = (
        _classify_records_of_type(landed_df, data_type)
        for data_type in DATASETS_BY_DATA_TYPE
    )
    return union_all([*known_type_dfs, unknown_type_df]).withColumn(
        "partition_date", F.expr("date(landed_at)")
    )


def read_stored_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every landed record in the warehouse with its `outcome` and, if loaded, its values."""
    metadata_cols = [*BATCH_POSITION_COLUMNS, "data_type", "outcome", "partition_date"]
    outcome_dfs = [warehouse.read(LANDED_QUARANTINE).select(metadata_cols)]
    for data_type, dataset in DATASETS_BY_DATA_TYPE.items():
        loaded_df = warehouse.read(dataset.validated).where("landing_id IS NOT NULL")
        labelled_df = loaded_df.withColumns(
            {"data_type": F.lit(data_type), "outcome": F.lit(LOADED)}
        )
        outcome_dfs.append(
            labelled_df.select(
                *metadata_cols, *FIELD_TYPES[data_type], "validation_score"
            )
        )
    records_df = union_all(outcome_dfs)
    shared_cols = ["currency", "collected_at", "validation_score"]
    return records_df.select(*records_df.drop(*shared_cols).columns, *shared_cols)


def _classify_records_of_type(landed_df: DataFrame, data_type: str) -> DataFrame:
    fields = FIELD_TYPES[data_type]
    rules = build_landed_rules(data_type)
    numeric_fields = [
        name for name, field_type in fields.items() if field_type in (NUMBER, INTEGER)
    ]
    evaluated_df = reports.evaluate_rows(
        parse_typed_records(landed_df, data_type),
        rules,
        *landed_df.columns,
        *(f"{name}_text" for name in numeric_fields),
        *(_cast_to_target_type(data_type, name).alias(name) for name in fields),
        rules.reasons().alias("reasons"),
    )
    range_errors = [
        F.when(
            F.expr(f"{name}_text IS NOT NULL AND {name} IS NULL"),
            f"{name}:{OUT_OF_RANGE}",
        )
        for name in sorted(numeric_fields)
    ]
    reasons = F.when(F.col("valid"), F.array_compact(F.array(*range_errors))).otherwise(
        F.col("reasons")
    )
    outcome = F.when(~F.col("valid"), INVALID).when(F.size("reasons") > 0, OUT_OF_RANGE)
    return (
        evaluated_df.withColumn("reasons", reasons)
        .withColumn("outcome", outcome.otherwise(LOADED))
        .withColumn("payload", F.when(F.col("outcome") != LOADED, F.col("payload")))
        .drop(*(f"{name}_text" for name in numeric_fields))
    )


def _cast_to_target_type(data_type: str, name: str) -> Column:
    """Cast a field to its target column type. Numbers are parsed from text to preserve precision."""
    field_type = FIELD_TYPES[data_type][name]
    column_type = DATASETS_BY_DATA_TYPE[data_type].raw.columns[name]
    text_col = f"{name}_text"
    if column_type == "bigint":
        return parse_bigint(text_col, cut=field_type is INTEGER)
    if field_type is NUMBER:
        return parse_amount(text_col, column_type)
    return F.col(text_col if column_type == "string" else name)


def _build_batch_reports(records_df: DataFrame, threshold: float) -> DataFrame:
    """Build a quality report per batch and known source, identified by its highest `landing_id`."""
    counts_df = (
        records_df.where("source IS NOT NULL")
        .groupBy("batch_id", "source")
        .agg(
            *reports.record_counts(),
            F.max("partition_date").alias("partition_date"),
            F.max("landing_id").alias("report_id"),
        )
    )
    return reports.build_quality_reports(counts_df, threshold, "batch_id", "report_id")


def _exclude_batches(stored: DataFrame, batches: DataFrame, row_id: str) -> DataFrame:
    batched_df = stored.where("batch_id IS NOT NULL")
    other_batches_df = salted_join(
        batched_df, batches, "batch_id", by=row_id, how="left_anti"
    )
    return stored.where("batch_id IS NULL").unionByName(other_batches_df)


def _warn_of_low_scores(scores: DataFrame) -> None:
    low_scores_df = scores.where("below_threshold").select(
        "source", "quality_score", "batch_id"
    )
    worst_batches = low_scores_df.orderBy("quality_score", "batch_id", "source").take(
        MAX_LOGGED_BATCHES
    )
    for batch in worst_batches:
        logger.warning("%s scored only %s in batch %d", *batch)
    if len(worst_batches) == MAX_LOGGED_BATCHES:
        logger.warning(
            "%d reports score too low; see %s",
            low_scores_df.count(),
            DATA_QUALITY_METRICS.name,
        )
