"""Exactly-once ingestion of responses and listing observations, however late duplicates arrive.

A watermark would evict old keys, and without one the state would grow indefinitely. These streams
deduplicate against the target table instead. Duplicates always share a date, so each micro-batch
is checked against only the key columns of its own dates. This also makes replays idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelftick.config import Settings
from shelftick.functions.text import has_text
from shelftick.functions.times import timestamp_literal
from shelftick.operators.frames import union_all
from shelftick.operators.ranking import latest_per_key
from shelftick.plans.validation import (
    file_reports,
    materialize_and_check_reports,
    validate_rows,
)
from shelftick.quality import reports
from shelftick.quality.checks import PRODUCT_RULES
from shelftick.session import run_concurrently
from shelftick.sources.replies import extract_listings, parse_responses, extract_rejects
from shelftick.storage.scratch import staged
from shelftick.storage.tables import (
    INGESTED_REPLIES,
    ISSUE_COUNT_COLUMNS,
    LISTING_REJECTS,
    RESPONSE_POSITION_COLUMNS,
    QUARANTINE,
    RESPONSE_COUNT_COLUMNS,
    UNIQUE_SIGHTINGS,
    VALIDATED_PRODUCTS,
)
from shelftick.storage.warehouse import Warehouse, days_of
from shelftick.streaming.runner import start_stream

logger = logging.getLogger(__name__)


def start_reply_ingestion(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    threshold: float = Settings.quality_threshold,
) -> StreamingQuery:
    """Parse and validate streamed search responses into valid rows, rejects and quality metrics.

    Daily metrics are cumulative, while each row keeps the score of its own micro-batch.
    """

    def process_batch(batch_df: DataFrame) -> None:
        days = days_of(batch_df)
        new_responses_df = warehouse.unseen(INGESTED_REPLIES, batch_df, days)
        with staged(parse_responses(new_responses_df)) as parsed_df:
            _store_responses(warehouse, parsed_df, days)
        counts_df = summarize_daily_ingestion(
            warehouse.read_days(INGESTED_REPLIES, days)
        )
        reports_df = materialize_and_check_reports(
            reports.build_quality_reports(counts_df, threshold)
        )
        file_reports(warehouse, PRODUCT_RULES, reports_df, days)

    return start_stream(warehouse, "reply_ingestion", responses, process_batch, every)


def summarize_daily_ingestion(ingested_df: DataFrame) -> DataFrame:
    """Aggregate ingested responses by partition date."""
    sums = [
        F.sum(name).alias(name) for name in (*RESPONSE_COUNT_COLUMNS, "valid_price_sum")
    ]
    source = F.lit(PRODUCT_RULES.source).alias("source")
    by_day = ingested_df.groupBy(source, "partition_date")
    return by_day.agg(F.count("*").alias("responses"), *sums)


def start_sighting_dedup(
    warehouse: Warehouse, sightings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on `item_id` and `collected_at`; rows missing either are counted and dropped."""
    has_key = has_text("item_id") & F.col("collected_at").isNotNull()
    dated_df = sightings.withColumn(
        "collected_on", F.when(has_key, F.expr("date(collected_at)"))
    )

    def process_batch(batch_df: DataFrame) -> None:
        rows_per_day = dict(batch_df.groupBy("collected_on").count().collect())
        if missing_key_count := rows_per_day.pop(None, 0):
            logger.warning(
                "Left out %d sightings without an item id or a time", missing_key_count
            )
        keyed_df = batch_df.where("collected_on IS NOT NULL")
        deduplicated_df = latest_per_key(keyed_df, UNIQUE_SIGHTINGS.key, ["record_id"])
        warehouse.append_unseen(UNIQUE_SIGHTINGS, deduplicated_df, rows_per_day)

    return start_stream(warehouse, "sighting_dedup", dated_df, process_batch, every)


def _store_responses(
    warehouse: Warehouse, parsed_df: DataFrame, days: Collection[date]
) -> None:
    """Write all output tables before marking the responses as ingested."""
    listings_df = extract_listings(parsed_df).withColumn(
        "created_at", timestamp_literal(warehouse.now())
    )
    outputs = {
        VALIDATED_PRODUCTS: validate_rows(PRODUCT_RULES, listings_df, warehouse.now()),
        QUARANTINE: PRODUCT_RULES.rejected(listings_df),
        LISTING_REJECTS: extract_rejects(parsed_df),
    }
    append = partial(
        warehouse.append_unseen, days=days, key=list(RESPONSE_POSITION_COLUMNS)
    )
    run_concurrently(
        warehouse.spark, *(partial(append, *output) for output in outputs.items())
    )

    # A placeholder row with no validation result ensures responses without listings are counted.
    response_key = ("response_id", "partition_date")
    evaluated_df = reports.evaluate_rows(
        listings_df, PRODUCT_RULES, *response_key, "price"
    )
    metrics_df = (
        union_all(
            [evaluated_df, parsed_df.where("position <= 0").select(*response_key)]
        )
        .groupBy(*response_key)
        .agg(
            *reports.record_counts(),
            F.expr("sum(IF(valid, price, 0)) AS valid_price_sum"),
        )
    )
    warehouse.append(INGESTED_REPLIES, metrics_df.fillna(0, list(ISSUE_COUNT_COLUMNS)))
