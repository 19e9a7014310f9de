"""Streams that maintain summaries, alerts and latest records. Late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelftick.config import Settings
from shelftick.listings.summaries import figures_from_shares, seller_shares
from shelftick.plans.current_state import current_stocks, listing_states
from shelftick.plans.dashboard import compute_daily_metrics
from shelftick.plans.summaries import store_daily_summaries
from shelftick.quality.checks import PRODUCT_RULES, STOCK_RULES
from shelftick.quality.reports import evaluate_rows, record_counts, unrounded_score
from shelftick.schemas import CREATED_AT_COLUMN
from shelftick.storage.tables import CATEGORY_SHARES, CATEGORY_SUMMARY, QUALITY_ALERTS
from shelftick.storage.warehouse import Warehouse
from shelftick.streaming.runner import start_stream, with_state_partitions

# Number of micro-batches stored as deltas before the affected buckets are compacted.
COMPACTION_INTERVAL_BATCHES = 16


def start_daily_summaries(
    warehouse: Warehouse,
    products: DataFrame,
    quotes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the summary for each date in a micro-batch, keeping one state row per day."""
    process_batch = partial(store_daily_summaries, warehouse)
    metrics_df = with_state_partitions(compute_daily_metrics(products, quotes))
    return start_stream(
        warehouse, "daily_summaries", metrics_df, process_batch, every, "update"
    )


def start_quality_alerts(
    warehouse: Warehouse,
    products: DataFrame,
    quotes: DataFrame,
    every: str | None = None,
    threshold: float = Settings.alert_threshold,
) -> StreamingQuery:
    """Maintain an alert for each source and collection date that scores below `threshold`.

    State is only a few counters per source and day, so it is never evicted and every micro-batch
    rewrites all alerts. An alert clears once later rows raise its score to at least the threshold.
    """
    window_start = F.expr(
        "CAST(date(coalesce(collected_at, created_at)) AS timestamp_ntz) AS window_start"
    )
    alerts_df = with_state_partitions(
        evaluate_rows(products, PRODUCT_RULES, window_start)
        .union(evaluate_rows(quotes, STOCK_RULES, window_start))
        .groupBy("source", "window_start")
        .agg(*record_counts())
        .withColumn("quality_score", unrounded_score())
        .where(F.col("quality_score") < threshold)
        .select(
            [name for name in QUALITY_ALERTS.columns if name not in CREATED_AT_COLUMN]
        )
    )
    process_batch = partial(warehouse.replace, QUALITY_ALERTS)
    return start_stream(
        warehouse, "quality_alerts", alerts_df, process_batch, every, "complete"
    )


def start_latest_stocks(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming valid quotes, keeping the latest quote for each symbol."""
    table = current_stocks(warehouse, COMPACTION_INTERVAL_BATCHES)
    return start_stream(
        warehouse, "latest_stocks", STOCK_RULES.valid(quotes), table.merge, every
    )


def start_category_summary(
    warehouse: Warehouse, sightings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the category summary of current listings.

    Minimums and distinct counts cannot retract superseded rows, so each micro-batch is upserted
    into a narrow listing state table. Only the affected buckets are re-aggregated.
    """
    state_table = listing_states(warehouse, COMPACTION_INTERVAL_BATCHES)

    def process_batch(batch_df: DataFrame) -> None:
        affected_df = state_table.read(state_table.merge(batch_df))
        warehouse.replace(
            CATEGORY_SHARES, seller_shares(affected_df, state_table.bucket())
        )
        warehouse.replace(
            CATEGORY_SUMMARY, figures_from_shares(warehouse.read(CATEGORY_SHARES))
        )

    return start_stream(
        warehouse,
        "category_summary",
        PRODUCT_RULES.valid(sightings),
        process_batch,
        every,
    )
