"""Named queries for the streaming jobs. Each takes a SparkSession and the feed directory.

Each query streams the available files into a temporary warehouse and returns the stored results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from shelftick.quality.reports import unrounded_score
from shelftick.schemas import CREATED_AT_COLUMN
from shelftick.sources.feeds import Feeds
from shelftick.storage import tables
from shelftick.storage.warehouse import Warehouse
from shelftick.streaming import ingestion, summaries


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *feed_names: str,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    start_query(
        warehouse, *map(Feeds(spark, data_dir).stream, feed_names)
    ).awaitTermination()
    return warehouse


def stream_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate streamed search responses and return daily totals and quality scores."""
    warehouse = _run_until_caught_up(
        spark, data_dir, ingestion.start_reply_ingestion, "search_responses"
    )
    return ingestion.summarize_daily_ingestion(
        warehouse.read(tables.INGESTED_REPLIES)
    ).select(
        "partition_date",
        "responses",
        "total_records",
        "valid_records",
        F.expr("total_records - valid_records AS invalid_records"),
        unrounded_score().alias("quality_score"),
        F.col("valid_price_sum").cast("decimal(20,2)"),
    )


def stream_dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed listing observations and return the unique rows."""
    warehouse = _run_until_caught_up(
        spark, data_dir, ingestion.start_sighting_dedup, "raw_products"
    )
    deduplicated_df = warehouse.read(tables.UNIQUE_SIGHTINGS)
    return deduplicated_df.select(
        "item_id", "collected_at", "record_id", "price", "category", "seller"
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed rows by source and collection date and return alerts for scores below 90."""
    start_query = summaries.start_quality_alerts
    warehouse = _run_until_caught_up(
        spark, data_dir, start_query, "raw_products", "raw_stock_data"
    )
    return warehouse.read(tables.QUALITY_ALERTS).drop(*CREATED_AT_COLUMN)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summaries from the product and stock streams and return the stored rows."""
    start_query = summaries.start_daily_summaries
    warehouse = _run_until_caught_up(
        spark, data_dir, start_query, "raw_products", "raw_stock_data"
    )
    return warehouse.read(tables.DAILY_SUMMARIES).select(
        "partition_date",
        "products_collected",
        "stocks_collected",
        "avg_product_price",
        "avg_stock_price",
        "avg_stock_change_percent",
        "product_quality_score",
        "stock_quality_score",
    )


def stream_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the category summary as listings change and return the stored rows."""
    warehouse = _run_until_caught_up(
        spark, data_dir, summaries.start_category_summary, "raw_products"
    )
    return warehouse.read(tables.CATEGORY_SUMMARY).drop(*CREATED_AT_COLUMN)
