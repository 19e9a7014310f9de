"""Batch jobs exposed as named queries. Each takes a SparkSession and the feed directory.

A query runs its job against a temporary warehouse and returns the stored rows. To persist the
tables, call the job with your own warehouse or use the CLI.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.config import REPORT_TIME, DayRange, Settings
from shelftick.listings.current import get_current_listings
from shelftick.market import facts
from shelftick.market.bars import DAILY
from shelftick.market.summaries import get_latest_quotes
from shelftick.operators.frames import union_all
from shelftick.plans import (
    dashboard,
    health,
    landing,
    market_data,
    retention,
    summaries,
    validation,
)
from shelftick.plans.backfill import backfill, read_load_log
from shelftick.plans.collection import collect_days
from shelftick.plans.datasets import DATASETS, PRODUCTS, STOCKS, Dataset
from shelftick.quality.reports import build_quality_reports
from shelftick.schemas import (
    CREATED_AT_COLUMN,
    LISTING_COLUMNS,
    QUOTE_COLUMNS,
    UPDATED_AT_COLUMN,
)
from shelftick.session import run_concurrently
from shelftick.sources import replies, shop_offers
from shelftick.sources.feeds import FEED_SCHEMAS, Feeds
from shelftick.storage import tables
from shelftick.storage.warehouse import Warehouse

SEARCHED_CATEGORIES_SQL = """
    SELECT category,
           coalesce(listing_type, '') AS listing_type,
           count(*) AS sightings,
           count(DISTINCT item_id) AS listings,
           double(sum(price)) / count(*) AS avg_price
    FROM validated_products
    WHERE price >= ?
      AND partition_date BETWEEN ? AND ?
      AND category IN (SELECT category FROM searched)
    GROUP BY ALL
"""


def _create_workspace(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> tuple[Feeds, Warehouse]:
    return Feeds(spark, data_dir), Warehouse.temporary(spark, now)


def _read_raw_feeds(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    return feeds.read("raw_products"), feeds.read("raw_stock_data")


def _read_quote_feeds(feeds: Feeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        feeds.read("company_info"),
        feeds.read("price_bars"),
        feeds.read("tracked_symbols"),
    )


def _run_validation(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    feeds, warehouse = _create_workspace(spark, data_dir)
    raw = feeds.read(dataset.raw.name)
    validation.validate(warehouse, dataset, raw)
    return warehouse.read(dataset.validated).select(*raw.columns, "validation_score")


def daily_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily collection for each day with API responses and return the stored summaries."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    collect_days(feeds, warehouse)
    return warehouse.read(tables.DAILY_SUMMARIES).select(
        "partition_date",
        "products_collected",
        "stocks_collected",
        "avg_product_price",
        "avg_stock_price",
        "avg_stock_change_percent",
        "positive_stock_movers",
        "negative_stock_movers",
        "product_quality_score",
        "stock_quality_score",
    )


def collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily collection and return each batch's report and skipped/quarantined counts."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    collect_days(feeds, warehouse)
    return warehouse.read(tables.COLLECTION_AUDIT).drop(*CREATED_AT_COLUMN)


def search_call_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily search API call counts, their results and the remaining quota."""
    responses = Feeds(spark, data_dir).read("search_responses")
    return replies.call_usage(replies.parse_responses(responses))


def skipped_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company info fetches that yield no quote: unparseable or with no prior price bar."""
    parsed = facts.parse_fetches(*_read_quote_feeds(Feeds(spark, data_dir)))
    return facts.select_skipped_fetches(parsed).drop("raw_text")


def ingestion_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily row count, mean price and mean change that the API responses would load."""
    feeds = Feeds(spark, data_dir)
    listings = replies.extract_listings(
        replies.parse_responses(feeds.read("search_responses"))
    )
    quotes = facts.select_quotes(facts.parse_fetches(*_read_quote_feeds(feeds)))
    return PRODUCTS.load_figures(listings).union(STOCKS.load_figures(quotes))


def validated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw products and return the stored valid rows with their daily quality score."""
    return _run_validation(spark, data_dir, PRODUCTS)


def validated_stock_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw quotes and return the stored valid rows with their daily quality score."""
    return _run_validation(spark, data_dir, STOCKS)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid products and quotes and return each record's rejection reasons."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    tasks = [
        partial(
            validation.quarantine,
            warehouse,
            dataset.rules,
            feeds.read(dataset.raw.name),
        )
        for dataset in DATASETS
    ]
    run_concurrently(spark, *tasks)
    quarantined = warehouse.read(tables.QUARANTINE)
    return quarantined.select("source", "row_id", "partition_date", "entity", "reasons")


def load_landed_records(
    spark: SparkSession, data_dir: str, threshold: float = Settings.quality_threshold
) -> DataFrame:
    """Load or quarantine the loosely typed records and return each record's stored outcome."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    landing.load_landed(warehouse, feeds.read("landed_records"), threshold)
    return landing.read_stored_outcomes(warehouse)


def quality_report(
    spark: SparkSession, data_dir: str, threshold: float = Settings.quality_threshold
) -> DataFrame:
    """Store and return the daily quality reports for products and quotes."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    report = partial(validation.report_quality, warehouse, threshold=threshold)
    tasks = [
        partial(report, dataset.rules, feeds.read(dataset.raw.name))
        for dataset in DATASETS
    ]
    run_concurrently(spark, *tasks)
    return build_quality_reports(warehouse.read(tables.DATA_QUALITY_METRICS), threshold)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the daily summaries of valid products and quotes."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    summaries.store_daily_summaries(
        warehouse, dashboard.compute_daily_metrics(*_read_raw_feeds(feeds))
    )
    return warehouse.read(tables.DAILY_SUMMARIES).drop(
        "generated_at", *CREATED_AT_COLUMN
    )


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per day with its summary and top categories, sellers and movers."""
    return dashboard.build_daily_digests(*_read_raw_feeds(Feeds(spark, data_dir)))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard overview: one row for current listings and one for the latest quotes."""
    products, quotes = _read_raw_feeds(Feeds(spark, data_dir))
    return dashboard.build_overview(
        get_current_listings(products), get_latest_quotes(STOCKS.rules.valid(quotes))
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each day's market breadth, extremes and most active stock."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    quotes = feeds.read("raw_stock_data")
    tracked_symbols = feeds.read("tracked_symbols")
    summaries.store_market_summary(warehouse, quotes, tracked_symbols)
    return warehouse.read(tables.MARKET_SUMMARY).select(
        "partition_date", *tables.MARKET_METRIC_COLUMNS
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all valid product and stock prices as one long-format table."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    summaries.store_price_history(warehouse, *_read_raw_feeds(feeds))
    return warehouse.read(tables.PRICE_HISTORY).drop(*CREATED_AT_COLUMN)


def competitor_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the competitor dimension from the watchlists, including size classes."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    quotes = feeds.read("raw_stock_data")
    tracked_symbols = feeds.read("tracked_symbols")
    summaries.store_competitors(warehouse, tracked_symbols, quotes)
    return warehouse.read(tables.COMPETITORS).drop(
        *CREATED_AT_COLUMN, *UPDATED_AT_COLUMN
    )


def historical_bars(
    spark: SparkSession,
    data_dir: str,
    period: str = "1mo",
    now: datetime = REPORT_TIME,
    interval: str = DAILY,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Store and return the last `period` of corrected bars for `symbols` (default: all tracked)."""
    feeds, warehouse = _create_workspace(spark, data_dir, now)
    companies = market_data.select_companies(feeds, symbols)
    market_data.store_bar_history(
        warehouse, feeds.read("price_bars"), companies, period, interval
    )
    return warehouse.read(tables.HISTORICAL_BARS).drop(
        "bar_interval", *CREATED_AT_COLUMN
    )


def market_data_bundle(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Collect all market data for the tracked companies and return a per-company overview."""
    feeds, warehouse = _create_workspace(spark, data_dir, now)
    market_data.collect_market_data(feeds, warehouse)
    return market_data.market_data_overview(warehouse, feeds.read("tracked_symbols"))


def market_bundle_sectors(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = (),
    period: str = "1mo",
    interval: str = DAILY,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Collect market data for `symbols` (default: all tracked) and return the stored sectors."""
    feeds, warehouse = _create_workspace(spark, data_dir, now)
    market_data.collect_market_data(feeds, warehouse, symbols, period, interval)
    return warehouse.read(tables.CURRENT_SECTORS).drop(*CREATED_AT_COLUMN)


def backfill_resume(
    spark: SparkSession, data_dir: str, pause_after: date = date(2025, 9, 15)
) -> DataFrame:
    """Backfill both raw tables through `pause_after`, then resume and return the load log."""
    feeds, warehouse = _create_workspace(spark, data_dir)
    backfill(feeds, warehouse, DayRange(last=pause_after))
    backfill(feeds, warehouse)
    return read_load_log(warehouse).drop(*CREATED_AT_COLUMN)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed keys that would violate their target table's unique constraint."""
    feeds = Feeds(spark, data_dir)
    target_tables = {
        "raw_products": tables.RAW_PRODUCTS,
        "raw_stock_data": tables.RAW_STOCK_DATA,
        "quality_log": tables.DATA_QUALITY_METRICS,
    }
    return union_all(
        health.find_duplicate_keys(feeds.read(name), table)
        .select(F.lit(name), "*")
        .toDF("table_name", "key_text", "partition_date", "key_time", "row_count")
        for name, table in target_tables.items()
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL constraint violations in the raw products and quotes."""
    feeds = Feeds(spark, data_dir)
    return union_all(
        health.find_null_violations(feeds.read(dataset.raw.name), dataset.raw).select(
            F.lit(dataset.raw.name).alias("table_name"),
            F.col(dataset.rules.row_id).alias("row_id"),
            "column_name",
            "partition_date",
        )
        for dataset in DATASETS
    ).distinct()


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns, size and last load for each feed and, if present, the competitors table."""
    names = [*FEED_SCHEMAS, tables.COMPETITORS.name]
    stats = health.compute_table_stats(
        spark, names, Feeds(spark, data_dir).read_as_delivered
    )
    return stats.drop("column_types", "error")


def table_freshness(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the time since last load and the freshness status of each feed with `created_at`."""
    feeds = Feeds(spark, data_dir)
    feed_names = [
        name for name, columns in FEED_SCHEMAS.items() if "created_at" in columns
    ]
    return health.check_freshness(
        spark, {n: feeds.read(n) for n in feed_names if feeds.exists(n)}, now
    )
