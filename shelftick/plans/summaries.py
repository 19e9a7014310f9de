"""Jobs that build derived tables from raw rows. Rerunning a day overwrites that day's output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelftick.functions.times import timestamp_literal
from shelftick.market.summaries import compute_daily_market_metrics, get_latest_quotes
from shelftick.market.watchlists import competitors
from shelftick.pricing.trends import price_observations
from shelftick.quality.checks import PRODUCT_RULES, STOCK_RULES
from shelftick.storage.tables import (
    COMPETITORS,
    DAILY_SUMMARIES,
    MARKET_SUMMARY,
    PRICE_HISTORY,
)
from shelftick.storage.warehouse import Days, Warehouse


def store_daily_summaries(warehouse: Warehouse, figures: DataFrame) -> None:
    """Store the output of `dashboard.compute_daily_metrics`, overwriting each day's summary."""
    warehouse.replace(
        DAILY_SUMMARIES,
        figures.withColumn("generated_at", timestamp_literal(warehouse.now())),
    )


def store_market_summary(
    warehouse: Warehouse,
    quotes: DataFrame,
    tracked_symbols: DataFrame,
    run_days: Days | None = None,
) -> None:
    """Store one market summary per day in `quotes` and clear any `run_days` without quotes."""
    metrics = compute_daily_market_metrics(quotes, tracked_symbols)
    warehouse.replace_days(
        MARKET_SUMMARY, metrics, quotes if run_days is None else run_days
    )


def store_price_history(
    warehouse: Warehouse, raw_products: DataFrame, raw_quotes: DataFrame
) -> None:
    """Store the price of every valid product and quote."""
    prices = price_observations(
        PRODUCT_RULES.valid(raw_products), STOCK_RULES.valid(raw_quotes)
    )
    days = raw_products.select("partition_date").union(
        raw_quotes.select("partition_date")
    )
    warehouse.replace_days(PRICE_HISTORY, prices.drop("row_id"), days)


def store_competitors(
    warehouse: Warehouse, tracked_symbols: DataFrame, raw_quotes: DataFrame
) -> None:
    """Rebuild the competitors table from the watchlists and the latest valid quotes."""
    latest_quotes = get_latest_quotes(STOCK_RULES.valid(raw_quotes))
    warehouse.replace(COMPETITORS, competitors(tracked_symbols, latest_quotes))
