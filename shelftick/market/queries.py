"""Named stock market queries. Each takes a SparkSession and the feed directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelftick.config import COLLECTION_START, REPORT_TIME
from shelftick.market import bars, facts, outlook, summaries
from shelftick.quality.checks import STOCK_RULES
from shelftick.quality.reports import batch_reports, with_batch_score
from shelftick.sources.feeds import Feeds


def _read_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return STOCK_RULES.valid(Feeds(spark, data_dir).read("raw_stock_data"))


def latest_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid quote per symbol, with its batch's quality score."""
    raw_quotes = Feeds(spark, data_dir).read("raw_stock_data")
    latest_quotes = summaries.get_latest_quotes(STOCK_RULES.valid(raw_quotes))
    return with_batch_score(latest_quotes, batch_reports(raw_quotes, STOCK_RULES))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest valid quotes by sector: mean change and price, movers and market cap."""
    return summaries.compute_sector_metrics(
        summaries.get_latest_quotes(_read_valid_quotes(spark, data_dir))
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's companies, mean change and market cap from the latest raw quotes."""
    raw_quotes = Feeds(spark, data_dir).read("raw_stock_data")
    return summaries.get_sector_members(summaries.get_latest_quotes(raw_quotes))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gainers and top three losers for each day."""
    return summaries.get_top_movers(_read_valid_quotes(spark, data_dir))


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily performance metrics for the two watchlists and for untracked symbols."""
    tracked = Feeds(spark, data_dir).read("tracked_symbols")
    return summaries.compute_watchlist_metrics(
        _read_valid_quotes(spark, data_dir), tracked
    )


def quote_coverage_gaps(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the date ranges, through yesterday, in which a tracked company has no valid quote."""
    tracked = Feeds(spark, data_dir).read("tracked_symbols")
    yesterday = now.date() - timedelta(days=1)
    quotes = _read_valid_quotes(spark, data_dir)
    return summaries.find_coverage_gaps(quotes, tracked, COLLECTION_START, yesterday)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous close and the daily change for each daily bar."""
    return bars.compute_daily_changes(Feeds(spark, data_dir).read("price_bars"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample price bars to 15-minute, hourly, weekly, monthly and quarterly intervals."""
    return bars.resample(Feeds(spark, data_dir).read("price_bars"))


def earnings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's next earnings date with its estimates."""
    feeds = Feeds(spark, data_dir)
    return outlook.get_next_earnings(
        feeds.read("earnings_dates"), feeds.read("tracked_symbols")
    )


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's most recent analyst recommendation."""
    feeds = Feeds(spark, data_dir)
    return outlook.get_latest_ratings(
        feeds.read("analyst_ratings"), feeds.read("tracked_symbols")
    )


def quotes_with_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid quote with the latest analyst recommendation as of its collection time."""
    quotes = _read_valid_quotes(spark, data_dir).select(
        "quote_id", "symbol", "collected_at", "current_price"
    )
    ratings = Feeds(spark, data_dir).read("analyst_ratings")
    return outlook.with_rating_as_of(quotes, ratings).drop("from_grade")


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest valuation, profitability, growth, health and dividend data."""
    feeds = Feeds(spark, data_dir)
    return facts.extract_metric_groups(
        feeds.read("company_info"), feeds.read("tracked_symbols")
    )
