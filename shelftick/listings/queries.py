"""Named queries on listings. Each takes a Spark session and the feeds directory."""

from __future__ import annotations

from calendar import SUNDAY
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelftick.config import COLLECTION_START, REPORT_TIME
from shelftick.listings import current, estimates, search
from shelftick.quality.checks import PRODUCT_RULES
from shelftick.quality.reports import batch_reports, with_batch_score
from shelftick.sources.feeds import Feeds


def _read_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).read("raw_products")


def _read_valid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return PRODUCT_RULES.valid(_read_raw_products(spark, data_dir))


def _end_of_week(day: date) -> date:
    return day + timedelta(days=SUNDAY - day.weekday())


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid observation for each listing, with its batch's quality score."""
    raw_df = _read_raw_products(spark, data_dir)
    return with_batch_score(
        current.get_current_listings(raw_df), batch_reports(raw_df, PRODUCT_RULES)
    )


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each daily batch, since several search terms may return the same listing."""
    return current.deduplicate_daily(_read_raw_products(spark, data_dir))


def marketplace_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace category and condition codes for each current listing."""
    return search.map_marketplace_codes(
        current.get_current_listings(_read_raw_products(spark, data_dir))
    )


def category_sample(
    spark: SparkSession, data_dir: str, per_category: int = 100, condition: str = "New"
) -> DataFrame:
    """Return the newest listings per search term, up to each category's collection quota."""
    terms = Feeds(spark, data_dir).read("search_terms")
    return search.sample_by_category_quota(
        _read_valid_products(spark, data_dir), terms, per_category, condition
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and seller counts per category, weekly and overall."""
    return estimates.estimate_distinct_counts(_read_valid_products(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category and currency."""
    return estimates.estimate_price_quantiles(_read_valid_products(spark, data_dir))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's five most frequent sellers over the full history."""
    return estimates.estimate_top_sellers(_read_valid_products(spark, data_dir))
