"""Named pricing queries. Each takes a SparkSession and the feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftick.listings.current import get_current_listings
from shelftick.pricing import matching
from shelftick.quality.checks import PRODUCT_RULES, STOCK_RULES
from shelftick.sources.feeds import Feeds


def _read_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_listings(Feeds(spark, data_dir).read("raw_products"))


def _read_valid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return PRODUCT_RULES.valid(Feeds(spark, data_dir).read("raw_products"))


def _read_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return STOCK_RULES.valid(Feeds(spark, data_dir).read("raw_stock_data"))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current listings into products by transitive title similarity, with price ranges."""
    return matching.group_into_products(_read_current_listings(spark, data_dir))


def scraped_price_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop offer with its most similar current listing and the price difference."""
    offers = Feeds(spark, data_dir).read("scraped_products")
    return matching.match_shop_offers(offers, _read_current_listings(spark, data_dir))
