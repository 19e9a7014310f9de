"""Named queries that run the ML models. Each takes a SparkSession and the feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.listings.current import get_current_listings
from shelftick.models import categories, peers, prices
from shelftick.models.features import FEATURE_COUNT, is_holdout
from shelftick.quality.checks import KNOWN_CATEGORIES
from shelftick.sources.feeds import Feeds
from shelftick.storage.scratch import materialize


def _read_listings_with_split(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    listings = get_current_listings(Feeds(spark, data_dir).read("raw_products"))
    split = F.when(is_holdout(), "test").otherwise("train")
    return materialize(listings.select("item_id", *columns, split.alias("role")))


def category_classifier(
    spark: SparkSession, data_dir: str, num_features: int = FEATURE_COUNT
) -> DataFrame:
    """Fit on the titles in the `train` split and predict a known category per current listing."""
    is_known_category = F.col("category").isin(*KNOWN_CATEGORIES)
    listings = _read_listings_with_split(
        spark, data_dir, "title", "category"
    ).withColumn("role", F.when(is_known_category, F.col("role")).otherwise("unknown"))
    model = categories.fit_category_model(
        listings.where("role = 'train'"), num_features
    )
    return categories.with_predicted_category(listings, model).drop("title")


def expected_price_model(
    spark: SparkSession, data_dir: str, num_features: int = FEATURE_COUNT
) -> DataFrame:
    """Fit on the `train` split and predict the expected price of every current listing."""
    feature_cols = ("title", "category", "condition", "currency")
    listings = _read_listings_with_split(spark, data_dir, *feature_cols, "price")
    model = prices.fit_price_model(listings.where("role = 'train'"), num_features)
    return prices.with_expected_price(listings, model).drop(*feature_cols)


def competitor_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five peer groups by profitability, growth and debt."""
    fetches = Feeds(spark, data_dir).read("company_info")
    return peers.with_peer_group(peers.extract_company_features(fetches))
