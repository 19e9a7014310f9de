"""Deduplication of listing observations, since the collector records each listing many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.functions.text import has_text
from shelftick.operators.ranking import latest_struct, latest_per_key
from shelftick.quality.checks import PRODUCT_RULES
from shelftick.schemas import LISTING_COLUMNS

OBSERVATION_ORDER = ("collected_at", "record_id")


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each listing."""
    return latest_per_key(observations, ["item_id"], OBSERVATION_ORDER)


def get_latest_offers(observations: DataFrame) -> DataFrame:
    """The title, category, seller and price of each listing's last sighting.

    They travel as one value, so a plan that uses different ones in several places shuffles once.
    """
    latest = latest_struct(["title", "category", "seller", "price"], OBSERVATION_ORDER)
    return (
        observations.groupBy("item_id")
        .agg(latest.alias("last"))
        .select("item_id", "last.*")
    )


def get_current_listings(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid observation for each listing, ignoring newer invalid ones."""
    return get_latest_observations(PRODUCT_RULES.valid(raw_df))


def deduplicate_daily(observations: DataFrame) -> DataFrame:
    """Keep the latest observation per listing and load date, with the row count in `copies`."""
    latest = latest_struct(["record_id", *LISTING_COLUMNS], OBSERVATION_ORDER)
    return (
        observations.where(has_text("item_id"))
        .groupBy("item_id", "partition_date")
        .agg(latest.alias("last"), F.count("*").alias("copies"))
        .select("last.*", "copies")
    )
