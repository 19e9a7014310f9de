"""Listing selection that emulates marketplace search by category, term and condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftick.functions.text import map_to_code
from shelftick.listings.current import OBSERVATION_ORDER
from shelftick.operators.ranking import latest_struct, top_per_group

MAX_RESULTS_PER_SEARCH = 200

# Marketplace category and condition codes, with its defaults for unmapped names.
CATEGORY_CODES = {
    "Electronics": "58058",
    "Computers": "58058",
    "Cell Phones": "15032",
    "Video Games": "1249",
    "Home & Garden": "11700",
    "Fashion": "11450",
    "Sports": "888",
    "Automotive": "6000",
}
CONDITION_CODES = {
    "New": "1000",
    "Used": "3000",
    "Refurbished": "2000",
    "For parts or not working": "7000",
}
DEFAULT_CATEGORY_CODE = CATEGORY_CODES["Electronics"]
DEFAULT_CONDITION_CODE = CONDITION_CODES["New"]


def map_marketplace_codes(listings: DataFrame) -> DataFrame:
    """Return each listing's category and condition with their marketplace codes."""
    return listings.select(
        "item_id",
        "category",
        map_to_code("category", CATEGORY_CODES, DEFAULT_CATEGORY_CODE).alias(
            "category_id"
        ),
        "condition",
        map_to_code("condition", CONDITION_CODES, DEFAULT_CONDITION_CODE).alias(
            "condition_id"
        ),
    )


def find_newest_matches(
    observations: DataFrame, searches: DataFrame, condition: str = "New"
) -> DataFrame:
    """Return the newest listings by `first_seen` for each search (`category`, `term`, `wanted`).

    A listing matches if its latest observation has that category and `condition` and its title
    contains the term, ignoring case. Results are capped at the marketplace limit of 200 per search.
    """
    latest = latest_struct(
        ["category", "condition", "title", "price"], OBSERVATION_ORDER
    )
    listings = (
        observations.groupBy("item_id")
        .agg(latest.alias("last"), F.min("collected_at").alias("first_seen"))
        .select("item_id", "last.*", "first_seen")
        .where(F.col("condition") == condition)
    )
    matches = listings.join(searches, "category").where(
        "contains(lower(title), lower(term))"
    )
    newest_first = [F.desc("first_seen"), "item_id"]
    return (
        top_per_group(
            matches, ["category", "term"], newest_first, MAX_RESULTS_PER_SEARCH
        )
        .where("rank <= wanted")
        .select("category", "term", "rank", "item_id", "title", "price", "first_seen")
    )


def sample_by_category_quota(
    observations: DataFrame,
    terms: DataFrame,
    per_category: int = 100,
    condition: str = "New",
) -> DataFrame:
    """Run `find_newest_matches` with each category's quota split evenly across its search terms."""
    term_count = F.count("*").over(Window.partitionBy("category"))
    searches = terms.distinct().withColumn("wanted", F.floor(per_category / term_count))
    return find_newest_matches(observations, searches, condition)


def limit_to_quota(
    results: DataFrame, searches: DataFrame, per_category: int
) -> DataFrame:
    """Keep the first `results` for each day and search term, in response order, up to the quota.

    A category's daily quota is split evenly across its `searches` (`partition_date`, `category`,
    `search_term`), rounded down and capped at `MAX_RESULTS_PER_SEARCH`.
    """
    keys = ["partition_date", "category"]
    term_quota = F.floor(per_category / F.count_distinct("search_term"))
    quotas = searches.groupBy(keys).agg(term_quota.alias("wanted"))
    response_order = ["response_id", "position"]
    ranked = top_per_group(
        results, [*keys, "search_term"], response_order, MAX_RESULTS_PER_SEARCH
    )
    return ranked.join(quotas, keys).where("rank <= wanted").select(results.columns)
