"""Ingest selected listing categories while preserving other products in the warehouse."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.config import ALL_DAYS, DayRange, Settings
from shelftick.functions.text import sql_list, sql_text
from shelftick.listings.search import limit_to_quota
from shelftick.operators.frames import union_all
from shelftick.plans.collection import summarise_days
from shelftick.plans.datasets import PRODUCTS, STOCKS, Dataset
from shelftick.plans.ingestion import store_replies
from shelftick.plans.validation import validate_and_explain
from shelftick.session import SPARK_EXCEPTIONS, describe_failure, run_concurrently
from shelftick.sources import replies
from shelftick.sources.feeds import Feeds
from shelftick.storage.scratch import staged
from shelftick.storage.tables import DATA_QUALITY_METRICS
from shelftick.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

ALL_RESPONSES_FAILED_MESSAGE = "every reply is an error or unreadable"


class CategoryOutcome(NamedTuple):
    """Ingestion result for a category on one day, or on all days if `day` is None."""

    category: str
    day: date | None
    error: str | None


def collect_categories(
    feeds: Feeds,
    warehouse: Warehouse,
    categories: Collection[str],
    days: DayRange = ALL_DAYS,
    products_per_category: int | None = None,
    quality_threshold: float = Settings.quality_threshold,
    products: Dataset = PRODUCTS,
    stocks: Dataset = STOCKS,
) -> list[CategoryOutcome]:
    """Overwrite the listings for `categories` on `days` and return the failed outcomes.

    A category's listings for a day are overwritten only if it has a successful response that day.
    If all its responses are errors or unreadable, its existing rows are kept and the remaining
    categories are still processed. Unselected categories and shop offers are always preserved.
    `products_per_category` is a daily quota.

    Validated products, metrics, audit records and summaries for `days` are then recomputed from all
    stored rows for those days, so categories can be collected in any order with the same result.
    """
    if products_per_category is not None and products_per_category < 0:
        raise ValueError("The number of products per category cannot be negative")
    outcomes = _ingest_with_fallback(
        feeds, warehouse, sorted(set(categories)), days, products_per_category
    )
    failures = [outcome for outcome in outcomes if outcome.error]
    for category, day, error in failures:
        logger.error(
            "%s keeps its stored listings of %s: %s", category, day or "all days", error
        )

    products = products.at_day_end()
    response_days = {outcome.day for outcome in outcomes if outcome.day}
    run_days = response_days | {
        day for day in warehouse.days(products.raw) if day in days
    }
    raw = {
        dataset: warehouse.read_days(dataset.raw, run_days)
        for dataset in (products, stocks)
    }
    validation_args = (
        {products: raw[products]},
        quality_threshold,
        run_days,
        {products: response_days},
    )
    run_concurrently(
        warehouse.spark,
        partial(validate_and_explain, warehouse, *validation_args),
        partial(summarise_days, warehouse, raw, run_days),
    )
    return failures


def summarize_stored_products(warehouse: Warehouse) -> DataFrame:
    """Aggregate raw and valid products by day, origin and category, with the daily quality score.

    The origin is `listing` for rows from the search service and `shop` for rows with no record id.
    """
    group_cols = ["partition_date", "origin", "category"]

    def select_with_group_cols(df: DataFrame, value_expr: str) -> DataFrame:
        origin_expr = "IF(record_id IS NULL, 'shop', 'listing') AS origin"
        return df.selectExpr(
            group_cols[0], origin_expr, "coalesce(category, '') AS category", value_expr
        )

    raw_df = select_with_group_cols(warehouse.read(PRODUCTS.raw), "true AS is_raw")
    valid_df = select_with_group_cols(
        warehouse.read(PRODUCTS.validated).where("landing_id IS NULL"), "price"
    )
    metrics_df = warehouse.read(DATA_QUALITY_METRICS).where(
        F.col("filed_by") == PRODUCTS.rules.source
    )
    return (
        union_all([raw_df, valid_df])
        .groupBy(group_cols)
        .agg(
            F.count("is_raw").alias("raw_rows"),
            F.count("price").alias("valid_rows"),
            F.expr("coalesce(sum(price), 0) AS valid_price_sum"),
        )
        .join(
            metrics_df.select("partition_date", "quality_score"),
            "partition_date",
            "left",
        )
    )


def _ingest_with_fallback(
    feeds: Feeds,
    warehouse: Warehouse,
    categories: list[str],
    days: DayRange,
    quota: int | None,
) -> list[CategoryOutcome]:
    """Ingest all `categories` in one pass, retrying each individually if that fails."""
    try:
        return _ingest(feeds, warehouse, categories, days, quota) if categories else []
    except SPARK_EXCEPTIONS as exc:
        if len(categories) == 1:
            return [CategoryOutcome(categories[0], None, describe_failure(exc))]
    retry_results = (
        _ingest_with_fallback(feeds, warehouse, [name], days, quota)
        for name in categories
    )
    return [outcome for outcomes in retry_results for outcome in outcomes]


def _ingest(
    feeds: Feeds,
    warehouse: Warehouse,
    categories: list[str],
    days: DayRange,
    quota: int | None,
) -> list[CategoryOutcome]:
    responses_df = feeds.read("search_responses").where(
        F.col("category").isin(categories)
    )
    with staged(replies.parse_responses(days.select(responses_df))) as parsed_df:
        error = F.when(
            F.expr(f"bool_and({replies.IS_FAILED_CALL})"), ALL_RESPONSES_FAILED_MESSAGE
        )
        # Safe to collect: there is only one row per selected category and day.
        outcome_rows = (
            parsed_df.groupBy("category", "partition_date").agg(error).collect()
        )
        outcomes = [CategoryOutcome(*row) for row in sorted(outcome_rows)]
        listings_df = parsed_df.where(replies.IS_LISTING)
        if quota is not None:
            listings_df = limit_to_quota(
                listings_df, _get_search_terms(feeds, parsed_df), quota
            )
        store_replies(
            warehouse,
            replies.extract_listings(listings_df),
            replies.extract_rejects(parsed_df),
            days={outcome.day for outcome in outcomes},
            replaced_listings=_matches_outcomes(
                outcome for outcome in outcomes if not outcome.error
            ),
            replaced_rejects=_matches_outcomes(outcomes),
        )
    return outcomes


def _get_search_terms(feeds: Feeds, parsed_df: DataFrame) -> DataFrame:
    """Return the queried and configured search terms for each day and category."""
    queried_df = parsed_df.select(
        "partition_date", "category", "search_term"
    ).distinct()
    if not feeds.exists("search_terms"):
        return queried_df
    configured_df = feeds.read("search_terms").withColumnRenamed("term", "search_term")
    return queried_df.unionByName(
        queried_df.drop("search_term").distinct().join(configured_df, "category")
    )


def _matches_outcomes(outcomes: Iterable[CategoryOutcome]) -> Column:
    """Build a predicate that matches the category and day of any of `outcomes`."""
    days_by_category = defaultdict(list)
    for outcome in outcomes:
        days_by_category[outcome.category].append(str(outcome.day))
    predicates = (
        F.expr(
            f"category = {sql_text(name)} AND string(partition_date) IN ({sql_list(days)})"
        )
        for name, days in days_by_category.items()
    )
    return reduce(or_, predicates, F.lit(False))
