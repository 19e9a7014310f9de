"""Daily collection job that loads service responses into raw, validated and summary tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shelftick.config import ALL_DAYS, DayRange, Settings
from shelftick.plans.dashboard import build_daily_digests, compute_daily_metrics
from shelftick.plans.datasets import PRODUCTS, STOCKS, Dataset
from shelftick.plans.ingestion import ingest_fetches, ingest_replies
from shelftick.plans.summaries import store_daily_summaries
from shelftick.plans.validation import validate_and_explain
from shelftick.session import run_concurrently
from shelftick.sources.feeds import Feeds
from shelftick.storage.tables import DAILY_DIGESTS
from shelftick.storage.warehouse import Warehouse, days_of


def collect_days(
    feeds: Feeds,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
    quality_threshold: float = Settings.quality_threshold,
    categories: Sequence[str] | None = None,
    products: Dataset = PRODUCTS,
    stocks: Dataset = STOCKS,
) -> None:
    """Run the collection job for the `days` that have a response from either service.

    All days are processed together. Each step overwrites only those days in its table and reads
    only the previous step's stored output, so an interrupted job is safe to rerun.
    Listings are extracted from the responses for `categories` (all by default). Existing listings
    from other categories or sources are preserved and included in the daily metrics.

    In addition to raw and validated rows, the job writes rejected rows with their reasons, quality
    metrics and audit records per batch, and a flat summary and nested digest per day. Timestamps
    are validated against the end of their load day, so counts do not depend on when the job runs.
    """
    products, stocks = products.at_day_end(), stocks.at_day_end()
    responses_df = days.select(feeds.read("search_responses"))
    fetches_df = days.select(feeds.read("company_info"))
    bars_df = feeds.read("price_bars")
    tracked_df = feeds.read("tracked_symbols")
    search_days, fetch_days = run_concurrently(
        warehouse.spark, partial(days_of, responses_df), partial(days_of, fetches_df)
    )
    run_days = search_days | fetch_days
    run_concurrently(
        warehouse.spark,
        partial(ingest_replies, warehouse, responses_df, run_days, categories),
        partial(ingest_fetches, warehouse, fetches_df, bars_df, tracked_df, run_days),
    )

    raw = {
        dataset: warehouse.read_days(dataset.raw, run_days)
        for dataset in (products, stocks)
    }
    response_days = {products: search_days, stocks: fetch_days}
    run_concurrently(
        warehouse.spark,
        partial(
            validate_and_explain,
            warehouse,
            raw,
            quality_threshold,
            run_days,
            response_days,
        ),
        partial(summarise_days, warehouse, raw, run_days),
    )


def summarise_days(
    warehouse: Warehouse, raw: Mapping[Dataset, DataFrame], days: Collection[date]
) -> None:
    """Write the summary and digest for each of `days`. `raw` must list products before quotes."""
    summary_args = (*raw.values(), *(dataset.rules for dataset in raw), days)
    run_concurrently(
        warehouse.spark,
        lambda: store_daily_summaries(warehouse, compute_daily_metrics(*summary_args)),
        lambda: warehouse.replace(DAILY_DIGESTS, build_daily_digests(*summary_args)),
    )
