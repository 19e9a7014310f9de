"""Market data job for selected companies: quotes, summary, sectors, earnings, ratings and bars."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.market import bars, facts, outlook
from shelftick.market.summaries import compute_market_metrics, get_sector_members
from shelftick.market.watchlists import filter_tracked, get_tracked_companies
from shelftick.operators.frames import create_report_df
from shelftick.operators.ranking import latest_per_key
from shelftick.session import run_concurrently
from shelftick.sources.feeds import Feeds
from shelftick.storage import tables
from shelftick.storage.warehouse import Warehouse


def store_bar_history(
    warehouse: Warehouse,
    price_bars: DataFrame,
    symbols: DataFrame,
    period: str = "1mo",
    interval: str = bars.DAILY,
) -> None:
    """Write the corrected price bars for `symbols` over the `period` ending now."""
    history_df = bars.get_bar_history(
        price_bars, symbols, warehouse.now(), period, interval
    )
    warehouse.replace(tables.HISTORICAL_BARS, history_df)


def select_companies(feeds: Feeds, symbols: Sequence[str] = ()) -> DataFrame:
    """Return watchlist entries for `symbols` (all by default), with nulls for untracked symbols."""
    tracked_df = feeds.read("tracked_symbols")
    if not symbols:
        return tracked_df
    requested_df = create_report_df(
        feeds.spark, [{"symbol": symbol} for symbol in set(symbols)], "symbol string"
    )
    return requested_df.join(
        tracked_df.where(F.col("symbol").isin(*symbols)), "symbol", "left"
    )


def collect_market_data(
    feeds: Feeds,
    warehouse: Warehouse,
    symbols: Sequence[str] = (),
    period: str = "1mo",
    interval: str = bars.DAILY,
) -> None:
    """Refresh the market data tables, deriving the summary and sectors from the stored quotes."""
    tracked_df = select_companies(feeds, symbols)
    price_bars_df = feeds.read("price_bars")
    fetches_df, earnings_df, ratings_df = (
        filter_tracked(feeds.read(name), tracked_df)
        for name in ("company_info", "earnings_dates", "analyst_ratings")
    )

    def store_quotes_and_summary() -> None:
        quotes_df = facts.select_quotes(
            facts.parse_fetches(fetches_df, price_bars_df, tracked_df)
        )
        latest_df = latest_per_key(quotes_df, ["symbol"], facts.FETCH_ORDER)
        warehouse.replace(tables.CURRENT_QUOTES, latest_df)
        stored_df = warehouse.read(tables.CURRENT_QUOTES)
        warehouse.replace(
            tables.CURRENT_MARKET_SUMMARY, compute_market_metrics(stored_df, tracked_df)
        )
        warehouse.replace(tables.CURRENT_SECTORS, get_sector_members(stored_df))

    calendar_df = outlook.get_next_earnings(earnings_df, tracked_df)
    recommendations_df = outlook.get_latest_ratings(ratings_df, tracked_df)
    run_concurrently(
        warehouse.spark,
        store_quotes_and_summary,
        partial(warehouse.replace, tables.EARNINGS_CALENDAR, calendar_df),
        partial(warehouse.replace, tables.RECOMMENDATIONS, recommendations_df),
        partial(
            store_bar_history, warehouse, price_bars_df, tracked_df, period, interval
        ),
    )


def market_data_overview(warehouse: Warehouse, tracked_df: DataFrame) -> DataFrame:
    """Return the last run's market data for each tracked company, with nulls for missing data."""
    market_dfs = [
        warehouse.read(tables.CURRENT_QUOTES).select(
            "symbol", "current_price", "day_change_percent"
        ),
        warehouse.read(tables.EARNINGS_CALENDAR).select(
            "symbol", "earnings_date", "eps_estimate"
        ),
        warehouse.read(tables.RECOMMENDATIONS).select("symbol", "firm", "to_grade"),
        warehouse.read(tables.HISTORICAL_BARS)
        .groupBy("symbol")
        .agg(F.count("*").alias("bar_count")),
    ]
    overview_df = get_tracked_companies(tracked_df).drop("watchlist")
    for market_df in market_dfs:
        overview_df = overview_df.join(market_df, "symbol", "left")
    return overview_df.fillna({"bar_count": 0})
