"""Summaries of stock quotes by day, sector and watchlist."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftick.functions.numbers import mean
from shelftick.functions.text import has_text
from shelftick.market.watchlists import filter_tracked
from shelftick.operators.ranking import latest_per_key, top_per_group

QUOTE_ORDER = ("collected_at", "quote_id")
TOP_MOVERS_COUNT = 3


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per symbol, dropping quotes without a symbol."""
    return latest_per_key(quotes.where(has_text("symbol")), ["symbol"], QUOTE_ORDER)


def get_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per symbol and partition date, dropping quotes without a symbol."""
    quotes_with_symbol = quotes.where(has_text("symbol"))
    return latest_per_key(quotes_with_symbol, ["symbol", "partition_date"], QUOTE_ORDER)


def compute_market_metrics(
    quotes: DataFrame, tracked: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute market breadth and top movers for each non-empty group.

    `quotes` must have one row per symbol within each group.
    """
    watchlist_flags = tracked.groupBy("symbol").agg(
        F.expr("bool_or(watchlist = 'ecommerce') AS is_ecommerce"),
        F.expr("bool_or(watchlist = 'tech') AS is_tech"),
    )
    return (
        quotes.join(watchlist_flags, "symbol", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("total_companies"),
            F.count_if("is_ecommerce").alias("ecommerce_companies"),
            F.count_if("is_tech").alias("tech_companies"),
            mean("day_change_percent").alias("avg_day_change_percent"),
            *_mover_counts(),
            _symbol_with_min("-day_change_percent").alias("highest_gainer_symbol"),
            F.max("day_change_percent").alias("highest_gainer_change"),
            _symbol_with_min("day_change_percent").alias("biggest_loser_symbol"),
            F.min("day_change_percent").alias("biggest_loser_change"),
            _symbol_with_min("-1 - volume").alias("most_active_symbol"),
            F.sum("volume").alias("total_volume"),
            F.max("collected_at").alias("collected_at"),
        )
        .where("total_companies > 0")
    )


def compute_daily_market_metrics(quotes: DataFrame, tracked: DataFrame) -> DataFrame:
    """Apply `compute_market_metrics` to the closing quotes of each partition date."""
    return compute_market_metrics(get_closing_quotes(quotes), tracked, "partition_date")


def compute_sector_metrics(latest_quotes: DataFrame) -> DataFrame:
    """Aggregate `latest_quotes` by sector, sorted by mean change in descending order."""
    return (
        latest_quotes.where("sector IS NOT NULL")
        .groupBy("sector")
        .agg(
            F.count("*").alias("company_count"),
            mean("day_change_percent").alias("avg_change_percent"),
            *_mover_counts(),
            mean("current_price").alias("avg_price"),
            F.try_sum("market_cap").alias("total_market_cap"),
            F.max("collected_at").alias("last_updated"),
        )
        .orderBy(F.desc_nulls_last("avg_change_percent"), "sector")
    )


def get_sector_members(latest_quotes: DataFrame) -> DataFrame:
    """Return each named sector with its sorted list of symbols.

    The collected list is required output and has only one short entry per company, not per quote.
    Market caps are summed exactly as decimals; the total is null if it overflows a bigint.
    """
    total_cap_sql = "coalesce(sum(CAST(market_cap AS decimal(19,0))), 0)"
    return (
        latest_quotes.where("sector != ''")
        .groupBy("sector")
        .agg(
            F.sort_array(F.collect_list("symbol")).alias("companies"),
            F.count("*").alias("company_count"),
            mean("day_change_percent").alias("avg_change"),
            F.expr(f"try_cast({total_cap_sql} AS bigint) AS total_market_cap"),
        )
    )


def compute_watchlist_metrics(quotes: DataFrame, tracked: DataFrame) -> DataFrame:
    """Aggregate closing quotes by day and watchlist; symbols on no watchlist are `untracked`."""
    memberships = tracked.select("symbol", "watchlist").distinct()
    return (
        get_closing_quotes(quotes)
        .join(memberships, "symbol", "left")
        .fillna({"watchlist": "untracked"})
        .groupBy("partition_date", "watchlist")
        .agg(
            F.count("*").alias("company_count"),
            mean("day_change_percent").alias("avg_change_percent"),
            *_mover_counts(),
            F.try_sum("market_cap").alias("total_market_cap"),
            F.sum("volume").alias("total_volume"),
        )
    )


def get_top_movers(quotes: DataFrame, top_n: int = TOP_MOVERS_COUNT) -> DataFrame:
    """Return each day's `top_n` quotes by highest (`gainer`) and lowest (`loser`) change."""
    candidates = quotes.where("day_change_percent IS NOT NULL").selectExpr(
        "partition_date",
        "explode(array('gainer', 'loser')) AS direction",
        "symbol",
        "day_change_percent",
    )
    sort_key = F.expr(
        "IF(direction = 'gainer', -day_change_percent, day_change_percent)"
    )
    group_cols = ["partition_date", "direction"]
    return top_per_group(candidates, group_cols, [sort_key, "symbol"], top_n).select(
        *group_cols, "rank", "symbol", "day_change_percent"
    )


def find_coverage_gaps(
    quotes: DataFrame, tracked: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find gaps in each tracked symbol's daily quotes from `start_date` to `end_date`, inclusive.

    Gaps are derived from consecutive quote dates, which avoids building a date spine per symbol.
    """
    tracked_quotes = filter_tracked(
        quotes.where(F.col("partition_date").between(start_date, end_date)), tracked
    )
    sentinel_date = F.lit(end_date + timedelta(days=1))
    # A sentinel row on the day after the range captures trailing gaps and symbols with no quotes.
    symbol_dates = tracked_quotes.select("symbol", "partition_date").union(
        tracked.select("symbol", sentinel_date)
    )
    # There is at most one distinct row per symbol and day, which bounds the window partition size.
    previous_date = F.lag("partition_date").over(
        Window.partitionBy("symbol").orderBy("partition_date")
    )
    return (
        symbol_dates.distinct()
        .select(
            "symbol",
            F.coalesce(F.date_add(previous_date, 1), F.lit(start_date)).alias(
                "gap_start"
            ),
            F.date_sub("partition_date", 1).alias("gap_end"),
        )
        .withColumn("missed_days", F.datediff("gap_end", "gap_start") + 1)
        .where("missed_days > 0")
    )


def _mover_counts() -> list[Column]:
    return [
        F.expr("count_if(day_change_percent > 0) AS positive_movers"),
        F.expr("count_if(day_change_percent < 0) AS negative_movers"),
    ]


def _symbol_with_min(metric_sql: str) -> Column:
    """Return the symbol with the lowest non-null `metric_sql`; ties go to the smallest symbol."""
    return F.expr(
        f"min(IF(({metric_sql}) IS NULL, NULL, struct({metric_sql}, symbol))).symbol"
    )
