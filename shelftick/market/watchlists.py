"""Tracked company lookups. The table is unbounded, so Spark chooses join strategies by size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum market caps for the large and medium buckets.
LARGE_CAP = 200_000_000_000
MEDIUM_CAP = 10_000_000_000


def get_tracked_companies(tracked: DataFrame) -> DataFrame:
    """Return one `company_name` and `watchlist` per symbol, preferring the tech watchlist entry."""
    entry = F.struct(
        (F.col("watchlist") == "tech").alias("wins"), "watchlist", "company_name"
    )
    return (
        tracked.groupBy("symbol")
        .agg(F.max(entry).alias("entry"))
        .select("symbol", "entry.company_name", "entry.watchlist")
    )


def with_tracked_name(df: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add `tracked_name`, which is null for symbols that are not on any watchlist."""
    names = get_tracked_companies(tracked).selectExpr(
        "symbol", "company_name AS tracked_name"
    )
    return df.join(names, "symbol", "left")


def with_company_name(
    df: DataFrame, tracked: DataFrame, *fallback_cols: str
) -> DataFrame:
    """Add `company_name` after `symbol`, coalescing the tracked name, fallbacks and symbol."""
    other_cols = [name for name in df.columns if name not in ("symbol", *fallback_cols)]
    company_name = F.coalesce("tracked_name", *fallback_cols, "symbol").alias(
        "company_name"
    )
    return with_tracked_name(df, tracked).select("symbol", company_name, *other_cols)


def filter_tracked(df: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the rows whose symbol is on any watchlist."""
    return df.join(tracked, "symbol", "left_semi")


def competitors(tracked: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Return each tracked company's type, and its latest quote's sector and market cap bucket."""
    market_cap = F.col("market_cap")
    market_cap_bucket = (
        F.when(market_cap >= LARGE_CAP, "large")
        .when(market_cap >= MEDIUM_CAP, "medium")
        .when(market_cap.isNotNull(), "small")
    )
    return (
        get_tracked_companies(tracked)
        .join(latest_quotes.select("symbol", "sector", "market_cap"), "symbol", "left")
        .select(
            "symbol",
            "company_name",
            F.col("sector").alias("category"),
            market_cap_bucket.alias("market_cap_bucket"),
            F.col("watchlist").alias("competitor_type"),
        )
    )
