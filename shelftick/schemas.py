"""Column names and types shared by the input feeds and the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

LISTING_COLUMNS = {
    "item_id": "string",
    "title": "string",
    "price": "decimal(10,2)",
    "currency": "string",
    "condition": "string",
    "category": "string",
    "seller": "string",
    "location": "string",
    "shipping_cost": "decimal(8,2)",
    "listing_type": "string",
    "end_time": "timestamp_ntz",
    "image_url": "string",
    "description": "string",
    "view_count": "int",
    "watch_count": "int",
    "collected_at": "timestamp_ntz",
    "partition_date": "date",
}

QUOTE_COLUMNS = {
    "symbol": "string",
    "company_name": "string",
    "current_price": "decimal(12,4)",
    "currency": "string",
    "market_cap": "bigint",
    "pe_ratio": "decimal(8,2)",
    "day_change": "decimal(12,4)",
    "day_change_percent": "decimal(8,4)",
    "volume": "bigint",
    "avg_volume": "bigint",
    "fifty_two_week_high": "decimal(12,4)",
    "fifty_two_week_low": "decimal(12,4)",
    "dividend_yield": "decimal(6,4)",
    "beta": "decimal(6,4)",
    "sector": "string",
    "industry": "string",
    "collected_at": "timestamp_ntz",
    "partition_date": "date",
}

BAR_COLUMNS = {
    "symbol": "string",
    "bar_interval": "string",
    "bar_time": "timestamp_ntz",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "adj_close": "double",
    "volume": "bigint",
}

RATING_COLUMNS = {
    "rated_at": "timestamp_ntz",
    "firm": "string",
    "action": "string",
    "from_grade": "string",
    "to_grade": "string",
}

EARNINGS_COLUMNS = {
    "earnings_date": "date",
    "eps_estimate": "double",
    "revenue_estimate": "bigint",
}

CREATED_AT_COLUMN = {"created_at": "timestamp_ntz"}
UPDATED_AT_COLUMN = {"updated_at": "timestamp_ntz"}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
