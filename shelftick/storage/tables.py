"""Warehouse table definitions: schemas, defaults, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame

from shelftick.functions.text import sql_text
from shelftick.functions.times import timestamp_literal_sql
from shelftick.schemas import (
    BAR_COLUMNS,
    CREATED_AT_COLUMN,
    EARNINGS_COLUMNS,
    LISTING_COLUMNS,
    QUOTE_COLUMNS,
    RATING_COLUMNS,
    UPDATED_AT_COLUMN,
    Columns,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    `sort_by` orders rows within each file so that Parquet statistics enable data skipping.
    `key` and `required` are the constraints verified by the integrity checks. `defaults` holds
    SQL expressions for columns that a load may omit.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ("partition_date",)
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame, loaded_at: datetime) -> DataFrame:
        """Cast `df` to the table schema by column name, filling missing columns with defaults."""
        input_columns = set(df.columns)
        if unknown_columns := input_columns - set(self.columns):
            raise ValueError(
                f"Table {self.name} has no columns {sorted(unknown_columns)}"
            )
        defaults = (
            dict.fromkeys(
                {**CREATED_AT_COLUMN, **UPDATED_AT_COLUMN},
                timestamp_literal_sql(loaded_at),
            )
            | self.defaults
        )
        exprs = {
            name: f"`{name}`" if name in input_columns else defaults.get(name, "NULL")
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


VALIDATION_COLUMNS = {
    "validation_score": "decimal(5,2)",
    "validation_timestamp": "timestamp_ntz",
}
# Lineage columns for validated rows from loosely typed landing data; null for all other rows.
BATCH_POSITION_COLUMNS = {"landing_id": "bigint", "batch_id": "bigint"}
RESPONSE_POSITION_COLUMNS = {"response_id": "bigint", "position": "int"}
DEFAULT_CURRENCY = {"currency": "'USD'"}
OTHER_FEEDS = "feeds"
ISSUE_COUNT_COLUMNS = (
    "critical_issues",
    "error_issues",
    "warning_issues",
    "info_issues",
)

RAW_PRODUCTS = Table(
    "raw_products",
    {
        "record_id": "bigint",
        **LISTING_COLUMNS,
        **CREATED_AT_COLUMN,
        **UPDATED_AT_COLUMN,
        **RESPONSE_POSITION_COLUMNS,
    },
    sort_by=("category", "price"),
    key=("item_id", "partition_date", "collected_at"),
    required=("item_id", "title", "price", "collected_at", "partition_date"),
    defaults=DEFAULT_CURRENCY,
)

RAW_STOCK_DATA = Table(
    "raw_stock_data",
    {"quote_id": "bigint", **QUOTE_COLUMNS, **CREATED_AT_COLUMN},
    sort_by=("symbol",),
    key=("symbol", "partition_date", "collected_at"),
    required=("symbol", "current_price", "collected_at", "partition_date"),
    defaults=DEFAULT_CURRENCY,
)

VALIDATED_PRODUCTS = replace(
    RAW_PRODUCTS,
    name="validated_products",
    columns={**RAW_PRODUCTS.columns, **VALIDATION_COLUMNS, **BATCH_POSITION_COLUMNS},
)

VALIDATED_STOCK_DATA = replace(
    RAW_STOCK_DATA,
    name="validated_stock_data",
    columns={**RAW_STOCK_DATA.columns, **VALIDATION_COLUMNS, **BATCH_POSITION_COLUMNS},
)

# `filed_by` partitions by writer, so writers never overwrite each other's reports.
# `report_week` lets the monitor find new reports regardless of the dates they cover.
# `batch_id` is set only for reports on landed batches; there can be many per day.
DATA_QUALITY_METRICS = Table(
    "data_quality_metrics",
    {
        "report_id": "bigint",
        "source": "string",
        "partition_date": "date",
        "total_records": "bigint",
        "valid_records": "bigint",
        "invalid_records": "bigint",
        "quality_score": "decimal(5,2)",
        **dict.fromkeys(ISSUE_COUNT_COLUMNS, "bigint"),
        "generated_at": "timestamp_ntz",
        **CREATED_AT_COLUMN,
        "batch_id": "bigint",
        "filed_by": "string",
        "report_week": "date",
    },
    partition_by=("filed_by", "report_week", "partition_date"),
    sort_by=("source",),
    key=("source", "partition_date", "generated_at"),
    required=(
        "source",
        "partition_date",
        "total_records",
        "valid_records",
        "invalid_records",
        "quality_score",
        "generated_at",
    ),
    defaults={
        **dict.fromkeys(ISSUE_COUNT_COLUMNS, "0"),
        "filed_by": sql_text(OTHER_FEEDS),
        "report_week": "trunc(coalesce(date(generated_at), partition_date), 'week')",
    },
)

MARKET_METRIC_COLUMNS = {
    "total_companies": "bigint",
    "ecommerce_companies": "bigint",
    "tech_companies": "bigint",
    "avg_day_change_percent": "double",
    "positive_movers": "bigint",
    "negative_movers": "bigint",
    "highest_gainer_symbol": "string",
    "highest_gainer_change": "decimal(8,4)",
    "biggest_loser_symbol": "string",
    "biggest_loser_change": "decimal(8,4)",
    "most_active_symbol": "string",
    "total_volume": "bigint",
}

MARKET_SUMMARY = Table(
    "market_summary",
    {
        "partition_date": "date",
        **MARKET_METRIC_COLUMNS,
        "collected_at": "timestamp_ntz",
        **CREATED_AT_COLUMN,
    },
    key=("partition_date",),
    required=("partition_date",),
)

DAILY_SUMMARIES = Table(
    "daily_summaries",
    {
        "partition_date": "date",
        "products_collected": "bigint",
        "avg_product_price": "double",
        "min_product_price": "decimal(10,2)",
        "max_product_price": "decimal(10,2)",
        "stocks_collected": "bigint",
        "avg_stock_price": "double",
        "avg_stock_change_percent": "double",
        "positive_stock_movers": "bigint",
        "negative_stock_movers": "bigint",
        "product_quality_score": "double",
        "stock_quality_score": "double",
        "overall_quality": "double",
        "generated_at": "timestamp_ntz",
        **CREATED_AT_COLUMN,
    },
    key=("partition_date",),
    required=("partition_date",),
)

PRICE_HISTORY = Table(
    "price_history",
    {
        "price_type": "string",
        "item_id": "string",
        "symbol": "string",
        "price": "decimal(12,4)",
        "currency": "string",
        "collected_at": "timestamp_ntz",
        "partition_date": "date",
        **CREATED_AT_COLUMN,
    },
    sort_by=("price_type", "item_id", "symbol"),
    required=("price", "collected_at", "partition_date"),
    defaults=DEFAULT_CURRENCY,
)

COMPETITORS = Table(
    "competitors",
    {
        "symbol": "string",
        "company_name": "string",
        "category": "string",
        "market_cap_bucket": "string",
        "is_direct_competitor": "boolean",
        "competitor_type": "string",
        **CREATED_AT_COLUMN,
        **UPDATED_AT_COLUMN,
    },
    partition_by=(),
    key=("company_name", "symbol"),
    required=("company_name",),
    defaults={"is_direct_competitor": "false"},
)

CORE_TABLES = (
    RAW_PRODUCTS,
    VALIDATED_PRODUCTS,
    RAW_STOCK_DATA,
    VALIDATED_STOCK_DATA,
    DATA_QUALITY_METRICS,
    MARKET_SUMMARY,
    DAILY_SUMMARIES,
    PRICE_HISTORY,
    COMPETITORS,
)

LISTING_REJECTS = Table(
    "listing_rejects",
    {
        **RESPONSE_POSITION_COLUMNS,
        "reason": "string",
        "item_id": "string",
        "category": "string",
        "search_term": "string",
        "partition_date": "date",
        "raw_text": "string",
        **CREATED_AT_COLUMN,
    },
    key=tuple(RESPONSE_POSITION_COLUMNS),
)

SKIPPED_FETCHES = Table(
    "skipped_fetches",
    {
        "fetch_id": "bigint",
        "symbol": "string",
        "reason": "string",
        "partition_date": "date",
        "raw_text": "string",
        **CREATED_AT_COLUMN,
    },
    key=("fetch_id",),
)

# Quarantined rows keep all their columns; columns specific to the other record type are null.
QUARANTINE = Table(
    "quarantine",
    {
        "source": "string",
        "row_id": "bigint",
        "entity": "string",
        "reasons": "array<string>",
        **RAW_PRODUCTS.columns,
        **RAW_STOCK_DATA.columns,
    },
    partition_by=("source", "partition_date"),
)

# Landed records that failed to load, with their raw payloads.
LANDED_QUARANTINE = Table(
    "landed_quarantine",
    {
        **BATCH_POSITION_COLUMNS,
        "data_type": "string",
        "outcome": "string",
        "reasons": "array<string>",
        "payload": "string",
        "landed_at": "timestamp_ntz",
        "partition_date": "date",
        **CREATED_AT_COLUMN,
    },
    key=("landing_id",),
)

# Record counts by outcome and reason for each source and day, plus the quality report as text.
COLLECTION_AUDIT = Table(
    "collection_audit",
    {
        "source": "string",
        "partition_date": "date",
        "skipped": "bigint",
        "total_records": "bigint",
        "valid_records": "bigint",
        "quarantined": "bigint",
        "reasons": "array<struct<reason string, row_count bigint>>",
        "report": "string",
        **CREATED_AT_COLUMN,
    },
    key=("source", "partition_date"),
)

_TOP_COUNTS_TYPE = "array<struct<name string, row_count bigint>>"
_MOVERS_TYPE = "array<struct<symbol string, day_change_percent decimal(8,4)>>"

DAILY_DIGESTS = Table(
    "daily_digests",
    {
        "partition_date": "date",
        "products": f"""struct<
            total_collected bigint, avg_price double,
            price_range struct<min decimal(10,2), max decimal(10,2)>,
            top_categories {_TOP_COUNTS_TYPE}, top_sellers {_TOP_COUNTS_TYPE}
        >""",
        "stocks": f"""struct<
            total_collected bigint, avg_price double, avg_change_percent double,
            positive_movers bigint, negative_movers bigint,
            top_gainers {_MOVERS_TYPE}, top_losers {_MOVERS_TYPE}
        >""",
        "data_quality": "struct<product_quality_score double, stock_quality_score double>",
        **CREATED_AT_COLUMN,
    },
    key=("partition_date",),
)

LOAD_LOG = Table(
    "load_log",
    {
        "table_name": "string",
        "partition_date": "date",
        "run_no": "int",
        "row_count": "bigint",
        "avg_price": "double",
        "avg_change_percent": "double",
        **CREATED_AT_COLUMN,
    },
    partition_by=(),
    key=("table_name", "partition_date"),
)

CURRENT_QUOTES = Table(
    "current_quotes",
    {"fetch_id": "bigint", **QUOTE_COLUMNS, **CREATED_AT_COLUMN},
    partition_by=(),
    key=("symbol",),
)

CURRENT_MARKET_SUMMARY = Table(
    "current_market_summary",
    {**MARKET_METRIC_COLUMNS, "collected_at": "timestamp_ntz", **CREATED_AT_COLUMN},
    partition_by=(),
)

CURRENT_SECTORS = Table(
    "current_sectors",
    {
        "sector": "string",
        "companies": "array<string>",
        "company_count": "bigint",
        "avg_change": "double",
        "total_market_cap": "bigint",
        **CREATED_AT_COLUMN,
    },
    partition_by=(),
    key=("sector",),
)

EARNINGS_CALENDAR = Table(
    "earnings_calendar",
    {
        "symbol": "string",
        "company_name": "string",
        **EARNINGS_COLUMNS,
        "fetched_at": "timestamp_ntz",
        **CREATED_AT_COLUMN,
    },
    partition_by=(),
    key=("symbol",),
)

RECOMMENDATIONS = Table(
    "recommendations",
    {
        "symbol": "string",
        "company_name": "string",
        **RATING_COLUMNS,
        **CREATED_AT_COLUMN,
    },
    partition_by=(),
    key=("symbol",),
)

HISTORICAL_BARS = Table(
    "historical_bars",
    {**BAR_COLUMNS, **CREATED_AT_COLUMN},
    partition_by=(),
    key=("symbol", "bar_time"),
)

RESPONSE_COUNT_COLUMNS = ("total_records", "valid_records", *ISSUE_COUNT_COLUMNS)

# One row per ingested response, with aggregates of its records.
INGESTED_REPLIES = Table(
    "ingested_replies",
    {
        "response_id": "bigint",
        "partition_date": "date",
        **dict.fromkeys(RESPONSE_COUNT_COLUMNS, "bigint"),
        "valid_price_sum": "decimal(20,2)",
        **CREATED_AT_COLUMN,
    },
    key=("response_id",),
)

UNIQUE_SIGHTINGS = Table(
    "unique_sightings",
    {
        "record_id": "bigint",
        **LISTING_COLUMNS,
        **CREATED_AT_COLUMN,
        "collected_on": "date",
    },
    partition_by=("collected_on",),
    key=("item_id", "collected_at"),
)

QUALITY_ALERTS = Table(
    "quality_alerts",
    {
        "source": "string",
        "window_start": "timestamp_ntz",
        "total_records": "bigint",
        "quality_score": "double",
        "critical_issues": "bigint",
        "error_issues": "bigint",
        **CREATED_AT_COLUMN,
    },
    partition_by=(),
    key=("source", "window_start"),
)

CATEGORY_SUMMARY = Table(
    "category_summary",
    {
        "category": "string",
        "product_count": "bigint",
        "avg_price": "double",
        "min_price": "decimal(10,2)",
        "max_price": "decimal(10,2)",
        "unique_sellers": "bigint",
        "last_updated": "timestamp_ntz",
        **CREATED_AT_COLUMN,
    },
    partition_by=(),
    key=("category",),
)

# Partial aggregates of current listings by bucket, category and seller, for the category summary.
CATEGORY_SHARES = Table(
    "category_shares",
    {
        "bucket": "int",
        "category": "string",
        "seller": "string",
        "listings": "bigint",
        "price_sum": "decimal(20,2)",
        "min_price": "decimal(10,2)",
        "max_price": "decimal(10,2)",
        "last_updated": "timestamp_ntz",
        **CREATED_AT_COLUMN,
    },
    partition_by=("bucket",),
)

# Tables created on demand, when a job first writes to them.
ADDITIONAL_TABLES = (
    LISTING_REJECTS,
    SKIPPED_FETCHES,
    QUARANTINE,
    LANDED_QUARANTINE,
    COLLECTION_AUDIT,
    DAILY_DIGESTS,
    LOAD_LOG,
    CURRENT_QUOTES,
    CURRENT_MARKET_SUMMARY,
    CURRENT_SECTORS,
    EARNINGS_CALENDAR,
    RECOMMENDATIONS,
    HISTORICAL_BARS,
    INGESTED_REPLIES,
    UNIQUE_SIGHTINGS,
    QUALITY_ALERTS,
    CATEGORY_SUMMARY,
    CATEGORY_SHARES,
)
