"""Factories for synthetic feed rows. Defaults are valid, and any column can be overridden."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelftick.schemas import to_ddl
from shelftick.sources.feeds import FEED_SCHEMAS

REFERENCE_DATE = date(2025, 10, 30)
REFERENCE_NOON = datetime(2025, 10, 30, 12)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_id_counter = count(1)


def make_time_columns(days_before: int) -> dict:
    """Return collection and load time columns for noon, `days_before` days before `REFERENCE_DATE`."""
    timestamp = REFERENCE_NOON - timedelta(days=days_before)
    return {
        "collected_at": timestamp,
        "partition_date": timestamp.date(),
        "created_at": timestamp,
    }


def product(**columns) -> dict:
    record_id = next(_id_counter)
    return {
        "record_id": record_id,
        "item_id": f"L{record_id}",
        "title": f"W{record_id * 7919:x}",
        "price": 25,
        "currency": "USD",
        "condition": "New",
        "category": "Electronics",
        "seller": "corner_shop",
        "location": "US",
        **make_time_columns(0),
        **columns,
    }


def quote(**columns) -> dict:
    return {
        "quote_id": next(_id_counter),
        "symbol": "AAA",
        "current_price": 10,
        "currency": "USD",
        "market_cap": 5_000_000,
        "day_change_percent": 1,
        "volume": 100,
        "sector": "Retail",
        **make_time_columns(0),
        **columns,
    }


def item(**keys) -> dict:
    return {
        "itemId": f"L{next(_id_counter)}",
        "title": "Desk lamp",
        "price": {"value": "9.50"},
        **keys,
    }


def response(*items, **columns) -> dict:
    return {
        "response_id": next(_id_counter),
        "category": "Electronics",
        "search_term": "lamp",
        "body": json.dumps({"itemSummaries": items}),
        **make_time_columns(0),
        **columns,
    }


def make_fetch_row(company_info: dict | None = None, **columns) -> dict:
    info_json = json.dumps(company_info or {})
    return {
        "fetch_id": next(_id_counter),
        "symbol": "AAA",
        "info": info_json,
        **make_time_columns(0),
        **columns,
    }


def make_bar_row(days_before: int, close: float | None, **columns) -> dict:
    bar_time = datetime(
        REFERENCE_DATE.year, REFERENCE_DATE.month, REFERENCE_DATE.day
    ) - timedelta(days=days_before)
    price_columns = (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "adj_close",
    )
    return {
        "symbol": "AAA",
        "bar_interval": "1d",
        "bar_time": bar_time,
        **dict.fromkeys(price_columns, close),
        "volume": 1000 + days_before,
        "fetched_at": bar_time + timedelta(hours=21),
        **columns,
    }


def report(**columns) -> dict:
    return {
        "report_id": next(_id_counter),
        "source": "main_feed",
        "partition_date": REFERENCE_DATE,
        "total_records": 100,
        "valid_records": 97,
        "invalid_records": 3,
        "quality_score": 97,
        "critical_issues": 1,
        "error_issues": 2,
        "warning_issues": 3,
        "info_issues": 4,
        "generated_at": REFERENCE_NOON,
        "created_at": REFERENCE_NOON,
        **columns,
    }


def make_landing_row(
    data_type: str | None, payload: dict | str | None, batch_id: int = 1
) -> dict:
    return {
        "landing_id": next(_id_counter),
        "batch_id": batch_id,
        "data_type": data_type,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "landed_at": REFERENCE_NOON,
    }


def create_feed_table(feed_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the feed's schema. Extra keys are ignored; missing ones are null."""
    columns = {}
    for column, data_type in FEED_SCHEMAS[feed_name].items():
        values = [row.get(column) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            precision, scale = map(
                int, data_type.removeprefix("decimal(").rstrip(")").split(",")
            )
            columns[column] = pa.array(values, pa.decimal128(precision, scale))
        else:
            columns[column] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def create_feed_df(spark: SparkSession, feed_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_feed_table(feed_name, rows), to_ddl(FEED_SCHEMAS[feed_name])
    )


def deliver(folder: Path, feed_name: str, rows: list[dict]) -> None:
    """Append `rows` to a feed as a new Parquet file."""
    feed_dir = folder / f"{feed_name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_feed_table(feed_name, rows),
        feed_dir / f"delivery-{next(_id_counter)}.parquet",
    )


def write_feeds(folder: Path, **rows_by_feed: list[dict]) -> Path:
    """Write every feed to `folder`. Unspecified feeds are written with no rows."""
    for feed_name in FEED_SCHEMAS:
        deliver(folder, feed_name, rows_by_feed.get(feed_name, []))
    return folder
