"""Generate any number of synthetic products and quotes for seeding an empty warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftick.functions.text import sql_list
from shelftick.functions.times import timestamp_literal_sql

SAMPLE_CATEGORIES = ("Electronics", "Computers", "Cell Phones")


def sample_products(
    spark: SparkSession, at: datetime, count: int = 50, seed: int = 0
) -> DataFrame:
    """Generate `count` valid listings collected at `at`, deterministically for a given seed."""
    category_index_sql = _random_int_sql(
        seed, "category", 0, len(SAMPLE_CATEGORIES) - 1
    )
    return spark.range(count).selectExpr(
        "id AS record_id",
        "format_string('SAMPLE_%03d', id) AS item_id",
        "concat('Sample Product ', id) AS title",
        f"{_random_int_sql(seed, 'price', 10_00, 1000_00)} * 0.01 AS price",
        f"array({sql_list(SAMPLE_CATEGORIES)})[{category_index_sql}] AS category",
        f"concat('Seller_', {_random_int_sql(seed, 'seller', 1, 10)}) AS seller",
        "'USA' AS location",
        *_collection_time_columns(at),
    )


def sample_quotes(
    spark: SparkSession, at: datetime, count: int = 5, seed: int = 0
) -> DataFrame:
    """Generate `count` valid quotes collected at `at`, one per synthetic company."""
    symbol_sql = "translate(format_string('%04d', id), '0123456789', 'ABCDEFGHIJ')"
    return spark.range(count).selectExpr(
        "id AS quote_id",
        f"{symbol_sql} AS symbol",
        f"concat({symbol_sql}, ' Inc') AS company_name",
        f"{_random_int_sql(seed, 'price', 100_00, 500_00)} * 0.01 AS current_price",
        f"{_random_int_sql(seed, 'change', -5_00, 5_00)} * 0.01 AS day_change_percent",
        f"{_random_int_sql(seed, 'volume', 1_000_000, 10_000_000)} AS volume",
        *_collection_time_columns(at),
    )


def _random_int_sql(seed: int, salt: str, min_value: int, max_value: int) -> str:
    """Return SQL that hashes the row's id into an inclusive range, independent of partitioning."""
    return f"({min_value} + pmod(xxhash64({seed}, '{salt}', id), {max_value - min_value + 1}))"


def _collection_time_columns(at: datetime) -> tuple[str, str]:
    return (
        f"{timestamp_literal_sql(at)} AS collected_at",
        f"date({timestamp_literal_sql(at)}) AS partition_date",
    )
