"""Input feeds: Parquet datasets that the collectors write to a shared directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelftick.schemas import (
    BAR_COLUMNS,
    CREATED_AT_COLUMN,
    EARNINGS_COLUMNS,
    LISTING_COLUMNS,
    QUOTE_COLUMNS,
    RATING_COLUMNS,
    Columns,
    to_ddl,
)
from shelftick.storage.folders import HadoopPath

FEED_SCHEMAS: dict[str, Columns] = {
    "raw_products": {"record_id": "bigint", **LISTING_COLUMNS, **CREATED_AT_COLUMN},
    "raw_stock_data": {"quote_id": "bigint", **QUOTE_COLUMNS, **CREATED_AT_COLUMN},
    "search_responses": {
        "response_id": "bigint",
        "category": "string",
        "search_term": "string",
        "body": "string",
        "collected_at": "timestamp_ntz",
        "partition_date": "date",
    },
    "search_terms": {"category": "string", "term": "string"},
    "scraped_products": {
        "id": "string",
        "source": "string",
        "title": "string",
        "price": "decimal(10,2)",
        "rating": "decimal(3,2)",
        "review_count": "int",
        "category": "string",
        "url": "string",
        "scraped_at": "timestamp_ntz",
        **CREATED_AT_COLUMN,
    },
    "price_bars": {**BAR_COLUMNS, "fetched_at": "timestamp_ntz"},
    "company_info": {
        "fetch_id": "bigint",
        "symbol": "string",
        "info": "string",
        "collected_at": "timestamp_ntz",
        "partition_date": "date",
    },
    "tracked_symbols": {
        "symbol": "string",
        "watchlist": "string",
        "company_name": "string",
    },
    "earnings_dates": {
        "symbol": "string",
        "fetched_at": "timestamp_ntz",
        "entry_no": "int",
        **EARNINGS_COLUMNS,
    },
    "analyst_ratings": {
        "symbol": "string",
        **RATING_COLUMNS,
        "fetched_at": "timestamp_ntz",
    },
    "landed_records": {
        "landing_id": "bigint",
        "batch_id": "bigint",
        "data_type": "string",
        "payload": "string",
        "landed_at": "timestamp_ntz",
    },
    "quality_log": {
        "report_id": "bigint",
        "source": "string",
        "partition_date": "date",
        "total_records": "int",
        "valid_records": "int",
        "invalid_records": "int",
        "quality_score": "decimal(5,2)",
        "critical_issues": "int",
        "error_issues": "int",
        "warning_issues": "int",
        "info_issues": "int",
        "generated_at": "timestamp_ntz",
        **CREATED_AT_COLUMN,
    },
}


@dataclass(frozen=True)
class Feeds:
    """Reader for a directory of feeds, each stored as a `NAME.parquet` file or subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the expected path of the feed."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether the feed's path exists."""
        return HadoopPath(self.spark, self.path(name)).exists()

    def read_as_delivered(self, name: str) -> DataFrame:
        """Read the feed with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the entire feed with its declared schema and column order."""
        df = self.spark.read.schema(to_ddl(FEED_SCHEMAS[name])).parquet(self.path(name))
        return _restore_column_order(df, name)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the feed as a file stream with its declared schema."""
        path = self.path(name)
        if HadoopPath(self.spark, path).is_file():
            # Spark can stream from a single file only if its path is a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(to_ddl(FEED_SCHEMAS[name]))
        df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        return _restore_column_order(df, name)


def _restore_column_order(df: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark moves partition columns to the end."""
    declared_cols = list(FEED_SCHEMAS[name])
    return df if df.columns == declared_cols else df.select(declared_cols)
