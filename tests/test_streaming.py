"""Test that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shelftick import Feeds, Warehouse
from shelftick.sql_twins import load_sql_equivalent
from shelftick.storage import tables
from shelftick.streaming import ingestion, queries, summaries
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import deliver, item, product, response, write_feeds

STREAMED_FEEDS = ("raw_products", "raw_stock_data", "search_responses")


def fail_after_write(method_name: str, table_name: str):
    """Patch a warehouse write to succeed and then raise, simulating a crash before batch commit."""
    original_write = getattr(Warehouse, method_name)

    def write_and_fail(warehouse, table, *args):
        original_write(warehouse, table, *args)
        if table.name == table_name:
            raise OSError("stopped for the test")

    return patch.object(Warehouse, method_name, write_and_fail)


def test_response_ingestion_writes_exactly_once(spark, warehouse, tmp_path):
    feeds_dir = tmp_path / "feeds"

    def run_ingestion():
        responses_df = Feeds(spark, feeds_dir).stream(
            "search_responses", files_per_batch=1
        )
        ingestion.start_reply_ingestion(warehouse, responses_df).awaitTermination()

    mixed_response = response(item(), item(title=""), item(price={"value": "n/a"}))
    deliver(feeds_dir, "search_responses", [mixed_response, response(body=None)])
    failure_patch = fail_after_write("append", "validated_products")
    with failure_patch, pytest.raises(StreamingQueryException):
        run_ingestion()
    deliver(feeds_dir, "search_responses", [response(item(), item())])
    deliver(feeds_dir, "search_responses", [mixed_response])
    run_ingestion()

    output_tables = (
        tables.VALIDATED_PRODUCTS,
        tables.QUARANTINE,
        tables.LISTING_REJECTS,
    )
    assert [warehouse.read(table).count() for table in output_tables] == [3, 1, 2]
    metrics_df = warehouse.read(tables.DATA_QUALITY_METRICS)
    actual_df = metrics_df.select("total_records", "quality_score", "critical_issues")
    assert_same_rows(actual_df, [(4, 75, 1)])


def test_subsequent_valid_rows_clear_quality_alert(spark, warehouse, tmp_path):
    feeds = Feeds(
        spark, write_feeds(tmp_path / "feeds", raw_products=[product(price=0)])
    )

    def run_and_count_alerts() -> int:
        streams = feeds.stream("raw_products"), feeds.stream("raw_stock_data")
        summaries.start_quality_alerts(warehouse, *streams).awaitTermination()
        return warehouse.read(summaries.QUALITY_ALERTS).count()

    assert run_and_count_alerts() == 1
    deliver(feeds.folder, "raw_products", [product()] * 9)
    assert run_and_count_alerts() == 0


def test_dedup_logs_count_of_rows_with_missing_keys(spark, warehouse, tmp_path, caplog):
    rows = [product(), product(item_id=" "), product(collected_at=None)]
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", raw_products=rows))
    ingestion.start_sighting_dedup(
        warehouse, feeds.stream("raw_products")
    ).awaitTermination()
    assert "Left out 2 sightings without an item id or a time" in caplog.messages


def test_batch_and_streaming_reads_support_date_partitioned_feeds(
    spark, awkward_dir, tmp_path
):
    for feed_name in ("raw_products", "raw_stock_data"):
        feed_df = Feeds(spark, awkward_dir).read(feed_name)
        feed_df.write.partitionBy("partition_date").parquet(
            Feeds(spark, tmp_path).path(feed_name)
        )
        assert_same_rows(Feeds(spark, tmp_path).read(feed_name), feed_df)
    summary_df = queries.stream_daily_summary(spark, str(tmp_path))
    assert_matches_sql(
        summary_df, load_sql_equivalent("stream_daily_summary"), awkward_dir
    )
