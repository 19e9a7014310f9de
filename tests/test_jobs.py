"""Tests for batch job outputs, reporting, failure recovery and reruns."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from shelftick import DayRange, Feeds, Settings, Warehouse
from shelftick.plans import health, queries, retention, validation
from shelftick.plans.backfill import backfill, read_load_log
from shelftick.plans.collection import collect_days
from shelftick.plans.datasets import PRODUCTS
from shelftick.plans.market_data import collect_market_data
from shelftick.quality.checks import WATCH_RATIO
from shelftick.quality.monitor import check_quality
from shelftick.sources.feeds import FEED_SCHEMAS
from shelftick.storage import tables
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import (
    REFERENCE_DATE,
    REFERENCE_NOON,
    make_bar_row,
    make_fetch_row,
    create_feed_df,
    item,
    make_time_columns,
    product,
    quote,
    report,
    response,
    write_feeds,
)

COLLECTION_TABLES = (
    tables.RAW_PRODUCTS,
    tables.RAW_STOCK_DATA,
    tables.LISTING_REJECTS,
    tables.SKIPPED_FETCHES,
    tables.VALIDATED_PRODUCTS,
    tables.VALIDATED_STOCK_DATA,
    tables.DATA_QUALITY_METRICS,
    tables.MARKET_SUMMARY,
    tables.DAILY_SUMMARIES,
)


def sizes(warehouse) -> list[int]:
    return [warehouse.read(table).count() for table in COLLECTION_TABLES]


@pytest.fixture
def service_feeds(spark, tmp_path) -> Feeds:
    """Return two days of API responses; the second has an invalid listing and malformed input."""
    mixed_response = response(item(), item(title=" "), item(price={"value": "n/a"}))
    rows_by_feed = {
        "search_responses": [
            response(item(), **make_time_columns(1)),
            mixed_response,
            mixed_response,
        ],
        "company_info": [
            make_fetch_row(**make_time_columns(1)),
            make_fetch_row({"previousClose": 8}),
            make_fetch_row(info="{"),
        ],
        "price_bars": [make_bar_row(2, 9), make_bar_row(1, 10)],
    }
    return Feeds(spark, write_feeds(tmp_path / "feeds", **rows_by_feed))


def test_collection_retry_populates_all_tables_after_failure(
    warehouse, service_feeds, caplog
):
    caplog.set_level(logging.INFO, "shelftick")
    with patch("shelftick.plans.validation.file_reports", side_effect=OSError):
        with pytest.raises(OSError):
            collect_days(service_feeds, warehouse)
    collect_days(service_feeds, warehouse)

    assert sizes(warehouse) == [3, 2, 1, 1, 2, 2, 4, 2, 2]
    assert "product_data scored only 50.00 on 2025-10-30" in caplog.messages
    assert "Skipped 1 as bad_price; see table listing_rejects" in caplog.messages
    assert any(
        "raw_stock_data for 2025-10-30: 1 rows" in message
        for message in caplog.messages
    )
    assert '"n/a"' in warehouse.read(tables.LISTING_REJECTS).first().raw_text
    summary = (
        DayRange.single(REFERENCE_DATE)
        .select(warehouse.read(tables.MARKET_SUMMARY))
        .first()
    )
    assert (summary.highest_gainer_symbol, summary.highest_gainer_change) == ("AAA", 25)


def test_collection_rerun_overwrites_previous_output_for_day(
    warehouse, service_feeds, tmp_path
):
    collect_days(service_feeds, warehouse)
    corrected_dir = write_feeds(tmp_path / "corrected", search_responses=[response()])
    collect_days(
        Feeds(warehouse.spark, corrected_dir),
        warehouse,
        DayRange.single(REFERENCE_DATE),
    )
    assert sizes(warehouse) == [1, 1, 0, 0, 1, 1, 3, 1, 2]
    for table in tables.DATA_QUALITY_METRICS, tables.COLLECTION_AUDIT:
        batches_df = warehouse.read_days(table, [REFERENCE_DATE]).select(
            "source", "total_records"
        )
        assert_same_rows(batches_df, [("product_data", 0)])


def test_late_first_run_audits_each_batch_without_staleness_warnings(
    spark, service_feeds, tmp_path
):
    warehouse = Warehouse(
        spark, tmp_path / "tables", now=REFERENCE_NOON + timedelta(days=90)
    )
    collect_days(service_feeds, warehouse, DayRange.single(REFERENCE_DATE))
    audit_df = warehouse.read(tables.COLLECTION_AUDIT)
    assert_same_rows(
        audit_df.drop("partition_date", "report", "created_at"),
        [
            ("product_data", 1, 2, 1, 1, [("bad_price", 1), ("title:required", 1)]),
            ("stock_data", 1, 1, 1, 0, [("malformed_info", 1)]),
        ],
    )
    assert not any("24 hours old" in row.report for row in audit_df.collect())


def test_collection_filters_by_category(warehouse, service_feeds):
    collect_days(service_feeds, warehouse, categories=["Fashion"])
    assert sizes(warehouse) == [0, 2, 0, 1, 0, 2, 4, 2, 2]


def test_monitor_and_retention_use_latest_days_of_bulk_load(spark, warehouse):
    rows = [
        product(price=days_ago and 5, **make_time_columns(days_ago))
        for days_ago in range(120)
    ]
    validation.report_quality(
        warehouse, PRODUCTS.rules, create_feed_df(spark, "raw_products", rows)
    )
    check = check_quality(warehouse.read(tables.DATA_QUALITY_METRICS), warehouse.now())
    assert check.outcome == "issues_found"
    retention.trim_quality_history(warehouse)
    retained_df = warehouse.read(tables.DATA_QUALITY_METRICS).select("partition_date")
    assert_same_rows(
        retained_df,
        [(REFERENCE_DATE - timedelta(days=days_ago),) for days_ago in range(100)],
    )


def test_validated_and_quarantined_rows_reconcile_with_input(
    spark, warehouse, awkward_dir
):
    raw_df = Feeds(spark, awkward_dir).read("raw_products")
    dataset = PRODUCTS.with_rules(WATCH_RATIO)
    validation.validate(warehouse, dataset, raw_df)
    validation.quarantine(warehouse, dataset.rules, raw_df)
    valid_df = warehouse.read(dataset.validated)
    rejected_df = warehouse.read(tables.QUARANTINE)
    assert_same_rows(
        valid_df.select(raw_df.columns).union(rejected_df.select(raw_df.columns)),
        raw_df,
    )
    assert {row.validation_timestamp for row in valid_df.collect()} == {warehouse.now()}
    assert ["watch_count:watch_ratio"] in [row.reasons for row in rejected_df.collect()]


def test_backfill_skips_completed_days_and_reloads_partial_days(
    spark, warehouse, tmp_path
):
    rows = [product(**make_time_columns(days_ago)) for days_ago in (3, 2, 2, 1, 0)]
    feeds_dir = write_feeds(
        tmp_path / "feeds", raw_products=rows, raw_stock_data=[quote()]
    )
    feeds = Feeds(spark, feeds_dir)
    assert (
        backfill(feeds, warehouse, DayRange(last=REFERENCE_DATE - timedelta(days=3)))
        == 1
    )
    completed_files = set(warehouse.read(tables.RAW_PRODUCTS).inputFiles())
    warehouse.append(
        tables.RAW_PRODUCTS, create_feed_df(spark, "raw_products", rows[1:2])
    )

    assert backfill(feeds, warehouse, days_per_step=2) == 3
    assert backfill(feeds, warehouse) == 0
    stored_df = warehouse.read(tables.RAW_PRODUCTS)
    assert completed_files < set(stored_df.inputFiles())
    expected_df = health.compute_control_totals(feeds.read("raw_products"), PRODUCTS)
    assert_same_rows(health.compute_control_totals(stored_df, PRODUCTS), expected_df)
    load_log = (
        read_load_log(warehouse).orderBy("table_name", "partition_date").collect()
    )
    assert [(e.run_no, e.row_count) for e in load_log] == [
        (1, 1),
        (2, 2),
        (2, 1),
        (2, 1),
        (2, 1),
    ]


def test_empty_backfill_increments_run_number(spark, warehouse, tmp_path):
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", raw_products=[product()]))
    backfill(feeds, warehouse, DayRange(last=REFERENCE_DATE - timedelta(days=1)))
    backfill(feeds, warehouse)
    assert [entry.run_no for entry in read_load_log(warehouse).collect()] == [2]


def test_market_data_summary_matches_stored_quotes(spark, warehouse, awkward_dir):
    collect_market_data(Feeds(spark, awkward_dir), warehouse)
    quotes = warehouse.read(tables.CURRENT_QUOTES).collect()
    (summary,) = warehouse.read(tables.CURRENT_MARKET_SUMMARY).collect()
    assert sorted(row.symbol for row in quotes) == ["AAA", "BBB"]
    assert summary.total_companies == 2
    assert (summary.ecommerce_companies, summary.tech_companies) == (2, 1)
    assert summary.total_volume == sum(row.volume for row in quotes)


def test_market_data_aggregates_selected_symbols_by_sector(spark, warehouse, tmp_path):
    fetches = [
        make_fetch_row({"sector": "Retail", "marketCap": 7}, symbol=symbol)
        for symbol in ("A", "B", "C")
    ]
    bars = [
        make_bar_row(days_ago, 10, symbol=symbol)
        for symbol in ("A", "B", "C")
        for days_ago in (1, 9)
    ]
    feeds = Feeds(
        spark, write_feeds(tmp_path / "feeds", company_info=fetches, price_bars=bars)
    )
    collect_market_data(feeds, warehouse, symbols=["A", "B"], period="5d")
    (retail,) = warehouse.read(tables.CURRENT_SECTORS).collect()
    assert (retail.sector, retail.company_count, retail.total_market_cap) == (
        "Retail",
        2,
        14,
    )
    assert warehouse.read(tables.HISTORICAL_BARS).count() == 2
    collect_market_data(feeds, warehouse, symbols=["C"])
    sectors_df = warehouse.read(tables.CURRENT_SECTORS).drop("created_at")
    assert_same_rows(sectors_df, [("Retail", ["C"], 1, 0.0, 7)])


@pytest.mark.parametrize("feeds", ["generated_dir", "empty_dir"])
def test_table_stats(spark, request, feeds):
    feeds_dir = request.getfixturevalue(feeds)
    expected = [("competitors", None, None, None, True)]
    with connect_duckdb(feeds_dir) as connection:
        for name in FEED_SCHEMAS:
            view = connection.view(name)
            latest_expr = "max(created_at)" if "created_at" in view.columns else "NULL"
            row_count, latest_update = view.aggregate(
                f"count(*), {latest_expr}"
            ).fetchall()[0]
            expected.append((name, row_count, view.columns, latest_update, False))
    assert_same_rows(queries.table_stats(spark, str(feeds_dir)), expected)


def test_table_stats_report_column_types_and_read_errors(spark, tmp_path):
    feeds = Feeds(spark, write_feeds(tmp_path))
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("damaged")
    stats_df = health.compute_table_stats(
        spark, ["broken", "search_terms"], feeds.read_as_delivered
    )
    corrupt_stats, terms_stats = stats_df.collect()
    assert corrupt_stats.failed and corrupt_stats.error
    assert (terms_stats.column_types, terms_stats.error) == (["string", "string"], None)


def test_table_becomes_stale_at_exactly_24_hours(spark):
    load_times = {
        "fresh": REFERENCE_NOON + timedelta(microseconds=1),
        "stale": REFERENCE_NOON,
    }
    existing_tables = {
        name: create_feed_df(spark, "raw_products", [product(created_at=ts)])
        for name, ts in load_times.items()
    }
    freshness_df = health.check_freshness(
        spark, existing_tables, datetime(2025, 10, 31, 12)
    )
    expected = [("fresh", 24, True, "healthy"), ("stale", 24, False, "healthy")]
    assert_same_rows(freshness_df.drop("last_update"), expected)
    assert health.get_warehouse_status({}) == "initializing"


def test_settings_and_day_ranges():
    assert Settings.for_environment("staging").retention_days == 30
    assert Settings.for_environment("production").retention_days == 90
    with pytest.raises(ValueError, match="Unknown environment"):
        Settings.for_environment("prod")
    with pytest.raises(ValueError, match="after the last day"):
        DayRange(REFERENCE_DATE, REFERENCE_DATE - timedelta(days=1))
