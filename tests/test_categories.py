"""Test quotas and failure handling when collecting selected categories."""

from __future__ import annotations

import pyarrow.parquet as pq

from shelftick import Feeds
from shelftick.cli import main
from shelftick.plans.categories import collect_categories, summarize_stored_products
from shelftick.storage import tables
from tests.compare import assert_same_rows
from tests.rows import REFERENCE_DATE, create_feed_table, item, response, write_feeds


def test_category_quota_is_split_across_search_terms(spark, warehouse, tmp_path):
    def make_response(item_count: int, **columns) -> dict:
        return response(*(item() for _ in range(item_count)), **columns)

    responses = [
        make_response(100),
        make_response(100),
        make_response(5, search_term="tv"),
        make_response(230, category="Toys"),
    ]
    terms = [
        {"category": "Electronics", "term": term} for term in ("lamp", "radio", "radio")
    ]
    feeds_dir = write_feeds(
        tmp_path / "feeds", search_responses=responses, search_terms=terms
    )
    path_args = ["--feeds", str(feeds_dir), "--warehouse", str(warehouse.location)]
    command = [
        "collect-categories",
        "Electronics",
        "Toys",
        "--products-per-category",
        "452",
    ]
    assert main([*command, *path_args], spark) == 0
    summary_df = summarize_stored_products(warehouse).select(
        "category", "raw_rows", "valid_rows"
    )
    assert_same_rows(
        summary_df, [("Electronics", 150 + 5, 150 + 5), ("Toys", 200, 200)]
    )


def test_failed_category_keeps_existing_rows_and_does_not_block_others(
    spark, warehouse, tmp_path
):
    categories = ["Electronics", "Fashion", "Sports"]
    old_responses = [response(item(title="Old"), category=name) for name in categories]
    feeds = Feeds(
        spark, write_feeds(tmp_path / "earlier", search_responses=old_responses)
    )
    assert collect_categories(feeds, warehouse, categories) == []

    new_responses = [response(item(title="New"), category=name) for name in categories]
    new_responses[1]["body"] = '{"errors": [{"code": 503}]}'
    responses_dir = tmp_path / "later" / "search_responses.parquet"
    pq.write_to_dataset(
        create_feed_table("search_responses", new_responses),
        responses_dir,
        ["category"],
    )
    # Simulate a corrupt Parquet file in the Sports partition.
    next(responses_dir.glob("category=Sports/*")).write_text("damaged")
    failures = collect_categories(
        Feeds(spark, responses_dir.parent), warehouse, categories
    )

    assert [failure[:2] for failure in failures] == [
        ("Fashion", REFERENCE_DATE),
        ("Sports", None),
    ]
    for table in tables.RAW_PRODUCTS, tables.VALIDATED_PRODUCTS:
        titles_df = warehouse.read(table).select("category", "title")
        assert_same_rows(
            titles_df, [("Electronics", "New"), ("Fashion", "Old"), ("Sports", "Old")]
        )
    assert warehouse.read(tables.COLLECTION_AUDIT).first().reasons == [
        ("service_error", 1)
    ]
    assert warehouse.read(tables.DAILY_SUMMARIES).first().products_collected == 3
