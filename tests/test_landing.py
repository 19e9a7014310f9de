"""Tests for loading loosely typed records: exact casts, quarantine, metrics and reloads."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from shelftick.cli import main
from shelftick.plans.datasets import PRODUCTS
from shelftick.plans.landing import load_landed, classify_records
from shelftick.plans.validation import validate
from shelftick.storage import tables
from tests.compare import assert_same_rows
from tests.rows import create_feed_df, make_landing_row, product, write_feeds

COMMON_FIELDS = {"currency": "USD", "collected_at": "2025-10-30 11:00:00.1234569"}
VALID_PAYLOADS = {
    "product": {
        "item_id": "L1",
        "title": "Lamp",
        "price": 5,
        "category": "Sports",
        **COMMON_FIELDS,
    },
    "stock": {"symbol": "AAA", "current_price": 5, **COMMON_FIELDS},
}


def make_row_with_raw_json(
    data_type: str, key: str, raw_json: str, batch_id: int = 1
) -> dict:
    """Build an otherwise valid record with `key` set to `raw_json` verbatim, keeping all digits."""
    payload = json.dumps({**VALID_PAYLOADS[data_type], key: "@"}).replace(
        '"@"', raw_json
    )
    return make_landing_row(data_type, payload, batch_id)


def test_values_are_cast_exactly_or_rejected(spark):
    cases = [
        ("product", "price", "1.005", "loaded", Decimal("1.01")),
        ("product", "price", "1.0049999999999999999e0", "loaded", Decimal("1.00")),
        ("product", "price", "1e-400", "loaded", 0),
        ("product", "price", '" 99999999.994 "', "loaded", Decimal("99999999.99")),
        ("product", "price", "99999999.995", "out_of_range", ["price:out_of_range"]),
        ("product", "price", "1e400", "out_of_range", ["price:out_of_range"]),
        ("product", "price", "-1e400", "invalid", ["price:positive_number"]),
        ("product", "price", '"n/a"', "invalid", ["price:numeric_type"]),
        ("product", "category", '{"b": 1, "a": [2.0]}', "loaded", '{"b":1,"a":[2.0]}'),
        ("product", "currency", "1e400", "loaded", "1e400"),
        ("product", "seller", "null", "loaded", None),
        ("stock", "symbol", "7205", "loaded", "7205"),
        ("stock", "volume", "-0.5", "loaded", 0),
        ("stock", "volume", "12.99999999999999999999999", "loaded", 12),
        ("stock", "volume", "1.25e1", "loaded", 12),
        ("stock", "volume", f'"{2**63 - 1}"', "loaded", 2**63 - 1),
        ("stock", "volume", str(2**63), "out_of_range", ["volume:out_of_range"]),
        ("stock", "market_cap", "0.4", "loaded", 0),
        ("stock", "market_cap", '"9007199254740992.5"', "loaded", 9007199254740993),
        ("stock", "day_change_percent", "-0.00005", "loaded", Decimal("-0.0001")),
    ]
    rows = [make_row_with_raw_json(*case[:3]) for case in cases]
    classified = (
        classify_records(create_feed_df(spark, "landed_records", rows))
        .orderBy("landing_id")
        .collect()
    )
    for (_, key, raw_json, outcome, expected), row in zip(
        cases, classified, strict=True
    ):
        actual = row[key] if outcome == "loaded" else row.reasons
        assert (row.outcome, actual) == (outcome, expected), raw_json
        assert row.collected_at == datetime(2025, 10, 30, 11, 0, 0, 123456)


def test_reload_overwrites_only_its_batch_and_validation_preserves_it(
    spark, warehouse, tmp_path, caplog
):
    def make_product_row(title: str, batch_id: int) -> dict:
        return make_row_with_raw_json("product", "title", f'"{title}"', batch_id)

    collected_df = create_feed_df(spark, "raw_products", [product(title="Collected")])
    validate(warehouse, PRODUCTS, collected_df)
    initial_rows = [
        make_product_row("Old", 1),
        make_product_row(" ", 1),
        make_product_row("Other", 2),
        make_landing_row("review", "{}", 2),
    ]
    load_landed(warehouse, create_feed_df(spark, "landed_records", initial_rows))
    assert "product_data scored only 50.00 in batch 1" in caplog.messages

    feeds_dir = write_feeds(
        tmp_path / "feeds",
        landed_records=[make_product_row("New", 1), make_product_row("Later", 3)],
    )
    path_args = ["--feeds", str(feeds_dir), "--warehouse", str(warehouse.location)]
    assert main(["load-landed", *path_args, "--batches", "1"], spark) == 0
    validate(warehouse, PRODUCTS, collected_df)
    assert_same_rows(
        warehouse.read(tables.VALIDATED_PRODUCTS).select(
            "title", "batch_id", "validation_score"
        ),
        [("Collected", None, 100), ("New", 1, 100), ("Other", 2, 100)],
    )
    assert_same_rows(
        warehouse.read(tables.LANDED_QUARANTINE).select(
            "outcome", "reasons", "payload"
        ),
        [("unknown_type", ["data_type:unknown_type"], "{}")],
    )
    metrics_df = warehouse.read(tables.DATA_QUALITY_METRICS).select(
        "batch_id", "total_records"
    )
    assert_same_rows(metrics_df, [(None, 1), (1, 1), (2, 1)])
