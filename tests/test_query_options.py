"""Tests for options that the named queries leave at their defaults."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from shelftick.listings.search import sample_by_category_quota
from shelftick.market import bars
from shelftick.plans.datasets import PRODUCTS, STOCKS
from shelftick.sources.samples import sample_products, sample_quotes
from tests.compare import assert_same_rows
from tests.rows import REFERENCE_NOON, make_bar_row, create_feed_df, product

MIDNIGHT = datetime(2025, 10, 30)


@pytest.mark.parametrize(
    ("period", "count"), [("5d", 2), ("1mo", 3), ("ytd", 4), ("1y", 5), ("max", 6)]
)
def test_bar_history_filters_by_period(spark, period, count):
    rows = [make_bar_row(days_ago, 1.0) for days_ago in (0, 1, 5, 6, 200, 330, 900)]
    rows += [
        make_bar_row(1, 1.0, symbol="OTHER"),
        make_bar_row(1, 1.0, bar_interval="5m"),
    ]
    symbols_df = spark.createDataFrame([("AAA",), ("AAA",)], "symbol string")
    history_df = bars.get_bar_history(
        create_feed_df(spark, "price_bars", rows), symbols_df, MIDNIGHT, period
    )
    assert history_df.count() == count


def test_resample_supports_arbitrary_intervals(spark):
    rows = [
        make_bar_row(
            0,
            float(minute),
            bar_interval="1m",
            bar_time=MIDNIGHT + timedelta(minutes=minute),
        )
        for minute in (0, 1, 89, 90)
    ]
    resampled_df = bars.resample(
        create_feed_df(spark, "price_bars", rows), {"90m": "1m", "1d": "1m"}
    )
    assert_same_rows(
        resampled_df.select(
            "target_interval", "period_start", "open_price", "close_price"
        ),
        [
            ("90m", MIDNIGHT, 0.0, 89.0),
            ("90m", MIDNIGHT + timedelta(minutes=90), 90.0, 90.0),
            ("1d", MIDNIGHT, 0.0, 90.0),
        ],
    )


def test_unknown_period_or_interval_raises(spark):
    empty_df = create_feed_df(spark, "price_bars", [])
    with pytest.raises(ValueError, match="Unknown period"):
        bars.get_bar_history(empty_df, empty_df, MIDNIGHT, "0d")
    with pytest.raises(ValueError, match="Unknown interval"):
        bars.resample(empty_df, {"fortnight": "1d"})


@pytest.mark.parametrize(
    ("quota", "condition", "count"),
    [(1, "New", 0), (7, "New", 3), (900, "New", 200), (9, "Used", 1)],
)
def test_sampling_respects_quota_and_condition(spark, quota, condition, count):
    rows = [product(title="Brass LAMP") for _ in range(230)]
    rows.append(product(title="lamp", condition="Used"))
    terms = [
        {"category": "Electronics", "term": term}
        for term in ("Lamp", "kettle", "kettle")
    ]
    products_df = create_feed_df(spark, "raw_products", rows)
    terms = create_feed_df(spark, "search_terms", terms)
    assert (
        sample_by_category_quota(products_df, terms, quota, condition).count() == count
    )


@pytest.mark.parametrize(
    ("make", "dataset"), [(sample_products, PRODUCTS), (sample_quotes, STOCKS)]
)
def test_sample_data_is_valid_and_deterministic(spark, make, dataset):
    df = dataset.raw.conform(make(spark, REFERENCE_NOON, 300, seed=3), REFERENCE_NOON)
    assert df.select(dataset.rules.entity).distinct().count() == 300
    assert dataset.rules.issues(df).isEmpty()
    assert_same_rows(
        make(spark, REFERENCE_NOON, 300, seed=3),
        make(spark, REFERENCE_NOON, 300, seed=3),
    )
