"""Tests for model accuracy on held-out listings and handling of insufficient training data."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest

from shelftick.models import queries
from shelftick.quality.checks import KNOWN_CATEGORIES
from shelftick.sql_twins import load_sql_equivalent
from tests.compare import assert_matches_sql
from tests.rows import make_fetch_row, make_time_columns, product, write_feeds


def test_classifier_accuracy_on_held_out_listings(spark, generated_dir):
    result_df = queries.category_classifier(spark, str(generated_dir))
    split_df = result_df.drop("predicted_category")
    assert_matches_sql(split_df, load_sql_equivalent("classifier_roles"), generated_dir)
    rows = result_df.collect()
    assert {row.predicted_category for row in rows} <= set(KNOWN_CATEGORIES)
    is_correct = [
        row.predicted_category == row.category for row in rows if row.role == "test"
    ]
    assert statistics.mean(is_correct) >= 0.85


def test_price_model_beats_median_baseline_on_held_out_listings(spark, generated_dir):
    rows = queries.expected_price_model(spark, str(generated_dir)).collect()
    median_price = statistics.median(
        float(row.price) for row in rows if row.role == "train"
    )
    held_out = [
        (float(row.price), row.expected_price) for row in rows if row.role == "test"
    ]
    model_error = statistics.median(
        abs(math.log(predicted / price)) for price, predicted in held_out
    )
    baseline_error = statistics.median(
        abs(math.log(median_price / price)) for price, _ in held_out
    )
    assert model_error <= 0.3 * baseline_error


def test_held_out_listings_do_not_leak_into_training(spark, tmp_path):
    rows = [product(record_id=1, title="搅拌机", category="Sports", price=10)]
    rows += [
        product(
            record_id=5 * n,
            title="Parka",
            category="Fashion",
            price=900,
            condition=None,
        )
        for n in range(1, 9)
    ]
    feeds_dir = str(write_feeds(tmp_path, raw_products=rows))
    category_predictions = queries.category_classifier(spark, feeds_dir).collect()
    assert {row.predicted_category for row in category_predictions} == {"Sports"}
    predicted_prices = [
        row.expected_price
        for row in queries.expected_price_model(spark, feeds_dir).collect()
    ]
    assert predicted_prices == pytest.approx([10] * 9)


def test_no_predictions_without_training_data(spark, tmp_path):
    feeds_dir = str(write_feeds(tmp_path, raw_products=[product(record_id=5)]))
    assert (
        queries.category_classifier(spark, feeds_dir).first().predicted_category is None
    )
    assert queries.expected_price_model(spark, feeds_dir).first().expected_price is None
    assert queries.competitor_peer_groups(spark, feeds_dir).collect() == []


def test_edge_case_listings_get_valid_predictions(spark, awkward_dir):
    category_predictions = queries.category_classifier(
        spark, str(awkward_dir)
    ).collect()
    assert {row.predicted_category for row in category_predictions} <= set(
        KNOWN_CATEGORIES
    )
    price_predictions = queries.expected_price_model(spark, str(awkward_dir)).collect()
    assert all(0 < row.expected_price < math.inf for row in price_predictions)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_companies_are_assigned_to_nearest_centroid(spark, data_root, scale):
    result_df = queries.competitor_peer_groups(spark, str(data_root / scale))
    assert_matches_sql(
        result_df.drop("peer_group"),
        load_sql_equivalent("peer_measures"),
        data_root / scale,
    )
    rows = result_df.collect()
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row.peer_group for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.98


@pytest.mark.parametrize(
    "margins", [[1], [1, 1, 2, 0.0, -0.0], [1e300, -1e300, 0], range(7)]
)
def test_no_empty_peer_groups_with_few_distinct_companies(spark, tmp_path, margins):
    constant_features = {"revenueGrowth": 0.1, "debtToEquity": 40}
    rows = [
        make_fetch_row(
            {"profitMargins": margin, **constant_features},
            symbol=f"S{n}",
            **make_time_columns(1),
        )
        for n, margin in enumerate(margins)
    ]
    rows.append(
        make_fetch_row({"profitMargins": "n/a", **constant_features}, symbol="S0")
    )
    result = queries.competitor_peer_groups(
        spark, str(write_feeds(tmp_path, company_info=rows))
    )
    result = sorted(result.collect())
    assert [row.profit_margin for row in result] == list(margins)
    assert {row.peer_group for row in result} == set(range(min(len(set(margins)), 5)))
    assert len({(row.profit_margin, row.peer_group) for row in result}) == len(
        set(margins)
    )
