"""Test that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shelftick.listings import estimates, queries
from shelftick.sql_twins import load_sql_equivalent
from tests.compare import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module", params=["awkward", "empty", "large"])
def folder(request, awkward_dir, empty_dir, data_root) -> str:
    folders = {"awkward": awkward_dir, "empty": empty_dir, "large": data_root / "sf0.1"}
    return str(folders[request.param])


def query_valid_products(folder: str, columns: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({load_sql_equivalent('valid_products')})"
        ).fetchall()


def test_approx_category_reach(spark, folder):
    ids_by_group = defaultdict(list)
    for category, day, *ids in query_valid_products(
        folder, "category, partition_date, item_id, seller"
    ):
        for period in (str(day - timedelta(days=day.weekday())), "all"):
            ids_by_group[category, period].append(ids)
    rows = queries.approx_category_reach(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(ids)) for key, ids in ids_by_group.items()
    )
    for row in rows:
        for estimate, values in zip(
            row[3:], zip(*ids_by_group[row[:2]], strict=True), strict=True
        ):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_price_quantiles(spark, folder):
    prices = defaultdict(list)
    for *group, price in sorted(
        query_valid_products(folder, "category, upper(currency), price")
    ):
        prices[tuple(group)].append(price)
    rows = queries.approx_price_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(p)) for key, p in prices.items()
    )
    for row in rows:
        sorted_prices = prices[row[:2]]
        assert list(row[3:]) == sorted(row[3:])
        for percentile, price in zip(estimates.PRICE_PERCENTILES, row[3:], strict=True):
            lower_rank = bisect_left(sorted_prices, price)
            upper_rank = bisect_right(sorted_prices, price)
            assert lower_rank < upper_rank
            assert 100 * lower_rank <= (percentile + 1) * len(sorted_prices)
            assert 100 * upper_rank >= (percentile - 1) * len(sorted_prices)


def test_approx_top_sellers(spark, folder):
    counts_by_category = defaultdict(Counter)
    for category, seller in query_valid_products(folder, "category, seller"):
        counts_by_category[category].update([] if seller is None else [seller])
    rows = sorted(queries.approx_top_sellers(spark, folder).collect())
    assert len(rows) == sum(
        min(len(exact_counts), 5) for exact_counts in counts_by_category.values()
    )
    for category, exact_counts in counts_by_category.items():
        top_rows, error_bound = [
            row for row in rows if row.category == category
        ], exact_counts.total() / 1000
        assert [row.rank for row in top_rows] == list(
            range(1, min(len(exact_counts), 5) + 1)
        )
        omitted_counts = [
            exact_counts[seller]
            for seller in set(exact_counts) - {row.seller for row in top_rows}
        ]
        for row in top_rows:
            assert abs(row.approx_count - exact_counts[row.seller]) <= error_bound
            assert (
                max(omitted_counts, default=0)
                <= exact_counts[row.seller] + 2 * error_bound
            )


def test_top_sellers_are_padded_in_single_scan_when_too_few_heavy_hitters(
    spark, capsys
):
    seller_expr = "string(least(id, 2000)) AS seller"
    listings_df = spark.range(3000).selectExpr("'Toys' AS category", seller_expr)
    top_sellers_df = estimates.estimate_top_sellers(listings_df, count=3, tracked=10)
    assert (
        top_sellers_df.select("seller").distinct().count()
        == top_sellers_df.count()
        == 3
    )
    top_sellers_df.explain()
    assert capsys.readouterr().out.count("Range (") == 1
    assert_same_rows(top_sellers_df.where("rank = 1").select("seller"), [("2000",)])
