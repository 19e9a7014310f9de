"""Tests of named queries against their result contracts and SQL equivalents on four feed sets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelftick.catalogue import discover_queries
from shelftick.sql_twins import has_sql_equivalent, load_sql_equivalent
from tests.compare import RESULT_CONTRACTS, assert_matches_contract, assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture(
    scope="module", params=["awkward_dir", "empty_dir", "generated_dir", "odd_dir"]
)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def check_query(name, feeds_dir):
        result_df = QUERIES[name](spark.newSession(), str(feeds_dir))
        sql = has_sql_equivalent(name) and load_sql_equivalent(name)
        rows = (
            assert_matches_sql(result_df, sql, feeds_dir)
            if sql
            else result_df.collect()
        )
        if name in RESULT_CONTRACTS:
            assert_matches_contract(name, result_df, rows)

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
        and test.callspec.params["comparisons"] == request.param
    ]
    feeds_dir = request.getfixturevalue(request.param)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check_query, name, feeds_dir) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        (
            "sector_performance",
            lambda row: (row[2] is None, -(row.avg_change_percent or 0)),
        ),
    ],
)
def test_report_is_sorted(spark, awkward_dir, name, order):
    sort_keys = [order(row) for row in QUERIES[name](spark, str(awkward_dir)).collect()]
    assert len(set(sort_keys)) > 1
    assert sort_keys == sorted(sort_keys)
