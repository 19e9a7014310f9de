"""Tests for the physical plan properties that the queries rely on to scale."""

from __future__ import annotations

import re

import pytest

from shelftick import DayRange
from shelftick.catalogue import discover_queries
from shelftick.storage.tables import RAW_PRODUCTS
from tests.rows import REFERENCE_DATE


@pytest.fixture
def plan_of(spark, generated_dir, capsys):
    def explain_query(name: str) -> str:
        discover_queries()[name](spark, str(generated_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "latest_products",
        "latest_stocks",
        "top_movers",
        "issues_per_severity_head",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["product_issues", "issue_messages", "record_type_issues"]
)
def test_rules_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not [
        op
        for op in extract_operators(plan_of(name))
        if re.search("Exchange|Python", op)
    ]


def test_payload_is_parsed_once_per_data_type(plan_of):
    assert (
        len(
            re.findall(
                r"from_json\([^\n]{0,80}VariantType", plan_of("record_type_issues")
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "quality_monitor_replay",
        "quote_coverage_gaps",
        "quotes_with_recommendation",
    ],
)
def test_plan_has_no_cross_join_or_single_partition(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(name))


def test_day_filter_prunes_partitions(warehouse, capsys):
    DayRange.single(REFERENCE_DATE).select(warehouse.read(RAW_PRODUCTS)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*partition_date#\d+ >= 2025-10-30", plan)
