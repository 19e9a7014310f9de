from __future__ import annotations

import logging
from datetime import timedelta
from decimal import Decimal

import pytest

from shelftick.quality import landed as loose
from shelftick.quality import monitor, reports
from shelftick.quality.checks import PRODUCT_RULES, STOCK_RULES, WATCH_RATIO, get_rules
from shelftick.quality.own_rules import (
    pandas_rule,
    safe_cast,
    python_rule,
    safe_divide,
    sql_rule,
)
from shelftick.quality.rules import Rule, Severity
from tests.rows import (
    REFERENCE_NOON,
    create_feed_df,
    make_landing_row,
    product,
    quote,
    report,
)


def test_issues_and_report_for_valid_and_invalid_products(spark):
    # The HTML markup is synthetic test data.
    invalid_row = product(
        item_id="", title="Phone<script>x</script>", price=-50, currency="XXX"
    )
    df = create_feed_df(spark, "raw_products", [product(), invalid_row])
    issues_df = PRODUCT_RULES.issues(df, "partition_date")
    assert issues_df.orderBy("finding").select(
        "field", "rule", "severity", "value"
    ).collect() == [
        ("item_id", "required", "critical", ""),
        ("item_id", "string_length", "warning", ""),
        ("item_id", "alphanumeric", "warning", ""),
        ("title", "no_html", "warning", invalid_row["title"]),
        ("price", "positive_number", "error", "-50.00"),
        ("price", "reasonable_price", "warning", "-50.00"),
        ("currency", "currency_code", "warning", "XXX"),
    ]
    metrics_df = reports.batch_reports(df, PRODUCT_RULES)
    (report_row,) = reports.format_reports(
        metrics_df, issues_df, REFERENCE_NOON, shown=2
    ).collect()
    assert report_row.report.splitlines() == [
        "Data Quality Report - product_data",
        "=" * 50,
        "Generated: 2025-10-30 12:00:00",
        "Quality Score: 50.0%",
        "Total Records: 2",
        "Valid Records: 1",
        "Invalid Records: 1",
        "",
        "Validation Issues:",
        "-" * 30,
        "",
        "WARNING (5):",
        "  - item_id: Field 'item_id' length (0) outside range 1-50",
        "  - item_id: Field 'item_id' should contain only alphanumeric characters, hyphens, and"
        " underscores",
        "  ... and 3 more",
        "",
        "ERROR (1):",
        "  - price: Field 'price' must be a positive number",
        "",
        "CRITICAL (1):",
        "  - item_id: Required field 'item_id' is missing or empty",
    ]


def test_future_timestamp_check_applies_only_to_products(spark):
    future_fields = {"collected_at": REFERENCE_NOON + timedelta(hours=1)}
    assert (
        PRODUCT_RULES.issues(
            create_feed_df(spark, "raw_products", [product(**future_fields)])
        ).count()
        == 1
    )
    assert (
        STOCK_RULES.issues(
            create_feed_df(spark, "raw_stock_data", [quote(**future_fields)])
        ).count()
        == 0
    )


def test_threshold_applies_to_the_unrounded_score(spark):
    rows = [product()] * 18999 + [product(price=0)] * 1000
    (metrics,) = reports.batch_reports(
        create_feed_df(spark, "raw_products", rows), PRODUCT_RULES
    ).collect()
    assert (metrics.quality_score, metrics.below_threshold) == (Decimal("95.00"), True)


def test_unknown_data_type_raises():
    with pytest.raises(ValueError, match="Unknown data type: review"):
        get_rules("review")


def test_custom_rules_do_not_mutate_built_in_rules(spark):
    domestic_rule = Rule(
        "location", "domestic", Severity.ERROR, "location = 'US'", "'Not domestic'"
    )
    df = create_feed_df(
        spark,
        "raw_products",
        [product(location=location) for location in ("US", "DE", None)],
    )
    assert get_rules("product", domestic_rule).valid(df).count() == 2
    assert get_rules("product").valid(df).count() == 3


def test_rule_evaluation_error_invalidates_row(spark):
    rules = get_rules("product", WATCH_RATIO)
    df = create_feed_df(
        spark, "raw_products", [product(view_count=n, watch_count=1) for n in (0, 2, 9)]
    )
    assert sorted(
        (i.severity, i.rule_failed, i.message) for i in rules.issues(df).collect()
    ) == [
        ("error", True, "Validation error: division by zero"),
        ("info", False, "1 watchers are many for 2 views"),
    ]
    assert [row.view_count for row in rules.valid(df).collect()] == [2, 9]
    assert [row.reasons for row in rules.rejected(df).collect()] == [
        ["watch_count:watch_ratio"]
    ]


def test_failed_division_or_cast_is_reported_as_issue(spark):
    safe_exprs = {
        "each": safe_divide("price", "view_count"),
        "zone": safe_cast("location", "int"),
    }
    rule = sql_rule(
        "price",
        "own",
        Severity.INFO,
        "{each} < {zone}",
        "'Zone ' || {zone}",
        **safe_exprs,
    )
    cases = [(0, "7"), (5, "US"), (5, "7"), (5, "3"), (None, None)]
    df = create_feed_df(
        spark,
        "raw_products",
        [product(view_count=n, location=location) for n, location in cases],
    )
    rules = get_rules("product", rule)
    assert [
        issue.message for issue in rules.issues(df).orderBy("row_id").collect()
    ] == [
        "Validation error: division by zero",
        "Validation error: location is not a valid int",
        "Zone 3",
    ]
    assert [
        (row.view_count, row.location) for row in rules.valid(df).collect()
    ] == cases[2:]


@pytest.mark.parametrize(
    "holds", ["a / b < 1", "a DIV b = 1", "CAST (a AS int) > 1", "a::int > 1"]
)
def test_rule_with_unsafe_division_or_cast_is_rejected(holds):
    with pytest.raises(ValueError, match="could stop the job"):
        get_rules("product", Rule("a", "risky", Severity.INFO, holds, "'No'"))
    get_rules(
        "product",
        Rule("a", "safe", Severity.INFO, f"try_cast(a AS int) = '{holds}'", "'%'"),
    )


def test_pandas_rule_isolates_errors_to_failing_rows(spark):
    def check_distant_zones(zones):
        return (zones.astype(int) > 5).map({True: "Far away"})

    rules = get_rules(
        "product",
        pandas_rule(spark, "location", "far", Severity.INFO, check_distant_zones),
    )
    df = create_feed_df(
        spark,
        "raw_products",
        [product(location=location) for location in ("1", "US", "9", "2", "3")],
    )
    error_issue, zone_issue = rules.issues(df.coalesce(1)).orderBy("row_id").collect()
    assert (error_issue.value, error_issue.severity) == ("US", "error")
    assert (zone_issue.value, zone_issue.message) == ("9", "Far away")
    assert error_issue.message.startswith("Validation error: invalid literal")


def test_python_rule_exception_is_reported_as_issue(spark):
    def check_low_volume(volume, avg_volume):
        return "Thin trading" if volume / avg_volume < 0.1 else None

    rule = python_rule(
        spark, "volume", "thin", Severity.INFO, check_low_volume, reads=["avg_volume"]
    )
    rules = get_rules("stock", rule)
    df = create_feed_df(
        spark, "raw_stock_data", [quote(avg_volume=n) for n in (0, 100, 5000)]
    )
    assert sorted(
        (i.rule, i.severity, i.message) for i in rules.issues(df).collect()
    ) == [
        ("thin", "error", "Validation error: division by zero"),
        ("thin", "info", "Thin trading"),
    ]
    (metrics,) = reports.batch_reports(df, rules).collect()
    assert (metrics.valid_records, metrics.error_issues, metrics.info_issues) == (
        2,
        1,
        1,
    )


def test_landed_records_get_type_checks_before_standard_rules(spark, caplog):
    listing = {
        "item_id": 7,
        "title": "<b>",
        "price": " -2 ",
        "currency": 978,
        "category": "Sports",
    }
    stock = {"symbol": 5, "current_price": "n/a", "currency": "USD", "volume": -0.5}
    stock |= {"day_change_percent": "61.5", "collected_at": "2025-10-01 00:00:00"}
    # The malformed payload is synthetic test data.
    records = [
        make_landing_row("product", listing),
        make_landing_row("stock", stock),
        make_landing_row("stock", "{"),
    ]
    records.append(make_landing_row("review", {}))
    df = create_feed_df(spark, "landed_records", records)
    issues = loose.find_landed_issues(df).orderBy("landing_id", "finding").collect()
    assert [issue.message for issue in issues] == [
        "Field 'item_id' should be a string",
        "Field 'title' contains HTML tags",
        "Field 'price' must be a positive number",
        "Price $-2.00 seems unusually low",
        "Unknown currency code: 978",
        "Required field 'collected_at' is missing or empty",
        "Field 'current_price' must be a valid number",
        "Daily change of 61.50% seems extreme",
        "Timestamp is more than 24 hours old",
        "Payload is not a JSON object",
    ]
    assert loose.report_unknown_types(df) == 1
    assert [record.levelno for record in caplog.records] == [logging.ERROR]


@pytest.mark.parametrize(
    ("scores", "outcome"),
    [
        ([], "no_metrics"),
        ([90, 100], "within_range"),
        ([95, 89.99], "issues_found"),
        ([10, *[95] * 10], "within_range"),
    ],
)
def test_monitor_outcomes(spark, scores, outcome):
    df = create_feed_df(
        spark, "quality_log", [report(quality_score=score) for score in scores]
    )
    check = monitor.check_quality(df, REFERENCE_NOON)
    assert check.outcome == outcome
    assert check.reports.count() == min(len(scores), 10)
