"""Named data quality queries. Each takes a Spark session and the input feed directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from shelftick.config import COLLECTION_START, REPORT_TIME
from shelftick.operators.frames import union_all
from shelftick.quality import landed, monitor, reports
from shelftick.quality.checks import (
    OPTIONAL_PRODUCT_RULES,
    PRODUCT_RULES,
    STOCK_RULES,
    get_rules,
)
from shelftick.quality.rules import RuleSet
from shelftick.sources.feeds import Feeds


def _apply_to_both_sources(
    feeds: Feeds, transform: Callable[[DataFrame, RuleSet], DataFrame]
) -> DataFrame:
    products_df = transform(feeds.read("raw_products"), PRODUCT_RULES)
    return union_all(
        [products_df, transform(feeds.read("raw_stock_data"), STOCK_RULES)]
    )


def _find_daily_issues(rows: DataFrame, rules: RuleSet) -> DataFrame:
    return rules.issues(rows, "partition_date")


def _list_issues(rows: DataFrame, rules: RuleSet) -> DataFrame:
    return _find_daily_issues(rows, rules).selectExpr(
        f"row_id AS {rules.row_id}", "partition_date", "field", "rule", "severity"
    )


def product_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule violation in the raw products, with its severity."""
    return _list_issues(Feeds(spark, data_dir).read("raw_products"), PRODUCT_RULES)


def stock_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule violation in the raw quotes, with its severity."""
    return _list_issues(Feeds(spark, data_dir).read("raw_stock_data"), STOCK_RULES)


def issue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable message for every issue in the raw products and quotes."""
    issues_df = _apply_to_both_sources(Feeds(spark, data_dir), _find_daily_issues)
    return issues_df.select("source", "row_id", "field", "rule", "message")


def issues_per_severity_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten issues per batch and severity, with a count of those omitted."""
    sampled_df = reports.sample_issues_with_counts(
        _apply_to_both_sources(Feeds(spark, data_dir), _find_daily_issues)
    )
    output_cols = (
        "severity",
        "position",
        "row_id",
        "field",
        "rule",
        "issue_count",
        "more_count",
    )
    return sampled_df.select(*reports.BATCH_KEY, *output_cols)


def quality_report_text(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Format each batch's quality report as plain text for logs or email."""
    feeds = Feeds(spark, data_dir)
    reports_df = _apply_to_both_sources(feeds, reports.batch_reports)
    return reports.format_reports(
        reports_df, _apply_to_both_sources(feeds, _find_daily_issues), now
    )


def rule_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's failure rate per batch, to help diagnose a drop in quality score."""
    return _apply_to_both_sources(Feeds(spark, data_dir), reports.failure_rates)


def custom_rule_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues from the two optional product rules, including evaluation failures."""
    rules = get_rules("product", *OPTIONAL_PRODUCT_RULES)
    optional_rules = rules.only([rule.name for rule in OPTIONAL_PRODUCT_RULES])
    issues_df = optional_rules.issues(Feeds(spark, data_dir).read("raw_products"))
    return issues_df.selectExpr(
        "row_id AS record_id", "field", "rule", "severity", "rule_failed"
    )


def record_type_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type mismatches in the loosely typed landed records."""
    issues_df = landed.find_landed_issues(
        Feeds(spark, data_dir).read("landed_records"), types_only=True
    )
    return issues_df.select("landing_id", "data_type", "field", "rule", "severity")


def landed_record_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issues in the landed records, with messages for the data producer."""
    issues_df = landed.find_landed_issues(Feeds(spark, data_dir).read("landed_records"))
    return issues_df.select(
        "landing_id", "batch_id", "data_type", "field", "rule", "severity", "message"
    )


def validate_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch of landed records using the rules for each record's type."""
    records_df = Feeds(spark, data_dir).read("landed_records")
    landed.report_unknown_types(records_df)
    return landed.compute_batch_scores(records_df)


def quality_monitor(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest ten reports from the past 24 hours, flagging scores below 90."""
    return monitor.check_quality(
        Feeds(spark, data_dir).read("quality_log"), now
    ).reports


def quality_monitor_replay(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Replay the five-minute check since collection began to find alerts and gaps in metrics."""
    start = datetime.combine(COLLECTION_START, time())
    return monitor.replay_checks(Feeds(spark, data_dir).read("quality_log"), start, now)
