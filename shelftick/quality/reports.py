"""Data quality reports per batch, where a batch is one source's rows for one load date."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.config import Settings
from shelftick.functions.numbers import exact_percentage, percentage
from shelftick.operators.frames import create_dates_df, union_all
from shelftick.operators.ranking import top_per_group
from shelftick.quality.rules import RuleSet, Severity

BATCH_KEY = ("source", "partition_date")
MAX_ISSUES_SHOWN = 10
SEVERITIES_DESCENDING = tuple(reversed(Severity))


def evaluate_rows(
    rows: DataFrame, rules: RuleSet, *passthrough_cols: str | Column
) -> DataFrame:
    """Return each row's `source`, `valid` flag and issue count per severity."""
    issue_counts = [
        rules.issue_count(severity).alias(f"{severity}_issues")
        for severity in SEVERITIES_DESCENDING
    ]
    source = F.lit(rules.source).alias("source")
    return rows.select(
        source, *passthrough_cols, rules.is_valid().alias("valid"), *issue_counts
    )


def record_counts() -> list[Column]:
    """Return aggregates over `evaluate_rows`: total and valid records, and issues by severity."""
    issue_aggs = [
        F.sum(f"{severity}_issues").alias(f"{severity}_issues")
        for severity in SEVERITIES_DESCENDING
    ]
    record_aggs = [
        F.count("valid").alias("total_records"),
        F.count_if("valid").alias("valid_records"),
    ]
    return [*record_aggs, *issue_aggs]


def unrounded_score() -> Column:
    """Return `valid_records` as a percentage of `total_records`, or 0 for an empty batch."""
    return percentage(F.col("valid_records"), F.col("total_records"))


def rounded_score() -> Column:
    """Return the quality score as stored in tables, rounded half up to two decimal places."""
    return exact_percentage("valid_records", "total_records").cast("decimal(5,2)")


def build_quality_reports(
    counts_df: DataFrame,
    threshold: float = Settings.quality_threshold,
    *passthrough_cols: str,
) -> DataFrame:
    """Build a report from each batch's `record_counts`, flagging scores below `threshold`."""
    return counts_df.select(
        *BATCH_KEY,
        "total_records",
        "valid_records",
        F.expr("total_records - valid_records AS invalid_records"),
        rounded_score().alias("quality_score"),
        *(f"{severity}_issues" for severity in SEVERITIES_DESCENDING),
        (unrounded_score() < threshold).alias("below_threshold"),
        *passthrough_cols,
    )


def batch_reports(
    rows: DataFrame,
    rules: RuleSet,
    threshold: float = Settings.quality_threshold,
    also_days: Collection[date] = (),
) -> DataFrame:
    """Build one report per load date in `rows`, in a single pass that shuffles only counts.

    Dates in `also_days` always get a report, with a score of 0 if they have no rows.
    """
    evaluated_df = evaluate_rows(rows, rules, "partition_date")
    if also_days:
        placeholder_df = create_dates_df(rows.sparkSession, also_days).withColumn(
            "source", F.lit(rules.source)
        )
        evaluated_df = union_all([evaluated_df, placeholder_df])
    return build_quality_reports(
        evaluated_df.groupBy(*BATCH_KEY).agg(*record_counts()).fillna(0), threshold
    )


def with_batch_score(rows: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Add the daily score from `reports_df` to a single source's rows as `validation_score`."""
    scores_df = reports_df.select(
        "partition_date", F.col("quality_score").alias("validation_score")
    )
    # Safe to broadcast: there is one score per calendar day, regardless of table size.
    scored_df = rows.join(F.broadcast(scores_df), "partition_date", "left")
    return scored_df.select(*rows.columns, "validation_score")


def failure_rates(rows: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each rule's failure rate per batch, omitting rules with no failures."""
    return (
        rules.tallies(rows, "partition_date")
        .selectExpr("*", "posexplode(hits) AS (finding, issue_count)")
        .where("issue_count > 0")
        .selectExpr(*BATCH_KEY, *rules.labels(), "issue_count", "total_records")
        .withColumn(
            "failure_percent", percentage(F.col("issue_count"), F.col("total_records"))
        )
    )


def sample_issues(
    issues_df: DataFrame, shown: int = MAX_ISSUES_SHOWN, arrival: Sequence[str] = ()
) -> DataFrame:
    """Return the first `shown` issues per batch and severity, with their `position`.

    Issues are ordered by the `arrival` columns, then by row ID and rule order.
    """
    order_cols = [*arrival, "row_id", "finding"]
    return top_per_group(
        issues_df, [*BATCH_KEY, "severity"], order_cols, shown, "position"
    )


def sample_issues_with_counts(
    issues_df: DataFrame, shown: int = MAX_ISSUES_SHOWN
) -> DataFrame:
    """Return `sample_issues` output with the total and omitted issue counts for each group."""
    group_cols = [*BATCH_KEY, "severity"]
    counts_df = issues_df.groupBy(*group_cols).agg(F.count("*").alias("issue_count"))
    return (
        sample_issues(issues_df, shown)
        .join(counts_df, group_cols)
        .withColumn("more_count", F.greatest(F.col("issue_count") - shown, F.lit(0)))
    )


def format_reports(
    reports_df: DataFrame,
    issues_df: DataFrame,
    generated_at: datetime,
    shown: int = MAX_ISSUES_SHOWN,
    arrival: Sequence[str] = (),
) -> DataFrame:
    """Format each report as text, listing the batch's first `shown` issues per severity."""
    # collect_list is bounded to `shown` lines per severity in each batch.
    issue_lines_df = (
        sample_issues(issues_df, shown, arrival)
        .withColumn("line", F.format_string("  - %s: %s", "field", "message"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "severity", "line"))
            ).alias("lines")
        )
    )
    score = F.bround(exact_percentage("valid_records", "total_records"), 1)
    # Report layout, line by line.
    lines = [
        F.format_string("Data Quality Report - %s", "source"),
        F.lit("=" * 50),
        F.lit(f"Generated: {generated_at}"),
        F.format_string("Quality Score: %.1f%%", score.cast("double")),
        F.format_string("Total Records: %d", "total_records"),
        F.format_string("Valid Records: %d", "valid_records"),
        F.format_string("Invalid Records: %d", "invalid_records"),
        F.when(F.col("lines").isNotNull(), "\nValidation Issues:\n" + "-" * 30),
        *(_severity_section(severity, shown) for severity in Severity),
    ]
    return reports_df.join(issue_lines_df, list(BATCH_KEY), "left").select(
        *BATCH_KEY, F.concat_ws("\n", *lines).alias("report")
    )


def summarize_drop_reasons(skipped_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the `skipped` input count and all drop `reasons` with row counts, per load date.

    A skipped input has a single `reason`; a rejected row has an array of `reasons`. The number of
    distinct reasons is bounded by the parsers and rules.
    """
    reason_dfs = [
        skipped_df.selectExpr("partition_date", "reason", "true AS was_skipped"),
        rejected_df.selectExpr(
            "partition_date", "explode(array_distinct(reasons)) AS reason"
        ),
    ]
    return (
        union_all(reason_dfs)
        .groupBy("partition_date", "reason")
        .agg(F.count("*").alias("row_count"), F.count("was_skipped").alias("skipped"))
        .groupBy("partition_date")
        .agg(
            F.sum("skipped").alias("skipped"),
            F.sort_array(F.collect_list(F.struct("reason", "row_count"))).alias(
                "reasons"
            ),
        )
    )


def _severity_section(severity: Severity, shown: int) -> Column:
    count = F.col(f"{severity}_issues")
    section = F.concat_ws(
        "\n",
        F.format_string(f"\n{severity.upper()} (%d):", count),
        F.filter("lines", lambda entry: entry.severity == severity.value).getField(
            "line"
        ),
        F.when(count > shown, F.format_string("  ... and %d more", count - shown)),
    )
    return F.when(count > 0, section)
