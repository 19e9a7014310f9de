"""Data quality monitoring: periodic checks of the latest reports from the past 24 hours."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftick.config import Settings
from shelftick.functions.times import micros_since, timestamp_literal
from shelftick.operators.frames import create_report_df, union_all
from shelftick.operators.ranking import top_per_group
from shelftick.quality.history import newest_first

logger = logging.getLogger(__name__)

MAX_REPORTS_PER_CHECK = 10
LOOKBACK_WINDOW = timedelta(days=1)
CHECK_INTERVAL = timedelta(minutes=5)
MICROSECOND = timedelta(microseconds=1)

NO_METRICS = "no_metrics"
ISSUES_FOUND = "issues_found"
WITHIN_RANGE = "within_range"


@dataclass(frozen=True)
class CheckResult:
    """The `outcome` of a quality check and the `reports` it evaluated, each with an alert flag."""

    outcome: str
    reports: DataFrame


def check_quality(
    reports_df: DataFrame, as_of: datetime, threshold: float = Settings.alert_threshold
) -> CheckResult:
    """Check the latest ten reports in the 24 hours up to `as_of` and log any below `threshold`."""
    generated_at = F.col("generated_at")
    if "report_week" in reports_df.columns:
        week_bounds = (
            F.trunc(timestamp_literal(bound).cast("date"), "week")
            for bound in (as_of - LOOKBACK_WINDOW, as_of)
        )
        reports_df = reports_df.where(F.col("report_week").between(*week_bounds))
    latest_df = (
        reports_df.where(
            (generated_at > timestamp_literal(as_of - LOOKBACK_WINDOW))
            & (generated_at <= timestamp_literal(as_of))
        )
        .orderBy(newest_first())
        .limit(MAX_REPORTS_PER_CHECK)
        .select(
            "report_id",
            "source",
            "quality_score",
            "total_records",
            "critical_issues",
            "error_issues",
            "generated_at",
            (F.col("quality_score") < threshold).alias("alert"),
        )
    )
    latest_reports = [row.asDict() for row in latest_df.collect()]
    alerts = [report for report in latest_reports if report["alert"]]
    for report in alerts:
        logger.warning("Quality alert: %(source)s scored %(quality_score)s", report)
    outcome = ISSUES_FOUND if alerts else WITHIN_RANGE if latest_reports else NO_METRICS
    logger.info("Quality check at %s: %s", as_of, outcome)
    result_df = create_report_df(
        reports_df.sparkSession, latest_reports, latest_df.schema.toDDL()
    )
    return CheckResult(outcome, result_df.withColumn("outcome", F.lit(outcome)))


def replay_checks(
    reports_df: DataFrame,
    start: datetime,
    end: datetime,
    threshold: float = Settings.alert_threshold,
) -> DataFrame:
    """Replay the quality check at five-minute intervals from `start` to `end`.

    To avoid a range join between checks and reports, compute the range of checks that include
    each report. A report is included until it is a day old or ten newer reports have arrived.
    """
    last_check_index = (end - start) // CHECK_INTERVAL
    check_scores_df = _with_check_range(reports_df, start, end).select(
        F.explode(
            F.sequence("from_check", F.least("to_check", F.lit(last_check_index)))
        ).alias("check"),
        "quality_score",
    )
    all_checks_df = reports_df.sparkSession.range(last_check_index + 1).toDF("check")
    return (
        union_all([check_scores_df, all_checks_df])
        .groupBy("check")
        .agg(
            F.count("quality_score").cast("int").alias("reports_checked"),
            F.count_if(F.col("quality_score") < threshold)
            .cast("int")
            .alias("alert_count"),
            F.min("quality_score").alias("lowest_score"),
        )
        .select(
            (
                timestamp_literal(start) + F.col("check") * _interval(CHECK_INTERVAL)
            ).alias("check_time"),
            "reports_checked",
            "alert_count",
            "lowest_score",
            F.when(F.col("reports_checked") == 0, NO_METRICS)
            .when(F.col("alert_count") > 0, ISSUES_FOUND)
            .otherwise(WITHIN_RANGE)
            .alias("outcome"),
        )
    )


def _with_check_range(
    reports_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return reports included in any check, with the check indexes `from_check` and `to_check`."""
    interval_micros = CHECK_INTERVAL // MICROSECOND
    checks_per_day = LOOKBACK_WINDOW // CHECK_INTERVAL
    end = start + (end - start) // CHECK_INTERVAL * CHECK_INTERVAL
    generated_at = F.col("generated_at")
    arrivals_df = (
        reports_df.where(
            (generated_at > timestamp_literal(start - LOOKBACK_WINDOW))
            & (generated_at <= timestamp_literal(end))
        )
        .withColumn("waited", micros_since(start - LOOKBACK_WINDOW, "generated_at"))
        .withColumn(
            "arrival",
            F.expr(
                f"(waited + {interval_micros - 1}) DIV {interval_micros} - {checks_per_day}"
            ),
        )
    )
    # Only the latest ten reports per check interval can be included, which bounds the rows per day.
    # Rank each day together with the next, since the next day's reports can still evict its own.
    candidates_df = (
        top_per_group(arrivals_df, ["arrival"], newest_first(), MAX_REPORTS_PER_CHECK)
        .withColumn("own_day", F.floor(F.col("arrival") / checks_per_day))
        .withColumn("day", F.expr("explode(array(own_day, own_day - 1))"))
    )
    evicted_at = F.lag("arrival", MAX_REPORTS_PER_CHECK).over(
        Window.partitionBy("day").orderBy(*newest_first())
    )
    return (
        candidates_df.withColumns(
            {
                "from_check": F.greatest("arrival", F.lit(0)),
                "to_check": F.least(evicted_at, F.col("arrival") + checks_per_day) - 1,
            }
        )
        .where("day = own_day")
        .where("from_check <= to_check")
    )


def _interval(duration: timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(int(duration.total_seconds())))
