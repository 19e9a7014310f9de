"""Settings, date constants and date ranges shared by the jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The date on which data collection began.
COLLECTION_START = date(2025, 7, 23)

# Default as-of time (UTC) for named queries, fixed so that results are reproducible.
REPORT_TIME = datetime(2025, 10, 31)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Settings:
    """Configurable job settings; the class attributes are the defaults."""

    quality_threshold: float = 95.0
    alert_threshold: float = 90.0
    retention_days: int = 30
    reports_kept: int = 100
    log_level: str = "INFO"

    @classmethod
    def for_environment(cls, name: str) -> Settings:
        """Return the settings for `development`, `staging` or `production`."""
        if name not in ENVIRONMENTS:
            raise ValueError(
                f"Unknown environment {name!r}; choose from {list(ENVIRONMENTS)}"
            )
        return ENVIRONMENTS[name]


ENVIRONMENTS = {
    "development": Settings(log_level="DEBUG"),
    "staging": Settings(),
    "production": Settings(retention_days=90, log_level="WARNING"),
}


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of load dates; None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def single(cls, day: date) -> DayRange:
        """Return the range containing only `day`."""
        return cls(day, day)

    @classmethod
    def around(cls, days: Collection[date]) -> DayRange:
        """Return the smallest range covering `days`, or an unbounded range if `days` is empty."""
        return cls(min(days, default=None), max(days, default=None))

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows with `partition_date` in range; the filter is pushed down to the scan."""
        if self.first:
            df = df.where(F.col("partition_date") >= self.first)
        if self.last:
            df = df.where(F.col("partition_date") <= self.last)
        return df


ALL_DAYS = DayRange()
