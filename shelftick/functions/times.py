"""Expressions on UTC TIMESTAMP_NTZ values, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

ISO_LOCAL_PATTERN = r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
ISO_ZONED_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def timestamp_literal_sql(value: datetime) -> str:
    """Format `value` as a TIMESTAMP_NTZ literal, converting timezone-aware values to UTC first."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal column."""
    return F.expr(timestamp_literal_sql(value))


def micros_since(origin: datetime, column: str) -> Column:
    """Return the microseconds from `origin` to the timestamp; negative if it precedes `origin`."""
    return F.expr(
        f"bigint(CAST({column} - {timestamp_literal_sql(origin)} AS decimal(18,6)) * 1000000)"
    )


def minute_number(column: str) -> Column:
    """Convert the timestamp to whole minutes since the Unix epoch."""
    return F.expr(f"bigint({column} - {timestamp_literal_sql(EPOCH)}) DIV 60")


def floor_time(column: str, seconds: int) -> Column:
    """Floor the timestamp to the start of its window of length `seconds`, aligned to midnight."""
    remainder_micros = F.pmod(micros_since(EPOCH, column), F.lit(seconds * 1_000_000))
    return F.col(column) - remainder_micros * F.expr("INTERVAL '0.000001' SECOND")


def parse_iso_time(column: str) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp; null if invalid. The offset defaults to UTC."""
    with_seconds = rf"regexp_replace({column}, r'\A(.{{16}})(?!:)', '$1:00')"
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{ISO_ZONED_PATTERN}'
                 THEN {timestamp_literal_sql(EPOCH)} + INTERVAL '0.000001' SECOND
                      * unix_micros(try_cast({with_seconds} AS timestamp_ltz))
                 WHEN {column} RLIKE r'{ISO_LOCAL_PATTERN}' THEN try_cast({column} AS timestamp_ntz) END"""
    )
