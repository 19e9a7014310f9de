"""Price bars: deduplication, period filtering and resampling to coarser intervals."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftick.config import ALL_DAYS, DayRange
from shelftick.functions.numbers import finite_or_null
from shelftick.functions.times import floor_time, timestamp_literal
from shelftick.operators.ranking import latest_per_key, top_per_group

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
DAILY = "1d"

# Default resampling targets, each mapped to the source interval it is aggregated from.
ROLL_UPS = {"15m": "5m", "1h": "5m", "1wk": DAILY, "1mo": DAILY, "3mo": DAILY}
CALENDAR_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}
SECONDS_PER_UNIT = {"m": 60, "h": 3600, "d": 86400}
PERIOD_UNITS = {"d": "DAYS", "mo": "MONTHS", "y": "YEARS"}


def corrected(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the latest fetch, and replace NaN and infinite prices with null."""
    latest = latest_per_key(
        bars, ["symbol", "bar_interval", "bar_time"], ["fetched_at"]
    )
    return latest.drop("fetched_at").withColumns(
        {name: finite_or_null(name) for name in PRICE_COLUMNS}
    )


def get_bar_history(
    bars: DataFrame,
    symbols: DataFrame,
    end_time: datetime,
    period: str = "1mo",
    interval: str = DAILY,
) -> DataFrame:
    """Return the corrected `interval` bars for `symbols`, up to `end_time` (exclusive).

    `period` is a number of days, months or years (`5d`, `3mo`, `10y`), `ytd` or `max`.
    """
    predicate = (F.col("bar_interval") == interval) & (
        F.col("bar_time") < timestamp_literal(end_time)
    )
    if period != "max":
        predicate &= F.col("bar_time") >= _period_start(period, end_time)
    return corrected(bars.where(predicate).join(symbols, "symbol", "left_semi"))


def get_daily_closes(bars: DataFrame, as_of_days: DayRange = ALL_DAYS) -> DataFrame:
    """Return daily bars that have a close, with `preceding_close` (null for a symbol's first bar).

    Pass `as_of_days` when only the last bar before each day in that range is needed. Later bars
    are not read, and earlier ones are reduced to the last two per symbol, regardless of age.
    """
    bar_time = F.col("bar_time")
    if as_of_days.last:
        bars = bars.where(bar_time < F.lit(as_of_days.last).cast("timestamp_ntz"))
    daily_bars = corrected(bars.where(F.col("bar_interval") == DAILY)).where(
        "close_price IS NOT NULL"
    )
    if as_of_days.first:
        in_range_time = F.when(
            bar_time >= F.lit(as_of_days.first).cast("timestamp_ntz"), bar_time
        )
        daily_bars = top_per_group(
            daily_bars, ["symbol", in_range_time], [bar_time.desc()], 2
        )
    # Deduplication leaves one bar per symbol and day, which bounds the window partition size.
    preceding_close = F.lag("close_price").over(
        Window.partitionBy("symbol").orderBy("bar_time")
    )
    return daily_bars.select(
        "symbol",
        "bar_time",
        "close_price",
        "volume",
        preceding_close.alias("preceding_close"),
    )


def compute_daily_changes(bars: DataFrame) -> DataFrame:
    """Compute each daily bar's change from the previous close; zero for a symbol's first bar."""
    return (
        get_daily_closes(bars)
        .selectExpr(
            "symbol",
            "bar_time",
            "close_price",
            "coalesce(preceding_close, close_price) AS previous_close",
        )
        .selectExpr("*", "close_price - previous_close AS day_change")
        .selectExpr(
            "*",
            "coalesce(try_divide(100 * day_change, previous_close), 0) AS day_change_percent",
        )
    )


def resample(bars: DataFrame, roll_ups: Mapping[str, str] = ROLL_UPS) -> DataFrame:
    """Aggregate the corrected bars that have a close to all target intervals in one pass.

    A target is minutes, hours or days (`30m`, `1h`, `5d`), or a calendar `1wk`, `1mo` or `3mo`.
    """
    periods = [
        F.when(
            F.col("bar_interval") == source,
            F.struct(
                F.lit(target).alias("target_interval"),
                _interval_start(target).alias("period_start"),
            ),
        )
        for target, source in roll_ups.items()
    ]
    return (
        corrected(bars.where(F.col("bar_interval").isin(*roll_ups.values())))
        .where("close_price IS NOT NULL")
        .select("*", F.inline(F.array(*periods)))
        .where("target_interval IS NOT NULL")
        .groupBy("symbol", "target_interval", "period_start")
        .agg(
            F.min_by("open_price", "bar_time").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "bar_time").alias("close_price"),
            F.max_by("adj_close", "bar_time").alias("adj_close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )


def _period_start(period: str, end_time: datetime) -> Column:
    if period == "ytd":
        return timestamp_literal(datetime(end_time.year, 1, 1))
    if match := re.fullmatch(r"([1-9]\d*)(d|mo|y)", period):
        return timestamp_literal(end_time) - F.expr(
            f"INTERVAL {match[1]} {PERIOD_UNITS[match[2]]}"
        )
    raise ValueError(f"Unknown period {period!r}")


def _interval_start(interval: str) -> Column:
    if interval in CALENDAR_UNITS:
        bar_date = F.col("bar_time").cast("date")
        return F.trunc(bar_date, CALENDAR_UNITS[interval]).cast("timestamp_ntz")
    if match := re.fullmatch(r"([1-9]\d*)([mhd])", interval):
        return floor_time("bar_time", int(match[1]) * SECONDS_PER_UNIT[match[2]])
    raise ValueError(f"Unknown interval {interval!r}")
