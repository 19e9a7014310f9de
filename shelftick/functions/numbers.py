"""Numeric expressions that are exact and never fail on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric strings. Surrounding spaces and a sign are allowed; thousands separators are not.
DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def finite_or_null(column: str) -> Column:
    """Return the double in `column`, or null if it is NaN or infinite."""
    return F.expr(f"IF(abs({column}) < double('Infinity'), {column}, NULL)")


def parse_amount(column: str, decimal_type: str) -> Column:
    """Parse a numeric string as `decimal_type`, rounding half up; null if invalid or on overflow.

    Near-zero values short-circuit to 0, because rounding `1e-999999999` exactly takes hours.
    """
    return F.expr(f"""CASE WHEN NOT {column} RLIKE r'{DECIMAL_PATTERN}' THEN NULL
                 WHEN abs(try_cast({column} AS double)) < 1e-20 THEN CAST(0 AS {decimal_type})
                 WHEN abs(try_cast({column} AS double)) < 1e38
                 THEN try_cast({column} AS {decimal_type}) END""")


def parse_bigint(column: str, *, cut: bool = False) -> Column:
    """Parse a numeric string as a bigint; null if invalid or on overflow.

    Rounds half up, or truncates toward zero if `cut` is set.
    """
    if not cut:
        return parse_amount(column, "decimal(19,0)").try_cast("bigint")
    # Unless there is an exponent, drop the fraction first: a long one could round up to the next
    # integer.
    truncated = rf"regexp_replace({column}, r'\.\d* *\z', '.0')"
    return parse_amount(truncated, "decimal(38,19)").try_cast("bigint")


def mean(column: str) -> Column:
    """Return the mean of a decimal column as a double, independent of row order.

    Spark's built-in `avg` would round the result to the column's scale plus four.
    """
    return F.expr(f"CAST(try_divide(sum({column}), count({column})) AS double)")


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as an unrounded percentage of `total`, or 0 if `total` is 0."""
    return F.coalesce(F.try_divide(count * 100.0, total), F.lit(0.0))


def exact_percentage(count: str, total: str) -> Column:
    """Like `percentage`, but return a decimal with enough precision to round ties correctly."""
    return F.expr(
        f"""coalesce(
            try_divide(CAST({count} * 100 AS decimal(18,0)), CAST({total} AS decimal(18,0))), 0)"""
    )


def percent_change(new: str, old: str, precision: int, scale: int) -> Column:
    """Return the percent change from `old` to `new`, exactly rounded half away from zero.

    The result is 0 if `old` is 0, and null if it overflows `decimal(precision, scale)`.
    """
    change = f"({new} - {old})"
    unscaled = f"(abs({change}) * {200 * 10**scale} + abs({old})) DIV (abs({old}) * 2)"
    sign = f"IF(({change} < 0) = ({old} < 0), 1, -1)"
    return F.expr(f"""try_cast(CASE WHEN {old} = 0 THEN 0
                          WHEN abs(double({change}) / double({old})) < 1e{precision - scale}
                          THEN ({unscaled}) * {sign} * 1e-{scale}BD END
                     AS decimal({precision},{scale}))""")
