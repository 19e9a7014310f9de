"""Builders for custom rules. Evaluation failures become row-level errors, not job failures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftick.functions.text import sql_text
from shelftick.quality.rules import Rule, Severity, validate_rule_guards

RULE_RESULT_SCHEMA = "message string, failure string"


class GuardedExpression(NamedTuple):
    """SQL for a value that is null on failure, paired with SQL for the failure reason."""

    value: str
    failure: str


def guard_expression(
    try_sql: str, inputs: Sequence[str], reason: str
) -> GuardedExpression:
    """Wrap a Spark `try_*` expression, treating a null result from non-null inputs as a failure."""
    inputs_not_null = " AND ".join(f"({value}) IS NOT NULL" for value in inputs)
    return GuardedExpression(
        try_sql,
        f"IF({inputs_not_null} AND {try_sql} IS NULL, {sql_text(reason)}, NULL)",
    )


def safe_divide(dividend: str, divisor: str) -> GuardedExpression:
    """Build a guarded division that reports division by zero as a failure."""
    return guard_expression(
        f"try_divide({dividend}, {divisor})", [dividend, divisor], "division by zero"
    )


def safe_cast(value: str, data_type: str) -> GuardedExpression:
    """Build a guarded cast that reports an invalid value as a failure."""
    return guard_expression(
        f"try_cast({value} AS {data_type})",
        [value],
        f"{value} is not a valid {data_type}",
    )


def sql_rule(
    field: str,
    name: str,
    severity: Severity,
    holds: str,
    message: str,
    **steps: GuardedExpression,
) -> Rule:
    """Build a rule from SQL that references `steps` as placeholders, e.g. `{ratio} <= 0.25`."""
    validate_rule_guards(Rule(field, name, severity, holds, message))
    for placeholder, step in steps.items():
        holds, message = (
            sql.replace(f"{{{placeholder}}}", step.value) for sql in (holds, message)
        )
    failure = (
        f"coalesce({', '.join(step.failure for step in steps.values())})"
        if steps
        else None
    )
    return Rule(field, name, severity, holds, message, failure)


def pandas_rule(
    spark: SparkSession,
    field: str,
    name: str,
    severity: Severity,
    check: Callable[..., pd.Series],
    reads: Sequence[str] = (),
) -> Rule:
    """Build a pandas UDF rule for logic that cannot be expressed in SQL.

    `check` takes one Series for `field` and one per column in `reads`, and returns a Series of
    messages (null for passing rows). If it raises, the batch is bisected to isolate the offending
    rows, and only those fail.
    """

    def safe_check(*columns: pd.Series) -> pd.DataFrame:
        try:
            return pd.DataFrame(
                {"message": check(*columns), "failure": None}, dtype=object
            )
        except Exception as error:
            if not (midpoint := len(columns[0]) // 2):
                return pd.DataFrame({"message": [None], "failure": str(error)})
        halves = slice(midpoint), slice(midpoint, None)
        return pd.concat(
            [safe_check(*(column.iloc[half] for column in columns)) for half in halves]
        )

    return _build_udf_rule(
        spark,
        F.pandas_udf(safe_check, RULE_RESULT_SCHEMA),
        field,
        name,
        severity,
        reads,
    )


def python_rule(
    spark: SparkSession,
    field: str,
    name: str,
    severity: Severity,
    check: Callable[..., str | None],
    reads: Sequence[str] = (),
) -> Rule:
    """Build a rule from a row-at-a-time `check`. Much slower than `pandas_rule`."""

    def safe_check(*values):
        try:
            return check(*values), None
        except Exception as error:
            return None, str(error)

    return _build_udf_rule(
        spark,
        F.udf(safe_check, RULE_RESULT_SCHEMA, useArrow=True),
        field,
        name,
        severity,
        reads,
    )


def _build_udf_rule(
    spark: SparkSession,
    udf: Callable,
    field: str,
    name: str,
    severity: Severity,
    reads: Sequence[str],
) -> Rule:
    udf_name = f"own_rule_{uuid4().hex}"
    spark.udf.register(udf_name, udf)
    udf_call = f"{udf_name}({', '.join([field, *reads])})"
    return Rule(
        field,
        name,
        severity,
        f"{udf_call}.message IS NULL",
        f"{udf_call}.message",
        f"{udf_call}.failure",
    )
