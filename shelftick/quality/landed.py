"""Validation of loosely typed records before they are loaded into typed tables.

Each field of a JSON payload is cast to its target type. Values that cannot be cast fail a type
rule; the rest are validated with the same rules as the typed tables.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.functions.documents import (
    is_json_number_sql,
    is_json_string_sql,
    variant_schema,
    with_parsed_json,
)
from shelftick.functions.evaluation import with_column_evaluated_once
from shelftick.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from shelftick.functions.text import has_text_sql
from shelftick.operators.frames import union_all
from shelftick.quality.checks import field_rule, get_rules
from shelftick.quality.reports import unrounded_score
from shelftick.quality.rules import Rule, RuleSet, Severity

logger = logging.getLogger(__name__)

UNKNOWN_SOURCE = "unknown"
DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"

# Matches JSON numbers with an exponent or very many digits, which Spark would parse as doubles.
# These are quoted before parsing for fields that also accept strings.
LONG_NUMBER_PATTERN = r"(?=[-\d.]{38}|[-\d.]+[eE])(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"


@dataclass(frozen=True)
class FieldType:
    """A field's SQL parser, given its variant and string values, and its type mismatch rule."""

    read: Callable[[str, str], str]
    rule: str | None


def _parse_number(value: str, text: str, pattern: str = DECIMAL_PATTERN) -> str:
    """Return SQL to parse a double. Underflow gives the smallest nonzero double of that sign."""
    is_numeric = f"{text} RLIKE r'{pattern}' OR {is_json_number_sql(value)}"
    number = f"try_cast({text} AS double)"
    underflows = f"{number} = 0 AND {text} RLIKE '^[^eE]*[1-9]'"
    smallest_double = f"IF(startswith(ltrim({text}), '-'), -1, 1) * {math.ulp(0)}D"
    return f"IF({is_numeric}, IF({underflows}, {smallest_double}, {number}), NULL)"


def _parse_integer(value: str, text: str) -> str:
    """Return SQL to parse a bigint, truncating toward zero and preserving the sign on overflow."""
    number = _parse_number(value, text, INTEGER_PATTERN)
    return f"coalesce(try_cast({number} AS bigint), bigint(sign({number}) * 9e18))"


def _parse_timestamp(_value: str, text: str) -> str:
    return f"IF({text} RLIKE r'{DATETIME_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


TEXT = FieldType(
    lambda value, text: f"IF({is_json_string_sql(value)}, {text}, NULL)", "string_type"
)
ANY_TYPE = FieldType(lambda _value, text: text, None)
NUMBER = FieldType(_parse_number, "numeric_type")
INTEGER = FieldType(_parse_integer, "integer_type")
TIMESTAMP = FieldType(_parse_timestamp, "datetime_type")

FIELD_TYPES = {
    "product": {
        "item_id": TEXT,
        "title": TEXT,
        "price": NUMBER,
        "currency": ANY_TYPE,
        "category": ANY_TYPE,
        "seller": TEXT,
        "location": TEXT,
        "collected_at": TIMESTAMP,
    },
    "stock": {
        "symbol": replace(TEXT, rule=None),
        "current_price": NUMBER,
        "currency": ANY_TYPE,
        "day_change_percent": NUMBER,
        "volume": INTEGER,
        "market_cap": NUMBER,
        "collected_at": TIMESTAMP,
    },
}

MALFORMED_RULE = Rule(
    "payload",
    "malformed_record",
    Severity.ERROR,
    "readable",
    "'Payload is not a JSON object'",
)
TYPE_RULE_NAMES = {
    MALFORMED_RULE.name,
    TEXT.rule,
    NUMBER.rule,
    INTEGER.rule,
    TIMESTAMP.rule,
}


def parse_typed_records(landed: DataFrame, data_type: str) -> DataFrame:
    """Parse `data_type` records into a typed column and a `<field>_text` column per field."""
    fields = FIELD_TYPES[data_type]
    records = landed.where(F.col("data_type") == data_type)
    quotable_keys = "|".join(
        name
        for name, field_type in fields.items()
        if field_type.rule in (NUMBER.rule, None)
    )
    payload = F.regexp_replace(
        "payload", rf'("(?:{quotable_keys})"\s*:\s*){LONG_NUMBER_PATTERN}', '$1"$2"'
    )
    parsed = with_parsed_json(records, payload, variant_schema(fields), "record")
    exprs = ["record IS NOT NULL AS readable"]
    for name, field_type in fields.items():
        text = f"try_cast(record.{name} AS string)"
        if not field_type.rule:
            # A variant would sort an object's keys and drop a number's trailing zeros.
            json_text = f"from_json(payload, '{name} string').{name}"
            text = f"IF({text} IS NULL OR {is_json_string_sql(f'record.{name}')}, {text}, {json_text})"
        exprs += [
            f"{text} AS {name}_text",
            f"{field_type.read(f'record.{name}', text)} AS {name}",
        ]
    return with_column_evaluated_once(
        parsed, "typed", F.expr(f"struct({', '.join(exprs)})")
    ).select(*landed.columns, F.col("landed_at").alias("created_at"), "typed.*")


def build_landed_rules(data_type: str) -> RuleSet:
    """Build the rule set for `parse_typed_records` output: type rules, then value rules.

    A mistyped value is not also reported as missing, and a malformed payload fails no other rule.
    """
    fields = FIELD_TYPES[data_type]
    base_rules = get_rules(data_type)
    type_rules = [
        field_rule(
            name,
            field_type.rule,
            Severity.ERROR,
            f"{name}_text IS NULL OR {name} IS NOT NULL",
        )
        for name, field_type in fields.items()
        if field_type.rule
    ]
    value_rules = [
        (
            replace(rule, holds=f"NOT readable OR {has_text_sql(f'{rule.field}_text')}")
            if rule.name == "required"
            else rule
        )
        for rule in base_rules.rules
    ]
    return replace(
        base_rules,
        row_id="landing_id",
        rules=(MALFORMED_RULE, *type_rules, *value_rules),
    )


def find_landed_issues(landed: DataFrame, *, types_only: bool = False) -> DataFrame:
    """Return validation issues for known data types, or only type errors if `types_only` is set."""
    issues = []
    for data_type in FIELD_TYPES:
        rules = build_landed_rules(data_type)
        if types_only:
            rules = rules.only(TYPE_RULE_NAMES)
        issues.append(
            rules.issues(
                parse_typed_records(landed, data_type), "batch_id", "data_type"
            )
        )
    return union_all(issues).withColumnRenamed("row_id", "landing_id")


def compute_batch_scores(landed: DataFrame) -> DataFrame:
    """Compute the share of valid records per batch and source. Unknown types are only counted."""
    results = []
    for data_type in FIELD_TYPES:
        rules = build_landed_rules(data_type)
        result_cols = (
            F.lit(rules.source).alias("source"),
            rules.is_valid().alias("valid"),
        )
        results.append(
            parse_typed_records(landed, data_type).select("batch_id", *result_cols)
        )
    unknown_records = filter_unknown_types(landed).select(
        "batch_id", F.lit(UNKNOWN_SOURCE).alias("source")
    )
    return (
        union_all([*results, unknown_records])
        .groupBy("batch_id", "source")
        .agg(
            F.count("*").alias("total_records"),
            F.expr("sum(int(valid)) AS valid_records"),
        )
        .select(
            "*",
            F.expr("total_records - valid_records AS invalid_records"),
            F.when(F.col("source") != UNKNOWN_SOURCE, unrounded_score()).alias(
                "quality_score"
            ),
        )
    )


def report_unknown_types(landed: DataFrame) -> int:
    """Log an error if any record has an unknown data type and return the affected batch count."""
    batch_count, record_count, min_batch_id, max_batch_id = (
        filter_unknown_types(landed)
        .agg(
            F.count_distinct("batch_id"),
            F.count("*"),
            F.min("batch_id"),
            F.max("batch_id"),
        )
        .first()
    )
    if batch_count:
        logger.error(
            "Unknown data type: %d records in %d batches from %d to %d, listed under source %r",
            *(record_count, batch_count, min_batch_id, max_batch_id, UNKNOWN_SOURCE),
        )
    return batch_count


def filter_unknown_types(landed: DataFrame) -> DataFrame:
    """Return the records whose data type is null or has no rules."""
    return landed.where(
        F.col("data_type").isNull() | ~F.col("data_type").isin(*FIELD_TYPES)
    )
