"""Parsing of JSON objects that may be malformed or contain values of any type."""

from __future__ import annotations

from collections.abc import Iterable
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.functions.evaluation import with_column_evaluated_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

# Randomized so that input data cannot spoof the key.
SENTINEL_KEY = f"seal{token_hex(8)}"


def with_parsed_json(
    df: DataFrame, json_col: str | Column, schema: str, name: str
) -> DataFrame:
    """Parse `json_col` with the given `schema` and add the result as the struct column `name`.

    The struct is null unless the input is exactly one well-formed JSON object. A value that does
    not match its declared type becomes null without affecting the other fields.
    """
    parsed_df = with_column_evaluated_once(
        df, "_envelope", _parse_in_envelope(json_col, schema)
    )
    envelope = F.col("_envelope")
    # Type mismatches and syntax errors are both flagged as corrupt records; reparsing with no
    # fields distinguishes them.
    well_formed = _is_valid_envelope(envelope) | _is_valid_envelope(
        _parse_in_envelope(json_col)
    )
    payload = F.get(envelope[SENTINEL_KEY], 0).dropFields(SENTINEL_KEY)
    return parsed_df.withColumn(name, F.when(well_formed, payload)).drop("_envelope")


def _parse_in_envelope(json_col: str | Column, *fields: str) -> Column:
    """Parse the input wrapped in an array, since Spark ignores content after the first JSON value.

    A sentinel object is appended to the array. It is the second element only if the input is a
    single value with balanced delimiters.
    """
    wrapped = F.concat(
        F.lit(f'{{"{SENTINEL_KEY}":['),
        json_col,
        F.lit(f',{{"{SENTINEL_KEY}":true}}]}}'),
    )
    fields_ddl = ", ".join([*fields, f"{SENTINEL_KEY} boolean"])
    return F.from_json(
        wrapped,
        f"{SENTINEL_KEY} array<struct<{fields_ddl}>>, unread string",
        STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    payload = F.get(envelope[SENTINEL_KEY], 0)
    sentinel = F.get(envelope[SENTINEL_KEY], 1)[SENTINEL_KEY]
    return envelope.unread.isNull() & payload.isNotNull() & sentinel.isNotNull()


def variant_schema(keys: Iterable[str]) -> str:
    """Build a DDL schema that reads each key as a variant, preserving its JSON type."""
    return ", ".join(f"`{key}` variant" for key in keys)


def is_json_string_sql(value: str) -> str:
    """Return a SQL predicate that checks whether the variant `value` is a JSON string."""
    return f"(schema_of_variant({value}) = 'STRING')"


def is_json_number_sql(value: str) -> str:
    """Return a SQL predicate that checks whether the variant `value` is a JSON number."""
    return f"(left(schema_of_variant({value}), 7) IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"


def json_text(value: str) -> Column:
    """Cast the variant `value` to a string; null if it is missing or null."""
    return F.expr(f"try_cast({value} AS string)")


def json_double(value: str) -> Column:
    """Cast a JSON number to a finite double; null for anything else, including strings."""
    number = f"try_cast({value} AS double)"
    return F.expr(
        f"IF({is_json_number_sql(value)} AND abs({number}) < double('Infinity'), {number}, NULL)"
    )


def json_decimal(value: str, decimal_type: str) -> Column:
    """Cast a JSON number to `decimal_type` (HALF_UP); null if non-numeric or on overflow."""
    return F.expr(
        f"IF({is_json_number_sql(value)}, try_cast({value} AS {decimal_type}), NULL)"
    )


def json_whole(value: str) -> Column:
    """Cast a JSON number to a bigint; null if it has a fractional part or overflows."""
    number = f"try_cast({value} AS decimal(38,18))"
    return F.expr(
        f"IF({is_json_number_sql(value)} AND {number} % 1 = 0, try_cast({number} AS bigint), NULL)"
    )
