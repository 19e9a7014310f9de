"""Assertion helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelftick.sources.feeds import FEED_SCHEMAS

RESULT_CONTRACTS = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed found in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in FEED_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, folder: Path | str) -> list:
    """Assert that `result_df` matches `sql` run in DuckDB, ignoring row order; return its rows."""
    rows = result_df.collect()
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
    return rows


def assert_matches_contract(query_name: str, result_df: DataFrame, rows: list) -> None:
    """Assert that a query result has the schema and unique key declared in its contract."""
    schema_ddl = RESULT_CONTRACTS[query_name]["columns"]
    key_columns = RESULT_CONTRACTS[query_name]["key"]
    assert (
        result_df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    )
    assert not key_columns or len(
        {tuple(row[column] for column in key_columns) for row in rows}
    ) == len(rows)


def assert_same_rows(
    actual: Iterable | DataFrame, expected: Iterable | DataFrame
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: Iterable | DataFrame) -> list:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(_to_tuples, rows), key=lambda row: (repr(_mask_floats(row)), repr(row))
    )


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _mask_floats(value):
    if isinstance(value, tuple):
        return tuple(map(_mask_floats, value))
    return None if isinstance(value, float) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
