"""String expressions: blank checks, SQL quoting, title tokenization and hashing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """Format `value` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_list(values: Iterable[str]) -> str:
    """Format `values` as comma-separated Spark SQL string literals."""
    return ", ".join(map(sql_text, values))


def has_text_sql(column: str) -> str:
    """Return a SQL predicate that is false only for null, empty or all-whitespace (Unicode) values.

    As a fast path, values that start with a visible ASCII character skip the regex.
    """
    fast_path = f"{column} >= '!' AND {column} < '~'"
    return rf"({column} IS NOT NULL AND ({fast_path} OR {column} RLIKE r'(?U)\S'))"


def has_text(column: str) -> Column:
    """Check whether the column contains anything other than Unicode whitespace; never null."""
    return F.expr(has_text_sql(column))


def map_to_code(column: str, codes: Mapping[str, str], default: str) -> Column:
    """Look up the column's value in `codes` by exact match, falling back to `default`."""
    cases = " ".join(
        f"WHEN {sql_text(name)} THEN {sql_text(code)}" for name, code in codes.items()
    )
    return F.expr(f"CASE {column} {cases} ELSE {sql_text(default)} END")


def words(title: str) -> Column:
    """Return the sorted, distinct `[a-z0-9]+` tokens of the lowercased title.

    Only characters whose lowercase form contains a-z are mapped, since all others are delimiters
    in either case. This avoids loading the Unicode case tables, which takes seconds per executor.
    """
    normalized = F.replace(
        title, F.lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"), F.lit("i ")
    )
    lowercased = F.translate(
        normalized,
        string.ascii_uppercase + "\N{KELVIN SIGN}",
        string.ascii_lowercase + "k",
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(lowercased, F.lit("[a-z0-9]+"), 0))
    )


def wording(title: str) -> Column:
    """Normalize a title so that case, word order, repeated words and punctuation are ignored."""
    return F.array_join(words(title), " ")


def digest(*columns: str) -> Column:
    """Return a 128-bit hash key of the columns' values, requiring no lookup or coordination.

    The key is null if any value is null. Values are length-prefixed so the encoding is unambiguous.
    """
    parts = ", ".join(
        f"binary(length({name}) || ':'), binary({name})" for name in columns
    )
    return F.expr(f"unhex(left(sha2(concat({parts}), 256), 32))")
