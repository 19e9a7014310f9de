"""DuckDB SQL equivalents of the named queries, used as reference implementations in tests.

Each statement is stored in the `sql` directory of its query's package and reads the feeds as views
of the same name. The SQL favors clarity over performance. A `-- uses: a, b` line includes the named
statements as CTEs. With `a as feed`, statement `a` shadows that feed in all subsequent
statements.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_equivalent(name: str) -> str:
    """Load the statement `name` as a single query, with its dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_equivalent(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return any(PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def _collect_dependencies(reference: str, statements: dict[str, str]) -> None:
    statement_name, _, alias = reference.partition(" as ")
    cte_name = alias or statement_name
    if cte_name in statements:
        return
    (path,) = PACKAGE_DIR.glob(f"*/sql/{statement_name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, statements)
    statements[cte_name] = sql
