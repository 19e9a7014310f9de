"""Discovery of named queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "quality",
    "listings",
    "market",
    "pricing",
    "streaming",
    "models",
)

# String parsers for query parameters, keyed by the type of the parameter's default value.
PARAM_PARSERS: dict[type, Callable[[str], Any]] = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def discover_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name, in package order."""
    modules = [
        import_module(f"shelftick.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def parse_query_params(query: Query, raw_params: Mapping[str, str]) -> dict[str, Any]:
    """Parse strings into keyword arguments for `query`. Unknown parameters raise ValueError."""
    defaults = {
        p.name: p.default
        for p in list(inspect.signature(query).parameters.values())[2:]
    }
    if unknown := sorted(raw_params.keys() - defaults.keys()):
        raise ValueError(
            f"{query.__name__} has no settings {unknown}, only {list(defaults)}"
        )
    types = {name: type(defaults[name]) for name in raw_params}
    return {
        name: PARAM_PARSERS.get(typ, typ)(raw_params[name])
        for name, typ in types.items()
    }
