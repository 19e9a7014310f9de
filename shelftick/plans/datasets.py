"""Product and stock dataset definitions, with their validation rules and tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.functions.numbers import mean
from shelftick.quality.checks import PRODUCT_RULES, STOCK_RULES, with_day_end_reference
from shelftick.quality.rules import Rule, RuleSet
from shelftick.storage import tables
from shelftick.storage.tables import Table


@dataclass(frozen=True)
class Dataset:
    """Validation rules and tables for one record type.

    `skipped` stores input that produced no raw row. `price` and `change` name the columns averaged
    in the load metrics. `arrival` lists the sort columns for reports, applied before the row id.
    """

    rules: RuleSet
    raw: Table
    validated: Table
    skipped: Table
    price: str
    change: str | None = None
    arrival: tuple[str, ...] = ()

    def with_rules(self, *rules: Rule) -> Dataset:
        """Return a copy with additional validation rules."""
        return replace(self, rules=self.rules.with_rules(*rules))

    def at_day_end(self) -> Dataset:
        """Return a copy that validates timestamps against midnight at the end of their load day."""
        return replace(self, rules=with_day_end_reference(self.rules))

    def load_figures(self, raw_df: DataFrame) -> DataFrame:
        """Compute the row count, mean price and mean change for each load day in `raw_df`."""
        avg_change = mean(self.change) if self.change else F.lit(None).cast("double")
        return raw_df.groupBy(
            F.lit(self.raw.name).alias("table_name"), "partition_date"
        ).agg(
            F.count("*").alias("row_count"),
            mean(self.price).alias("avg_price"),
            avg_change.alias("avg_change_percent"),
        )


PRODUCTS = Dataset(
    PRODUCT_RULES,
    tables.RAW_PRODUCTS,
    tables.VALIDATED_PRODUCTS,
    tables.LISTING_REJECTS,
    "price",
    arrival=tuple(tables.RESPONSE_POSITION_COLUMNS),
)
STOCKS = Dataset(
    STOCK_RULES,
    tables.RAW_STOCK_DATA,
    tables.VALIDATED_STOCK_DATA,
    tables.SKIPPED_FETCHES,
    "current_price",
    "day_change_percent",
)
DATASETS = (PRODUCTS, STOCKS)
