"""Parse fetched company facts (flat JSON objects) into stock quotes and financial metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.config import ALL_DAYS, DayRange
from shelftick.functions.documents import (
    is_json_number_sql,
    json_decimal,
    json_double,
    json_text,
    json_whole,
    variant_schema,
    with_parsed_json,
)
from shelftick.functions.numbers import percent_change
from shelftick.market.bars import get_daily_closes
from shelftick.market.watchlists import with_company_name, with_tracked_name
from shelftick.operators.ranking import latest_per_key
from shelftick.operators.salting import salt_column
from shelftick.operators.series import as_of_join
from shelftick.schemas import QUOTE_COLUMNS

FETCH_ORDER = ("collected_at", "fetch_id")

# Numeric quote columns, mapped to their source keys in the quote service payload.
QUOTE_NUMERIC_FIELDS = {
    "market_cap": "marketCap",
    "pe_ratio": "trailingPE",
    "avg_volume": "averageVolume",
    "fifty_two_week_high": "fiftyTwoWeekHigh",
    "fifty_two_week_low": "fiftyTwoWeekLow",
    "dividend_yield": "dividendYield",
    "beta": "beta",
}
QUOTE_STRING_FIELDS = ("longName", "currency", "sector", "industry")

# Financial metrics by group, mapped to their source keys in the quote service payload.
METRIC_GROUPS = {
    "valuation_metrics": {
        "market_cap": "marketCap",
        "enterprise_value": "enterpriseValue",
        "pe_ratio": "trailingPE",
        "forward_pe": "forwardPE",
        "peg_ratio": "pegRatio",
        "price_to_book": "priceToBook",
        "price_to_sales": "priceToSalesTrailing12Months",
    },
    "profitability_metrics": {
        "profit_margin": "profitMargins",
        "operating_margin": "operatingMargins",
        "return_on_equity": "returnOnEquity",
        "return_on_assets": "returnOnAssets",
    },
    "growth_metrics": {
        "revenue_growth": "revenueGrowth",
        "earnings_growth": "earningsGrowth",
        "revenue_per_share": "revenuePerShare",
        "book_value_per_share": "bookValue",
    },
    "financial_health": {
        "total_cash": "totalCash",
        "total_debt": "totalDebt",
        "debt_to_equity": "debtToEquity",
        "current_ratio": "currentRatio",
        "quick_ratio": "quickRatio",
    },
    "dividend_info": {
        "dividend_yield": "dividendYield",
        "payout_ratio": "payoutRatio",
        "dividend_rate": "dividendRate",
        "ex_dividend_date": "exDividendDate",
    },
}
INTEGER_KEYS = {
    "marketCap",
    "enterpriseValue",
    "totalCash",
    "totalDebt",
    "exDividendDate",
}

# Price arithmetic uses a wide decimal with scale 4; results are cast to their column types last.
# If a price overflows this type, doubles are precise enough for any change that fits its column.
WIDE_PRICE_TYPE = "decimal(24,4)"


def with_facts(fetches: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse `keys` into a `facts` struct of variants, or null if `info` is not a JSON object."""
    return with_parsed_json(fetches, "info", variant_schema(keys), "facts")


def parse_fetches(
    fetches: DataFrame, bars: DataFrame, tracked: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Deduplicate fetches and parse each into a quote, or record the `reason` it was skipped.

    A quote's price comes from the symbol's last daily bar before the fetch date. All fetches must
    fall within `days`, which is used to prune unneeded bars. Split the result with `select_quotes`
    and `select_skipped_fetches`.
    """
    keys = [*QUOTE_NUMERIC_FIELDS.values(), *QUOTE_STRING_FIELDS, "previousClose"]
    fetches = fetches.select("*", salt_column("fetch_id"))
    fetches_with_closes = with_facts(fetches.dropDuplicates(["fetch_id"]), keys).join(
        _lookup_closes_by_day(fetches, bars, tracked, days),
        ["symbol", "partition_date", "_salt"],
        "left",
    )

    def get_previous_close(data_type: str) -> Column:
        reported_col = "facts.previousClose"
        fallback = F.coalesce("preceding_close", "close_price")
        is_numeric = F.expr(is_json_number_sql(reported_col))
        return F.when(is_numeric, F.col(reported_col).try_cast(data_type)).otherwise(
            fallback.try_cast(data_type)
        )

    has_decimal_prices = F.col("close").isNotNull() & F.col("previous").isNotNull()
    approx_change_percent = F.zeroifnull(
        100 * (F.try_divide("close_price", "rough_previous") - 1)
    )
    quotes = fetches_with_closes.withColumns(
        {
            "close": F.col("close_price").try_cast(WIDE_PRICE_TYPE),
            "previous": get_previous_close(WIDE_PRICE_TYPE),
            "rough_previous": get_previous_close("double"),
        }
    ).withColumns(
        {
            "company_name": F.coalesce(
                "tracked_name", json_text("facts.longName"), "symbol"
            ),
            "current_price": _cast_to_quote_type(F.col("close"), "current_price"),
            "currency": F.coalesce(json_text("facts.currency"), F.lit("USD")),
            "day_change": F.when(
                has_decimal_prices,
                _cast_to_quote_type(F.expr("close - previous"), "day_change"),
            ).otherwise(
                _cast_to_quote_type(
                    F.expr("close_price - rough_previous"), "day_change"
                )
            ),
            "day_change_percent": F.when(
                has_decimal_prices,
                percent_change("close", "previous", precision=8, scale=4),
            ).otherwise(
                _cast_to_quote_type(approx_change_percent, "day_change_percent")
            ),
            "sector": json_text("facts.sector"),
            "industry": json_text("facts.industry"),
            **{
                column: _quote_number(column, key)
                for column, key in QUOTE_NUMERIC_FIELDS.items()
            },
        }
    )
    return quotes.selectExpr(
        "fetch_id",
        *QUOTE_COLUMNS,
        """CASE WHEN facts IS NULL THEN 'malformed_info'
                WHEN bar_time IS NULL THEN 'no_bars' END AS reason""",
        "IF(facts IS NULL OR bar_time IS NULL, info, NULL) AS raw_text",
    )


def select_quotes(parsed_fetches: DataFrame) -> DataFrame:
    """Return the quotes from the output of `parse_fetches`."""
    return parsed_fetches.where("reason IS NULL").select("fetch_id", *QUOTE_COLUMNS)


def select_skipped_fetches(parsed_fetches: DataFrame) -> DataFrame:
    """Return the `parse_fetches` rows that produced no quote, with their raw text."""
    return parsed_fetches.where("reason IS NOT NULL").select(
        "fetch_id", "symbol", "reason", "partition_date", "raw_text"
    )


def extract_metric_groups(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Extract the typed `METRIC_GROUPS` structs from each company's latest parseable fetch."""
    # Selecting the latest fetch only needs a syntax check, so extract metrics after deduplication.
    parsed_fetches = with_facts(fetches, ["longName"])
    valid_fetches = parsed_fetches.where("facts IS NOT NULL").drop("facts")
    keys = [key for group in METRIC_GROUPS.values() for key in group.values()]
    latest_fetches = with_facts(
        latest_per_key(valid_fetches, ["symbol"], FETCH_ORDER), ["longName", *keys]
    )
    metric_structs = [
        F.struct(
            *(_metric(key).alias(metric) for metric, key in metrics.items())
        ).alias(group)
        for group, metrics in METRIC_GROUPS.items()
    ]
    long_name = json_text("facts.longName").alias("long_name")
    return with_company_name(
        latest_fetches.select("symbol", long_name, *metric_structs, "collected_at"),
        tracked,
        "long_name",
    )


def _lookup_closes_by_day(
    fetches: DataFrame, bars: DataFrame, tracked: DataFrame, days: DayRange
) -> DataFrame:
    """Look up the last bar and tracked name once per symbol and day, then replicate per salt."""
    lookup_keys = (
        fetches.groupBy("symbol", "partition_date")
        .agg(F.collect_set("_salt").alias("salts"))
        .withColumn(
            "eve",
            F.expr("CAST(partition_date AS timestamp_ntz) - INTERVAL 1 MICROSECOND"),
        )
    )
    closes = get_daily_closes(
        bars.join(fetches.select("symbol"), "symbol", "left_semi"), days
    )
    # Both sides have one row per symbol and day.
    last_bars = as_of_join(
        lookup_keys, closes, ["symbol"], "eve", "bar_time", sliced=False
    )
    return with_tracked_name(last_bars, tracked).withColumn("_salt", F.explode("salts"))


def _cast_to_quote_type(value: Column, column: str) -> Column:
    return value.try_cast(QUOTE_COLUMNS[column])


def _quote_number(column: str, key: str) -> Column:
    decimal_type = (
        "decimal(19,0)" if QUOTE_COLUMNS[column] == "bigint" else QUOTE_COLUMNS[column]
    )
    return _cast_to_quote_type(json_decimal(f"facts.{key}", decimal_type), column)


def _metric(key: str) -> Column:
    return (json_whole if key in INTEGER_KEYS else json_double)(f"facts.{key}")
