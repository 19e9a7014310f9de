"""Dashboard metrics across products and stocks: daily summary, daily digest and overview."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.functions.numbers import mean, percentage
from shelftick.listings.summaries import most_frequent
from shelftick.market.summaries import get_top_movers
from shelftick.operators.frames import create_dates_df, union_all
from shelftick.quality.checks import PRODUCT_RULES, STOCK_RULES
from shelftick.quality.rules import RuleSet


def compute_daily_metrics(
    raw_products_df: DataFrame,
    raw_quotes_df: DataFrame,
    product_rules: RuleSet = PRODUCT_RULES,
    stock_rules: RuleSet = STOCK_RULES,
    include_days: Collection[date] = (),
) -> DataFrame:
    """Aggregate valid products and quotes by load day, with a quality score for each dataset.

    Metrics with no data default to 0, and each of `include_days` gets a row even without input.
    Both inputs feed a single aggregation with no join, so streaming DataFrames are also supported.
    """
    products_df = raw_products_df.select(
        "partition_date", product_rules.is_valid().alias("product_ok"), "price"
    ).withColumn("price", F.expr("IF(product_ok, price, NULL)"))
    quotes_df = raw_quotes_df.withColumn("stock_ok", stock_rules.is_valid()).selectExpr(
        "partition_date",
        "stock_ok",
        "IF(stock_ok, current_price, NULL) AS stock_price",
        "IF(stock_ok, day_change_percent, NULL) AS stock_change",
    )
    date_spine_dfs = (
        [create_dates_df(products_df.sparkSession, include_days)]
        if include_days
        else []
    )
    return (
        union_all([products_df, quotes_df, *date_spine_dfs])
        .groupBy("partition_date")
        .agg(
            F.count_if("product_ok").alias("products_collected"),
            _coalesce_zero(mean("price")).alias("avg_product_price"),
            F.expr("coalesce(min(price), 0.00) AS min_product_price"),
            F.expr("coalesce(max(price), 0.00) AS max_product_price"),
            F.count_if("stock_ok").alias("stocks_collected"),
            _coalesce_zero(mean("stock_price")).alias("avg_stock_price"),
            _coalesce_zero(mean("stock_change")).alias("avg_stock_change_percent"),
            F.expr("count_if(stock_change > 0) AS positive_stock_movers"),
            F.expr("count_if(stock_change < 0) AS negative_stock_movers"),
            _percent_true("product_ok").alias("product_quality_score"),
            _percent_true("stock_ok").alias("stock_quality_score"),
        )
        .selectExpr(
            "*", "(product_quality_score + stock_quality_score) / 2 AS overall_quality"
        )
    )


def build_daily_digests(
    raw_products_df: DataFrame,
    raw_quotes_df: DataFrame,
    product_rules: RuleSet = PRODUCT_RULES,
    stock_rules: RuleSet = STOCK_RULES,
    include_days: Collection[date] = (),
) -> DataFrame:
    """Build one nested record per day with its metrics and top categories, sellers and movers."""
    top_names_df = (
        most_frequent(product_rules.valid(raw_products_df))
        .groupBy("partition_date")
        .agg(
            _collect_ranked("dimension = 'category'", "name", "row_count").alias(
                "top_categories"
            ),
            _collect_ranked("dimension = 'seller'", "name", "row_count").alias(
                "top_sellers"
            ),
        )
    )
    top_movers_df = (
        get_top_movers(stock_rules.valid(raw_quotes_df))
        .groupBy("partition_date")
        .agg(
            _collect_ranked(
                "direction = 'gainer'", "symbol", "day_change_percent"
            ).alias("top_gainers"),
            _collect_ranked(
                "direction = 'loser'", "symbol", "day_change_percent"
            ).alias("top_losers"),
        )
    )
    return (
        compute_daily_metrics(
            raw_products_df, raw_quotes_df, product_rules, stock_rules, include_days
        )
        .join(top_names_df, "partition_date", "left")
        .join(top_movers_df, "partition_date", "left")
        .selectExpr(
            "partition_date",
            """struct(
                products_collected AS total_collected,
                avg_product_price AS avg_price,
                struct(min_product_price AS min, max_product_price AS max) AS price_range,
                coalesce(top_categories, array()) AS top_categories,
                coalesce(top_sellers, array()) AS top_sellers
            ) AS products""",
            """struct(
                stocks_collected AS total_collected,
                avg_stock_price AS avg_price,
                avg_stock_change_percent AS avg_change_percent,
                positive_stock_movers AS positive_movers,
                negative_stock_movers AS negative_movers,
                coalesce(top_gainers, array()) AS top_gainers,
                coalesce(top_losers, array()) AS top_losers
            ) AS stocks""",
            "struct(product_quality_score, stock_quality_score) AS data_quality",
        )
    )


def build_overview(
    latest_listings_df: DataFrame, latest_quotes_df: DataFrame
) -> DataFrame:
    """Return one summary row each for `Products` and `Stocks`, even if the inputs are empty."""

    def build_summary(
        df: DataFrame, label: str, category_col: str, price_col: str
    ) -> DataFrame:
        return df.agg(
            F.lit(label).alias("data_type"),
            F.count("*").alias("total_records"),
            F.count_distinct(category_col).alias("categories"),
            mean(price_col).alias("avg_price"),
            F.max("collected_at").alias("last_updated"),
        )

    products_df = build_summary(latest_listings_df, "Products", "category", "price")
    return products_df.union(
        build_summary(latest_quotes_df, "Stocks", "sector", "current_price")
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def _percent_true(flag_col: str) -> Column:
    return percentage(F.count_if(flag_col), F.count(flag_col))


def _collect_ranked(condition: str, *columns: str) -> Column:
    """Collect rows matching `condition` into an array in rank order. Expects small, ranked input."""
    entry = f"struct(rank, struct({', '.join(columns)}) AS entry)"
    return F.expr(f"sort_array(collect_list(IF({condition}, {entry}, NULL))).entry")
