"""Parse nested JSON responses from the listing search API into flat product rows and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.functions.documents import with_parsed_json
from shelftick.functions.evaluation import with_column_evaluated_once
from shelftick.functions.numbers import parse_amount
from shelftick.functions.times import parse_iso_time
from shelftick.schemas import LISTING_COLUMNS

# Read elements as strings first, so a malformed one cannot affect others and rejects keep raw text.
RESPONSE_SCHEMA = "itemSummaries array<string>, errors array<string>"
ITEM_SCHEMA = """
    itemId string,
    title string,
    price struct<value string, currency string>,
    condition string,
    seller struct<username string>,
    itemLocation struct<country string>,
    shippingOptions array<struct<shippingCost struct<value string, currency string>>>,
    buyingOptions array<string>,
    itemEndDate string,
    image struct<imageUrl string>,
    shortDescription string
"""

# Matches numeric JSON amounts. These get quoted, or Spark would parse them as lossy doubles.
NUMERIC_AMOUNT_PATTERN = (
    r'("value"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
)

RESPONSE_LEVEL_POSITION = -1
IS_LISTING = f"(reason IS NULL AND position != {RESPONSE_LEVEL_POSITION})"
IS_FAILED_CALL = f"(reason IS NOT NULL AND position = {RESPONSE_LEVEL_POSITION})"
POSITION_BITS = 20
# Daily call quota of the search API.
DAILY_CALL_LIMIT = 5000


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses and return one row per item, with a `reason` if it is rejected.

    A malformed, error or empty response produces one row at position -1. Split the result with
    `extract_listings` and `extract_rejects`; the JSON is parsed once for both.
    """
    body = F.regexp_replace("body", NUMERIC_AMOUNT_PATTERN, '$1"$2"')
    parsed_df = with_parsed_json(
        responses_df.dropDuplicates(["response_id"]), body, RESPONSE_SCHEMA, "reply"
    )
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode_outer(reply.itemSummaries) AS (element_no, element)"
    )
    items_df = with_column_evaluated_once(
        exploded_df, "item", F.from_json("element", ITEM_SCHEMA)
    ).selectExpr(
        "*",
        "coalesce(item.price.value, '0') AS price_text",
        "get(item.shippingOptions, 0).shippingCost AS shipping",
    )
    shipping_cost_sql = (
        "coalesce(shipping.value, IF(shipping.currency IS NULL, NULL, '0'))"
    )
    return items_df.withColumns(
        {
            "price": parse_amount("price_text", LISTING_COLUMNS["price"]),
            "shipping_cost": parse_amount(
                shipping_cost_sql, LISTING_COLUMNS["shipping_cost"]
            ),
            "end_time": parse_iso_time("item.itemEndDate"),
        }
    ).selectExpr(
        "response_id",
        f"coalesce(element_no, {RESPONSE_LEVEL_POSITION}) AS position",
        """CASE WHEN reply IS NULL THEN 'malformed_body'
                WHEN reply.itemSummaries IS NULL AND reply.errors IS NOT NULL THEN 'service_error'
                WHEN price IS NULL THEN 'bad_price' END AS reason""",
        "IF(element_no IS NULL, body, IF(price IS NULL, element, NULL)) AS raw_text",
        "item.itemId AS item_id",
        "coalesce(item.title, '') AS title",
        "price",
        "coalesce(item.price.currency, 'USD') AS currency",
        "coalesce(item.condition, 'Unknown') AS condition",
        "category",
        "coalesce(item.seller.username, '') AS seller",
        "coalesce(item.itemLocation.country, '') AS location",
        "shipping_cost",
        "coalesce(get(item.buyingOptions, 0), '') AS listing_type",
        "end_time",
        "item.image.imageUrl AS image_url",
        "item.shortDescription AS description",
        "collected_at",
        "partition_date",
        "search_term",
    )


def extract_listings(parsed_df: DataFrame) -> DataFrame:
    """Return the product rows from `parse_responses` output; `record_id` follows response order."""
    return (
        parsed_df.where(IS_LISTING)
        .drop("reason", "raw_text", "search_term")
        .fillna({"item_id": ""})
        .withColumn(
            "record_id", F.expr(f"shiftleft(response_id, {POSITION_BITS}) | position")
        )
    )


def extract_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return rejected responses and items from `parse_responses` output, with their raw text."""
    return parsed_df.where("reason IS NOT NULL").select(
        "response_id",
        "position",
        "reason",
        "item_id",
        "category",
        "search_term",
        "partition_date",
        "raw_text",
    )


def call_usage(parsed_df: DataFrame, daily_limit: int = DAILY_CALL_LIMIT) -> DataFrame:
    """Summarize `parse_responses` output by day: calls, failures, listings and remaining quota."""
    return (
        parsed_df.groupBy("partition_date")
        .agg(
            F.expr("count_if(position <= 0) AS calls"),
            F.expr(f"count_if({IS_FAILED_CALL}) AS failed_calls"),
            F.expr(f"count_if({IS_LISTING}) AS listings"),
        )
        .withColumn("calls_left", F.greatest(daily_limit - F.col("calls"), F.lit(0)))
    )
