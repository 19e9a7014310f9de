"""Offers scraped from shop sites, which use a legacy schema with fewer columns than listings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def to_product_schema(offers_df: DataFrame) -> DataFrame:
    """Map offers to the product table's column names, using the source site as the seller."""
    return offers_df.selectExpr(
        "id AS item_id",
        "title",
        "price",
        "category",
        "source AS seller",
        "scraped_at AS collected_at",
        "date(scraped_at) AS partition_date",
    )
