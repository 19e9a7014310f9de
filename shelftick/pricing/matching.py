"""Product matching among listings, and between shop offers and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.functions.text import digest
from shelftick.operators.buckets import Cell
from shelftick.operators.components import connected_components
from shelftick.operators.frames import union_all
from shelftick.operators.ranking import first_per_key
from shelftick.operators.salting import salted_join, with_group_aggregates
from shelftick.operators.similarity import similar_pairs
from shelftick.operators.tiling import both_ways
from shelftick.pricing.titles import TitleGraph, with_title_key
from shelftick.storage.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def group_into_products(listings: DataFrame) -> DataFrame:
    """Group listings into products using connected components of similar titles per category.

    Graph vertices are titles rather than listings, so duplicate titles add no edges. Large clusters
    of near-duplicates are connected without an all-pairs comparison.
    """
    graph = TitleGraph.of(listings, Cell.spanning_pairs)
    components = connected_components(graph.pairs)
    joined = salted_join(graph.listings, components, "key", by="item_id", how="left")
    # A listing whose title has no words has a null key and forms a singleton group.
    product_key = F.coalesce("component", "key", digest("item_id"))
    return with_group_aggregates(
        materialize(joined.select("item_id", "price", product_key.alias("product"))),
        "product",
        "item_id",
        F.min("item_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).drop("product", "price")


@keeps_only_its_result
def match_shop_offers(offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Match each shop offer to the most similar listing in its category; lowest price wins ties."""
    combined = union_all(
        [
            offers.selectExpr(
                "'shop' AS side", "id", "source", "price", "category", "title"
            ),
            listings.selectExpr(
                "'market' AS side", "item_id", "price", "category", "title"
            ),
        ]
    )
    keyed = materialize(with_title_key(combined, "side", "category").drop("title"))
    titles = keyed.where("key IS NOT NULL").selectExpr(
        "key", "wording", "category", "side = 'shop' AS from_shop"
    )
    pairs = similar_pairs(
        titles.distinct(),
        within="category",
        across="from_shop",
        search=Cell.closest_pairs,
    )

    cheapest_listings = first_per_key(
        keyed.where("side = 'market'"), ["key"], ["price", "item_id"]
    )
    candidates = both_ways(pairs).join(
        cheapest_listings.selectExpr(
            "key AS key2", "item_id", "price AS listing_price"
        ),
        "key2",
    )
    match_order = [F.desc("similarity"), "listing_price", "item_id"]
    matches = first_per_key(candidates, ["key1"], match_order)
    shop_offers = keyed.where("side = 'shop'").selectExpr(
        "key AS key1", "id", "source", "price"
    )
    return salted_join(shop_offers, matches, "key1", by="id", how="left").selectExpr(
        "id",
        "source",
        "price",
        "item_id",
        "listing_price",
        "similarity",
        "price - listing_price AS price_gap",
    )
