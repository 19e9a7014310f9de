"""Approximate aggregates over all listing observations. Only fixed-size sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.operators.ranking import top_per_group

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the group size divided by this value.
RANK_ACCURACY = 1000
PRICE_PERCENTILES = (5, 25, 50, 75, 95)
# With this many counters, the count error is below 0.05% of the group's row count.
MAX_SELLERS_TRACKED = 6000


def estimate_distinct_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct listing and seller counts per category, weekly and overall.

    The overall counts merge the weekly HLL sketches instead of rescanning the rows.
    """
    # HLL sketches ignore empty strings, which count as a seller here, so hash the values first.
    seller_hash = F.when(F.col("seller").isNotNull(), F.xxhash64("seller"))
    weekly = observations.groupBy(
        "category", F.trunc("partition_date", "week").alias("monday")
    ).agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg(F.xxhash64("item_id"), HLL_LG_CONFIG_K).alias("listings"),
        F.hll_sketch_agg(seller_hash, HLL_LG_CONFIG_K).alias("sellers"),
    )
    return (
        weekly.withColumn("period", F.expr("explode(array(string(monday), 'all'))"))
        .groupBy("category", "period")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("approx_listings"),
            F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("approx_sellers"),
        )
    )


def estimate_price_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the `PRICE_PERCENTILES` per category and case-insensitive currency."""
    # Integer cents are exact in the sketch's doubles, so each result is an observed price.
    quantile_cents = F.percentile_approx(
        F.expr("bigint(price * 100)"),
        [pct / 100 for pct in PRICE_PERCENTILES],
        RANK_ACCURACY,
    )
    quantile_exprs = [
        f"CAST(cents[{i}] * 0.01 AS decimal(10,2)) AS p{pct:02d}"
        for i, pct in enumerate(PRICE_PERCENTILES)
    ]
    return (
        observations.groupBy("category", F.upper("currency").alias("currency"))
        .agg(F.count("*").alias("sightings"), quantile_cents.alias("cents"))
        .selectExpr("category", "currency", "sightings", *quantile_exprs)
    )


def estimate_top_sellers(
    observations: DataFrame, count: int = 5, tracked: int = MAX_SELLERS_TRACKED
) -> DataFrame:
    """Estimate each category's most frequent sellers in one pass with a frequent-items sketch.

    The sketch reports only heavy hitters. Remaining ranks are filled with arbitrary other sellers
    at their lower-bound count of 1, which is within the sketch's error of their true counts.
    """
    num_buckets = 4 * count
    min_seller_per_bucket = [
        F.expr(
            f"min(IF(pmod(xxhash64(seller), {num_buckets}) = {bucket}, seller, NULL))"
        )
        for bucket in range(num_buckets)
    ]
    fallback = "array_except(array_compact(others), top.item)"
    counts_df = (
        observations.where("seller IS NOT NULL")
        .groupBy("category")
        .agg(
            F.expr(f"approx_top_k(seller, {count}, {tracked})").alias("top"),
            F.array(*min_seller_per_bucket).alias("others"),
        )
        .selectExpr(
            "category",
            f"inline(top || transform({fallback}, item -> named_struct('item', item, 'count', 1L)))",
        )
        .toDF("category", "seller", "approx_count")
    )
    return top_per_group(
        counts_df, ["category"], [F.desc("approx_count"), "seller"], count
    ).select("category", "rank", "seller", "approx_count")
