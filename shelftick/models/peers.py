"""Cluster companies into peer groups using k-means on profitability, growth and debt."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.functions.documents import json_double
from shelftick.market.facts import FETCH_ORDER, with_facts
from shelftick.operators.ranking import latest_per_key
from shelftick.storage.scratch import materialize

# Clustering features, mapped to their source keys in the quote service payload.
PEER_FEATURES = {
    "profit_margin": "profitMargins",
    "revenue_growth": "revenueGrowth",
    "debt_to_equity": "debtToEquity",
}
NUM_PEER_GROUPS = 5
MAX_ITERATIONS = 100
MAX_INIT_ATTEMPTS = 10


def extract_company_features(fetches: DataFrame) -> DataFrame:
    """Extract `PEER_FEATURES` from each company's latest fetch in which all of them are numeric."""
    feature_cols = [
        json_double(f"facts.{key}").alias(name) for name, key in PEER_FEATURES.items()
    ]
    parsed_fetches = with_facts(fetches, PEER_FEATURES.values())
    complete_fetches = parsed_fetches.select(
        "symbol", *FETCH_ORDER, *feature_cols
    ).dropna(subset=list(PEER_FEATURES))
    return latest_per_key(complete_fetches, ["symbol"], FETCH_ORDER).drop(*FETCH_ORDER)


def with_peer_group(
    companies: DataFrame, num_clusters: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Add a zero-based `peer_group` cluster ID, with no empty clusters.

    If there are at most `num_clusters` distinct points, each gets its own cluster.
    """
    companies = materialize(companies)
    points = companies.withColumn("point", _standardize_features(companies))
    distinct_points = [
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    ]
    if len(distinct_points) <= num_clusters:
        sorted_points = F.lit(sorted(distinct_points)).cast("array<array<double>>")
        clustered_df = points.withColumn(
            "peer_group", F.array_position(sorted_points, F.col("point")) - 1
        )
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        clustered_df = _fit_without_empty_clusters(vectors, num_clusters).transform(
            vectors
        )
    return clustered_df.select(*companies.columns, F.col("peer_group").cast("int"))


def _standardize_features(companies: DataFrame) -> Column:
    """Standardise each feature to zero mean and unit variance; constant features become 0."""
    # Apply max-abs scaling first so that squaring an extreme value cannot overflow.
    max_abs_values = companies.agg(
        *(F.max(F.abs(name)) for name in PEER_FEATURES)
    ).first()
    scaled_cols = [
        F.col(name) / (max_abs or 1.0)
        for name, max_abs in zip(PEER_FEATURES, max_abs_values, strict=True)
    ]
    stats = companies.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in scaled_cols)
    ).first()
    z_scores = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(scaled_cols, stats, strict=True)
    ]
    return F.array(*z_scores)


def _fit_without_empty_clusters(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster ends up empty."""
    for seed in range(MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            predictionCol="peer_group",
        )
        model = kmeans.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"No start of k-means gave {num_clusters} groups")
