"""Connected components by union-find within batches and randomised contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.operators.arrays import union_components
from shelftick.operators.salting import salted_join, with_group_aggregates
from shelftick.storage.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `key` in the edges (`key1`, `key2`) with its connected `component`.

    Each iteration orders the nodes by a seeded hash, and each batch of edges picks the lowest node
    of every local component as its root. A node merges into its lowest root, and its other roots
    are linked to that one. Only roots enter the next iteration, so even a long chain converges in
    a logarithmic number of iterations. No task holds more than one batch, and each iteration is
    materialised before the next.
    """
    merge_mappings = []
    min_root = F.min("root").node.alias("component")
    while not merge_mappings or not edges.isEmpty():
        roots = materialize(_find_roots_by_batch(edges, seed=len(merge_mappings)))
        merge_mappings.append(roots.groupBy("key").agg(min_root))
        root_edges = with_group_aggregates(roots, "key", "root", min_root).select(
            "root.node", "component"
        )
        edges = materialize(
            root_edges.toDF("key1", "key2").where("key1 != key2").distinct()
        )

    # Propagate labels from the last (and smallest) mapping back to the original keys.
    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        root_labels = labels.toDF("component", "last")
        joined_df = salted_join(mapping, root_labels, "component", by="key", how="left")
        labels = joined_df.select(
            "key", F.coalesce("last", "component").alias("component")
        )
    return labels


def _find_roots_by_batch(edges: DataFrame, seed: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns)
            sorted_nodes = endpoints.sort()
            endpoint_indices = pc.index_in(
                endpoints.field("node"), sorted_nodes.field("node")
            ).to_numpy()
            roots = np.arange(len(sorted_nodes))
            union_components(roots, *endpoint_indices.reshape(2, -1))
            node_indices = np.unique(endpoint_indices)
            yield pa.record_batch(
                [
                    sorted_nodes.take(node_indices),
                    sorted_nodes.take(roots[node_indices]),
                ],
                batch.schema,
            )

    hashed_edges = edges.selectExpr(
        f"struct(xxhash64({seed}, key1) AS lot, key1 AS node) AS one",
        f"struct(xxhash64({seed}, key2) AS lot, key2 AS node) AS other",
    )
    return hashed_edges.mapInArrow(contract_batches, hashed_edges.schema).selectExpr(
        "one.node AS key", "other AS root"
    )
