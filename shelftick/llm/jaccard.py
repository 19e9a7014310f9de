"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

Documents that share a pigeonhole signature (see `segments`) go into the same bucket (the `cell`
column), and are compared only within a bucket. Pairs are never materialised as rows: each bucket is
compared in tiles, and each tile emits just enough edges to connect its matches. A few pivots are
compared with the whole bucket first. In a large group of near-duplicates this connects almost all
members, and comparisons between members already known to be connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelftick.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    iter_text_slices,
)
from shelftick.llm.segments import SignatureEntries, SegmentedSets
from shelftick.llm.shingles import (
    SimilarityConfig,
    jaccard_match_matrix,
    build_shingle_sets,
)
from shelftick.llm.sketches import BloomFilter, FrequencySketch
from shelftick.llm.texts import RaggedArray, mix64
from shelftick.operators.arrays import union_components
from shelftick.operators.components import connected_components
from shelftick.operators.salting import salted_join, with_group_aggregates
from shelftick.storage.scratch import keeps_only_its_result, materialize, staged

ENTRY_SCHEMA = "signature long, doc_id long, probes boolean, crowd array<long>"
EDGE_SCHEMA = "key1 long, key2 long"
PIVOTS = 16
SKETCH_BITS = (16, 23)

# A signature is hot when its estimated set count exceeds the sketch's noise level by this much.
CROWD = 256

# Approximate number of shingles per tile side; each set counts as `SET_OVERHEAD` extra shingles.
TILE_SHINGLES = 1 << 19
SET_OVERHEAD = 512


@keeps_only_its_result
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sketch_bits: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its cluster).

    No match is missed, and each is verified on the full sets of 64-bit shingle hashes. Text that is
    null or has no words has no shingles and matches nothing. Rows that share an id are treated as
    one document with several texts. A row with a null id matches nothing and has no component.

    Three sketches of 8 * 2**`sketch_bits` bytes are broadcast. By default their size scales with
    the row count, up to 64 MB. Sketch size affects performance only, never the result.
    """
    sketch_bits = sketch_bits or int(
        np.clip(docs.count().bit_length() + 2, *SKETCH_BITS)
    )
    texts = select_id_and_text(docs)
    buckets = _build_candidate_buckets(
        texts.where("doc_id IS NOT NULL"), similarity, sketch_bits
    )
    candidates = BloomFilter.of(
        buckets, lambda batches: map(_hash_doc_ids, batches), sketch_bits
    )
    summarise = partial(
        _summarise_shingle_sets,
        width=similarity.width,
        candidates=_broadcast(docs, candidates),
    )
    summaries = materialize(
        map_batches(
            texts, summarise, "doc_id long, n_shingles long, digest binary, text string"
        )
    )

    # Identical sets share the same buckets, so only the one with the smallest id is compared.
    candidate_docs = summaries.where("n_shingles > 0").dropna()
    dedup_keys = ["digest", "doc_id"]
    canonical_ids = with_group_aggregates(
        candidate_docs.select(dedup_keys),
        "digest",
        "doc_id",
        F.min("doc_id").alias("first"),
    )
    duplicates = materialize(canonical_ids.where("doc_id != first"))
    unique_docs = candidate_docs.join(
        duplicates, dedup_keys, "left_anti"
    ).dropDuplicates(dedup_keys)
    edges = _verify_candidates(
        buckets, materialize(unique_docs.drop("digest")), similarity
    )

    components = connected_components(edges.union(duplicates.select("doc_id", "first")))
    clusters = with_group_aggregates(
        components, "component", "key", F.min("key").alias("smallest")
    )
    return summaries.join(
        clusters.withColumnRenamed("key", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each cluster and all rows with a null id.

    If several rows share that smallest id, keep the one whose text sorts last.
    """
    duplicate_ids = materialize(
        near_duplicate_classes(docs, similarity)
        .groupBy("doc_id", "component_id")
        .count()
        .where("doc_id != component_id OR count > 1")
    )
    repeated_canonical_ids = duplicate_ids.where("doc_id = component_id").select(
        "doc_id"
    )
    deduplicated = (
        docs.join(repeated_canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    return docs.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti").unionByName(
        deduplicated
    )


def _build_candidate_buckets(
    texts: DataFrame, similarity: SimilarityConfig, sketch_bits: int
) -> DataFrame:
    """Return bucket assignments as (`cell`, `doc_id`, `probes`).

    Any two matching documents share a bucket in which at least one of them is a probe.
    """
    entries = _generate_signatures(texts, similarity, sketch_bits)

    # One shuffle resolves the regular signatures. Hot signatures stay split into partial groups.
    is_hot = F.col("crowd").isNotNull()
    signature_window = Window.partitionBy("signature", F.when(is_hot, F.col("doc_id")))
    has_probe_match = F.max("probes").over(signature_window) & (
        F.count("*").over(signature_window) > 1
    )
    flagged_entries = entries.select(
        F.when(is_hot, F.col("signature")).alias("signature"),
        F.min("doc_id").over(signature_window).alias("cell"),
        "doc_id",
        "probes",
        "crowd",
        (is_hot | has_probe_match).alias("met"),
    )
    with staged(flagged_entries.where("met").drop("met")) as candidate_entries:
        regular_members = candidate_entries.where(~is_hot).select(
            "cell", "probes", "doc_id"
        )
        buckets = materialize(
            _deduplicate_bucket_members(
                regular_members.union(
                    _build_hot_buckets(candidate_entries.drop("cell"))
                )
            )
        )

    # A bucket's id is its smallest `doc_id`. Merge each bucket into that document's lowest bucket
    # to consolidate the many overlapping buckets of a near-duplicate group.
    merge_targets = buckets.groupBy("doc_id").agg(F.min("cell")).toDF("cell", "home")
    reassigned = salted_join(buckets, merge_targets, "cell", by="doc_id").withColumn(
        "cell", F.col("home")
    )
    return materialize(_deduplicate_bucket_members(reassigned))


def _build_hot_buckets(partial_groups: DataFrame) -> DataFrame:
    """Build the bucket assignments for hot signatures.

    The same documents share many signatures, so groups are merged by bucket before being exploded.
    """
    bucket_id = F.min(F.array_min("crowd")).alias("cell")
    has_probe_match = F.max("probes") & (F.sum(F.size("crowd")) > 1)
    return (
        with_group_aggregates(
            partial_groups, "signature", "doc_id", bucket_id, having=has_probe_match
        )
        .groupBy("cell", "probes", "doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("crowd"))).alias("members"))
        .select("cell", "probes", F.explode("members"))
    )


def _deduplicate_bucket_members(members: DataFrame) -> DataFrame:
    return members.groupBy("cell", "doc_id").agg(F.max("probes").alias("probes"))


def _generate_signatures(
    texts: DataFrame, similarity: SimilarityConfig, sketch_bits: int
) -> DataFrame:
    """Generate the index and probe entries for all documents.

    A hot signature gets one row per slice of documents, keyed by the slice's first `doc_id`, with
    the ids of the documents that have it listed in `crowd`.
    """

    def iter_shingles(batches: Batches) -> Iterator[np.ndarray]:
        return (
            build_shingle_sets(text_batch, similarity.width).values
            for _, text_batch in iter_text_slices(batches)
        )

    frequencies = _broadcast(
        texts, FrequencySketch.of(texts, iter_shingles, sketch_bits)
    )

    def iter_segmented_sets(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, SegmentedSets]]:
        for rows, text_batch in iter_text_slices(batches):
            sets = build_shingle_sets(text_batch, similarity.width)
            yield rows["doc_id"].to_numpy(), SegmentedSets(
                sets, similarity, frequencies.value
            )

    def iter_probe_keys(batches: Batches) -> Iterator[np.ndarray]:
        return (sets.wanted() for _, sets in iter_segmented_sets(batches))

    probe_filter = _broadcast(
        texts, BloomFilter.of(texts, iter_probe_keys, sketch_bits)
    )

    def generate_entries(batches: Batches) -> Iterator[Columns]:
        hot_threshold = 1.5 * frequencies.value.mean + CROWD
        for doc_ids, sets in iter_segmented_sets(batches):
            for probes, chunks in (True, sets.probes()), (
                False,
                sets.index(probe_filter.value),
            ):
                entries = SignatureEntries(*map(np.concatenate, zip(*chunks)))
                yield _individual_entry_columns(
                    entries.where(entries.costs < hot_threshold), doc_ids, probes
                )
                yield _grouped_entry_columns(
                    entries.where(entries.costs >= hot_threshold), doc_ids, probes
                )

    return map_batches(texts, generate_entries, ENTRY_SCHEMA)


def _individual_entry_columns(
    entries: SignatureEntries, doc_ids: np.ndarray, probes: bool
) -> Columns:
    return {
        "signature": entries.signatures.view(np.int64),
        "doc_id": doc_ids[entries.sets],
        "probes": pa.repeat(probes, len(entries.sets)),
        "crowd": pa.nulls(len(entries.sets)),
    }


def _grouped_entry_columns(
    entries: SignatureEntries, doc_ids: np.ndarray, probes: bool
) -> Columns:
    signatures, sizes = np.unique(entries.signatures, return_counts=True)
    member_ids = doc_ids[entries.sets[np.argsort(entries.signatures, kind="stable")]]
    return {
        "signature": signatures.view(np.int64),
        "doc_id": pa.repeat(doc_ids[0], len(sizes)),
        "probes": pa.repeat(probes, len(sizes)),
        "crowd": RaggedArray.of_sizes(member_ids, sizes).to_arrow(),
    }


def _verify_candidates(
    buckets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`key1`, `key2`) that connect all matching documents within each bucket."""
    weight = F.least(F.sum(F.col("n_shingles") + SET_OVERHEAD), F.lit(TILE_SHINGLES))
    members = materialize(
        buckets.join(docs.groupBy("doc_id").agg(weight.alias("weight")), "doc_id")
    )
    hash_order_window = Window.partitionBy("cell").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    ranked = members.select(
        "cell", "doc_id", F.row_number().over(hash_order_window).alias("place")
    )
    members = materialize(
        members.join(ranked.where(F.col("place") <= PIVOTS), ["cell", "doc_id"], "left")
    )
    pivot_edges = _compare_bucket_members(
        members.withColumn("asks", F.col("place").isNotNull()), docs, similarity
    )

    # Members with the same label are already connected. Any remaining edge has an endpoint outside
    # the bucket's most common label and an endpoint that is a probe, so use the smaller of those
    # two groups as the query side.
    labels = pivot_edges.groupBy(F.col("key1").alias("doc_id")).agg(
        F.min("key2").alias("label")
    )
    non_pivots = materialize(
        members.where("place IS NULL")
        .join(labels, "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
    )
    bucket_stats = (
        non_pivots.groupBy("cell", "label")
        .agg(F.count("*").alias("n"), F.count_if("probes").alias("probing"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("n", "label"))["label"].alias("commonest"),
            (F.sum("probing") < F.sum("n") - F.max("n")).alias("few_probe"),
        )
    )
    is_query = F.expr("if(few_probe, probes, label != commonest)")
    unresolved = materialize(
        salted_join(non_pivots, bucket_stats, "cell", "doc_id").withColumn(
            "asks", is_query
        )
    )
    return pivot_edges.union(_compare_bucket_members(unresolved, docs, similarity))


def _compare_bucket_members(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare query members (flagged by `asks`) with their whole bucket, in size-bounded tiles."""
    members_with_grid = with_group_aggregates(
        members,
        "cell",
        "doc_id",
        F.ceil(F.sum(F.when(F.col("asks"), F.col("weight"))) / TILE_SHINGLES).alias(
            "rows"
        ),
        F.ceil(F.sum("weight") / TILE_SHINGLES).alias("columns"),
        having=F.max("asks") & (F.count("*") > 1),
    )
    row, column = (
        F.pmod(F.xxhash64("doc_id", F.lit(axis)), axis) for axis in ("rows", "columns")
    )

    def make_tile(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"))

    def make_range(count_column: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_column) - 1)

    column_tiles = F.transform(make_range("rows"), lambda i: make_tile(i, column))
    row_tiles = F.transform(make_range("columns"), lambda j: make_tile(row, j))
    tiles = F.when(F.col("asks"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tile_members = (
        members_with_grid.join(docs, "doc_id")
        .select("*", F.inline(tiles))
        .select(
            "cell",
            "i",
            "j",
            "doc_id",
            "text",
            (F.col("asks") & (F.col("i") == row)).alias("asks"),
            (F.col("j") == column).alias("answers"),
        )
    )

    def find_tile_edges(rows: pa.Table) -> pa.Table:
        return _spanning_edges(rows, similarity)

    return materialize(
        tile_members.groupBy("cell", "i", "j").applyInArrow(
            find_tile_edges, EDGE_SCHEMA
        )
    )


def _spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return an edge from each matched tile member to the first query member in its component."""
    tile = tile.sort_by([("asks", "descending"), ("doc_id", "ascending")])
    chunks = [
        build_shingle_sets(texts, similarity.width)
        for _, texts in iter_text_slices(tile.to_batches())
    ]
    left = np.flatnonzero(tile["asks"])
    right = np.flatnonzero(tile["answers"])
    left_idx, right_idx = np.nonzero(
        jaccard_match_matrix(
            RaggedArray.concatenate(chunks), left, right, similarity.percent
        )
    )
    root = np.arange(len(tile))
    union_components(root, left[left_idx], right[right_idx])
    doc_ids = tile["doc_id"].to_numpy()
    return pa.table({"key1": doc_ids, "key2": doc_ids[root]}).filter(
        doc_ids != doc_ids[root]
    )


def _summarise_shingle_sets(
    batches: Batches, width: int, candidates: Broadcast
) -> Iterator[Columns]:
    """Yield each shingle set's size and digest, keeping the text only for possible candidates."""
    for rows, texts in iter_text_slices(batches):
        sets = build_shingle_sets(texts, width)
        is_candidate = candidates.value.may_hold(_hash_doc_ids(rows))
        yield {
            "doc_id": rows["doc_id"],
            "n_shingles": sets.sizes,
            "digest": list(map(xxh3_128_digest, sets.lists())),
            "text": texts.strings.take(
                pa.array(np.arange(len(rows)), mask=~is_candidate)
            ),
        }


def _hash_doc_ids(rows: pa.RecordBatch) -> np.ndarray:
    return mix64(rows["doc_id"].fill_null(0).to_numpy().view(np.uint64))


def _broadcast(rows: DataFrame, sketch: BloomFilter | FrequencySketch) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(sketch)
