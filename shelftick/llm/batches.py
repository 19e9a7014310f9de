"""Helpers for running vectorised code over a DataFrame's text column in size-bounded slices."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftick.llm.shipping import ship_package
from shelftick.llm.texts import SLICE_BYTES, TextBatch, slice_by_size

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Arrays are merged in chunks of this many elements; each chunk is merged by a single task.
MERGE_CHUNK_SIZE = 1 << 15


def body(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` as non-null, valid UTF-8."""
    return docs.select(F.col("doc_id").cast("long"), body())


def bottom_k_rows(df: DataFrame, score: Column, k: int) -> DataFrame:
    """Return the `k` rows with the lowest `score`, which should be numeric with few ties.

    A plain limit makes every task send `k` rows to the final task. Prefiltering on an approximate
    quantile reduces that to about 3 * `k` rows in total.
    """
    fraction = k / max(df.count(), 2 * k)
    approx_score = score.cast("double")
    cutoff = df.agg(
        F.percentile_approx(approx_score, 2 * fraction, math.ceil(2 / fraction))
    ).first()[0]
    return (
        df.where(F.lit(fraction >= 0.5) | (approx_score <= cutoff))
        .orderBy(score)
        .limit(k)
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield (rows, texts) pairs for slices holding about `budget` bytes of `text` each."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), budget):
            yield batch[row_slice], TextBatch(batch["text"][row_slice])


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to arrays or lists."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # The worker outlives the task and would otherwise hold its peak memory while others run.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[[TextBatch], Columns],
    schema: str,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from each text; only `text` is sent to Python."""
    ship_package(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(strings: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(
                func(TextBatch(strings[row_slice])), arrow_schema
            ).to_struct_array()
            for row_slice in slice_by_size(pc.binary_length(strings), budget)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Wrap the UDF in a generator so it is evaluated once, however often its columns are used later.
    return docs.drop(*spark_schema.names).select(
        "*", F.inline(F.array(compute_columns(body())))
    )


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    size: int,
    dtype: type,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate all rows into one fixed-size array by merging a partial array from each task."""

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        array = np.zeros(size, dtype)
        accumulate(array, batches)
        for start in range(0, size, MERGE_CHUNK_SIZE):
            if (chunk := array[start : start + MERGE_CHUNK_SIZE]).any():
                yield {"start": [start], "stripe": [chunk.tobytes()]}

    def merge_chunks(batches: Batches) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk_bytes in zip(batch["start"].to_pylist(), batch["stripe"]):
                chunk = np.frombuffer(chunk_bytes.as_buffer(), dtype)
                totals[start] = merge(totals.get(start, dtype(0)), chunk)
        yield {
            "start": list(totals),
            "stripe": [total.tobytes() for total in totals.values()],
        }

    schema = "start long, stripe binary"
    partial_chunks = map_batches(df, aggregate_partition, schema).repartition("start")
    merged = np.zeros(size, dtype)
    for start, chunk in map_batches(partial_chunks, merge_chunks, schema).collect():
        merged[start : start + MERGE_CHUNK_SIZE] = np.frombuffer(chunk, dtype)
    return merged


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)
