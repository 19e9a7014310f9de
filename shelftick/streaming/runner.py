"""Helpers for starting streaming queries that write micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelftick.storage.warehouse import Warehouse

STATE_PARTITIONS = 2


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch of `df`.

    The query runs every `trigger_interval` (e.g. `"5 minutes"`) or, without one, processes the
    available data and stops. Checkpoints are stored in the warehouse alongside the target tables.
    Spark replays an unfinished batch on restart, so `process_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.queryName(f"{warehouse.database}_{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.location / f"_progress/{name}"))
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
        .start()
    )


def with_state_partitions(df: DataFrame) -> DataFrame:
    """Return the stream in an isolated session that uses `STATE_PARTITIONS` state partitions.

    The state partition count comes from `spark.sql.shuffle.partitions`. A value tuned for large
    shuffles would write thousands of files per batch for a few rows a day. The caller's session
    is not modified.
    """
    spark = df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    stream_session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
