"""Shared setup for streaming jobs: triggers, checkpoints and load IDs for idempotent writes.

Each micro-batch is processed as a *load* with a unique ID. After a crash, Spark replays the last micro-batch
with the same rows and load ID, and every sink skips loads it has already committed. This gives exactly-once
writes to each output, even when a job has several outputs.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import (
    job_defaults,
    materialize,
    parallelism,
    scratch_tables,
    unless_set,
)
from tillwatch.sources.files import exists, read_json, write_json
from tillwatch.sources.keyed_table import KeyedTable

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(
    source_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    progress_dir: str,
    every_seconds: float | None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, load_id)`` per micro-batch, resuming from the checkpoint in ``progress_dir``.

    Each batch is materialized so that the handler can reuse it without recomputation. ``every_seconds`` sets the
    trigger interval. If it is None, the query processes all available data and then stops.
    """
    return _start(
        source_df,
        lambda batch_df, load_id: process_batch(materialize(batch_df), load_id),
        progress_dir,
        every_seconds,
        "append",
    )


def start_upserts(
    updates_df: DataFrame,
    table: KeyedTable,
    progress_dir: str,
    every_seconds: float | None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.has_load(load_id):
            # The batch must still be consumed for the aggregation state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, load_id)

    return _start(updates_df, upsert_batch, progress_dir, every_seconds, "update")


def _start(
    source_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    progress_dir: str,
    every_seconds: float | None,
    output_mode: str,
) -> StreamingQuery:
    spark = source_df.sparkSession
    stream_name = _get_stream_name(spark, progress_dir)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark), job_defaults(spark):
            process_batch(batch_df, f"{stream_name}_{batch_id:08d}")

    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = (
        source_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _query_defaults(spark):
        return writer.start(checkpointLocation=f"{progress_dir}/spark")


def _get_stream_name(spark: SparkSession, progress_dir: str) -> str:
    """Get or create the stream name. It is stored with the checkpoint, so a fresh start never reuses a load ID."""
    path = f"{progress_dir}/stream.json"
    if not exists(spark, path):
        write_json(spark, path, {"name": uuid.uuid4().hex[:12]})
    return read_json(spark, path)["name"]


@contextmanager
def _query_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults for configs not set on the session. A query copies them when it starts.

    These jobs accept arbitrarily late data, so their state has no watermark and is kept on disk, not on the heap.
    They add no artifacts, so artifact isolation is disabled to avoid per-query Python workers and compiled code.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(parallelism(spark)),
        "spark.sql.artifact.isolation.enabled": "false",
    }
    with unless_set(spark, defaults), job_defaults(spark):
        yield
