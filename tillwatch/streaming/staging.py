"""Streaming jobs that ingest messages into the staging folder and label staged batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.numbers import literal
from tillwatch.functions.times import floor_div, timestamp_literal, to_micros, utc_now
from tillwatch.operators.labels import (
    to_version_rows,
    build_label_lookup,
    label_staged,
    labeling_outcomes,
)
from tillwatch.operators.messages import (
    ARRIVAL_ORDER,
    decode_messages,
    deduplicate_messages,
    rejected_messages,
)
from tillwatch.operators.ordering import with_rank
from tillwatch.schemas import PAYLOAD_COLUMNS
from tillwatch.session import materialize, run_concurrently, stored
from tillwatch.sources.files import (
    append_load_if_absent,
    write_parquet_if_absent,
    reserve_ids,
)
from tillwatch.sources.staging import (
    get_corrupt_file_path,
    read_batches,
    watch_batches,
    strip_scheme,
)
from tillwatch.sources.tables import read_export
from tillwatch.sources.topics import watch_topic
from tillwatch.streaming.runner import start_stream

log = logging.getLogger(__name__)

FILE_ROWS = 1000
OUTCOME_SCHEMA = "batch_name string, staged_rows bigint, records bigint, class_0 bigint, class_1 bigint, success boolean"


def stage_messages(
    spark: SparkSession,
    topic: str,
    staging_dir: str,
    malformed_dir: str,
    progress_dir: str,
    file_rows: int = FILE_ROWS,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Stage each message from a topic once, without validation, and route malformed ones to ``malformed_dir``."""

    def process_batch(decoded_df: DataFrame, load_id: str) -> None:
        run_concurrently(
            spark,
            lambda: write_staging_batch(decoded_df, load_id, staging_dir, file_rows),
            lambda: append_load_if_absent(
                rejected_messages(decoded_df.filter("status = 'malformed'")),
                malformed_dir,
                load_id,
            ),
        )

    messages_df = decode_messages(deduplicate_messages(watch_topic(spark, topic)))
    return start_stream(messages_df, process_batch, progress_dir, every_seconds)


def write_staging_batch(
    decoded_df: DataFrame, load_id: str, staging_dir: str, file_rows: int = FILE_ROWS
) -> str:
    """Write the well-formed messages of one load as a staging batch, in files of at most ``file_rows`` rows."""
    spark, now = decoded_df.sparkSession, utc_now()
    well_formed_df = decoded_df.filter("status != 'malformed'")
    path = f"{staging_dir}/staging_batch_{load_id}.parquet"
    if row_count := well_formed_df.count():
        id_offset = reserve_ids(spark, staging_dir, "staging_id", row_count, load_id)
        sent_ms = floor_div(to_micros("sent_at"), 1000)
        batch_df = with_rank(
            well_formed_df, ARRIVAL_ORDER, "_place", rows=row_count
        ).selectExpr(
            f"{literal(id_offset)} + _place AS staging_id",
            f"{timestamp_literal(now)} AS staged_at",
            *PAYLOAD_COLUMNS,
            f"struct(topic, msg_partition, msg_offset, {sent_ms} AS sent_ms, '{now.isoformat()}' AS received_at)"
            " AS source_meta",
        )
        write_parquet_if_absent(
            spark, batch_df.write.option("maxRecordsPerFile", file_rows), path
        )
    return path


def label_arriving_batches(
    spark: SparkSession,
    staging_dir: str,
    export_path: str,
    labeled_dir: str,
    outcome_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Label each new batch in the staging folder exactly once and record its outcome.

    A batch that is empty, corrupt or has no labeled rows is recorded as failed, and the job continues. Any other
    failure, such as an unreadable export, stops the job, and the same batches are retried on restart.
    """
    lookup_df = stored(build_label_lookup(read_export(spark, export_path)))

    def process_batch(batches_df: DataFrame, load_id: str) -> None:
        labeled_df = materialize(
            label_staged(
                _read_uncorrupted_batches(
                    spark, [row.path for row in batches_df.collect()]
                ),
                lookup_df,
            )
        )
        outcomes_df = batches_df.select("batch_name").join(
            labeling_outcomes(labeled_df), "batch_name", "left"
        )
        run_concurrently(
            spark,
            lambda: append_load_if_absent(
                to_version_rows(labeled_df), labeled_dir, load_id
            ),
            lambda: append_load_if_absent(
                outcomes_df.fillna(0).fillna(False), outcome_dir, load_id
            ),
        )

    return start_stream(
        watch_batches(spark, staging_dir), process_batch, progress_dir, every_seconds
    )


def _read_uncorrupted_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the batches at ``paths``, skipping an entire batch if any of its files is corrupt."""
    while True:
        try:
            return materialize(read_batches(spark, paths))
        except Exception as error:
            corrupt_path = get_corrupt_file_path(error)
            remaining_paths = [
                path
                for path in paths
                if not f"{corrupt_path}/".startswith(f"{strip_scheme(path)}/")
            ]
            if remaining_paths == paths:
                raise
            log.error(
                "The batch that holds %s is damaged and will not be labeled",
                corrupt_path,
            )
            paths = remaining_paths
