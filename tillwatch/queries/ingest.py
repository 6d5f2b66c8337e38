"""Transaction ingestion and publishing: the CSV export, time-based split, staging batches and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.messages import (
    decode_messages,
    deduplicate_messages,
    format_result_lines,
)
from tillwatch.operators.scoring import score_messages
from tillwatch.plans.backtest import backtest
from tillwatch.plans.ingest import (
    ingest_csv,
    publish_events,
    sample_staging_batch,
    split_history,
)
from tillwatch.schemas import MESSAGE_ID_COLUMNS, PAYLOAD_FIELDS, TRANSACTION_EVENTS
from tillwatch.session import work_folder
from tillwatch.sources.csv_export import write_csv_export
from tillwatch.sources.files import read_folder
from tillwatch.sources.models import load_bundle
from tillwatch.sources.staging import (
    read_staging,
    with_source_columns,
    write_compact_batches,
)
from tillwatch.sources.tables import read_table, table_path


def ingest_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV files, ingest them and return the cleaned table."""
    work_dir = work_folder(spark, "ingest")
    write_csv_export(read_table(spark, data_dir, "raw_transactions"), f"{work_dir}/csv")
    return ingest_csv(spark, f"{work_dir}/csv", f"{work_dir}/cleaned")


def backtest_from_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last 20% of the CSV export through production and return the deployed model's per-row outcomes."""
    work_dir = work_folder(spark, "backtest")
    write_csv_export(read_table(spark, data_dir, "raw_transactions"), f"{work_dir}/csv")
    return backtest(
        spark, f"{work_dir}/csv", table_path(data_dir, "model_bundles"), work_dir
    )


def split_history_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export chronologically into 80% labeled history and 20% unlabeled rows for replay."""
    work_dir = work_folder(spark, "split")
    split_history(
        spark,
        table_path(data_dir, "raw_transactions"),
        f"{work_dir}/train",
        f"{work_dir}/stream",
    )
    schema = (
        "row_id bigint, row_rank bigint, time_s double, amount double, is_fraud int"
    )
    splits = (
        read_folder(spark, f"{work_dir}/{split}", schema).withColumn("side", lit(split))
        for split in ("train", "stream")
    )
    return union_by_name(splits).select(
        "row_id", "row_rank", "side", "time_s", "amount", "is_fraud"
    )


def sample_unlabeled_staging_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 20% sample of the export as an unlabeled staging batch and return it."""
    staging_dir = work_folder(spark, "staging")
    sample_staging_batch(spark, table_path(data_dir, "raw_transactions"), staging_dir)
    return read_folder(spark, staging_dir, f"row_id bigint, {PAYLOAD_FIELDS}")


def publish_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staged rows to a topic and return the messages with time and amount decoded."""
    topic_dir = work_folder(spark, "topic")
    publish_events(spark, table_path(data_dir, "staging_batches"), topic_dir)
    messages = decode_messages(read_folder(spark, topic_dir, TRANSACTION_EVENTS))
    return messages.selectExpr(
        "msg_key", "msg_offset AS send_rank", "msg_value", "time_s", "amount"
    )


def scan_staging_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows as batch files with differing schemas and read them back as one table."""
    staging_dir = work_folder(spark, "staging")
    write_compact_batches(read_table(spark, data_dir, "staging_batches"), staging_dir)
    return with_source_columns(
        nullify_non_finite(read_staging(spark, staging_dir), "time_s", "amount")
    ).select(
        "staging_id",
        "batch_name",
        "time_s",
        "amount",
        "is_fraud",
        *MESSAGE_ID_COLUMNS,
        "sent_at",
        "received_at",
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each deduplicated message for scoring and report the reason for any rejection."""
    payload_exprs = [
        f"IF(status = 'valid', {name}, NULL) AS {name}" for name in ("time_s", "amount")
    ]
    return _decoded_events(spark, data_dir).selectExpr(
        *MESSAGE_ID_COLUMNS, "msg_key", "status", "bad_field", *payload_exprs
    )


def event_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scoring log line per deduplicated message, with the deployed model's prediction or the error."""
    bundle = load_bundle(spark, table_path(data_dir, "model_bundles"))
    return format_result_lines(score_messages(_decoded_events(spark, data_dir), bundle))


def _decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(
        deduplicate_messages(read_table(spark, data_dir, "transaction_events"))
    )
