"""Ingestion jobs that turn the raw export into cleaned history, a replay set, staging batches and messages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col

from tillwatch.functions.numbers import DEFAULT_SEED, literal
from tillwatch.functions.times import make_timestamped_name, timestamp_literal, utc_now
from tillwatch.operators.cleaning import filter_valid_rows, nullify_non_finite
from tillwatch.operators.messages import encode_messages
from tillwatch.operators.ordering import with_rank
from tillwatch.operators.sampling import sample_fraction, time_split
from tillwatch.schemas import COMPONENTS, PAYLOAD_COLUMNS
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources.csv_export import read_csv_export
from tillwatch.sources.files import replace_table, reserve_ids
from tillwatch.sources.staging import read_staging
from tillwatch.sources.tables import read_export
from tillwatch.sources.topics import send_messages

log = logging.getLogger(__name__)


def write_cleaned(export: DataFrame, cleaned_path: str) -> DataFrame:
    """Overwrite the cleaned table with the export's valid rows in time order, and return the written table."""
    cleaned = nullify_non_finite(
        filter_valid_rows(export).selectExpr(
            "row_id", "time_s", "amount", "is_fraud", *COMPONENTS
        )
    )
    return replace_table(
        cleaned.orderBy(asc_nulls_last("time_s"), "row_id"), cleaned_path
    )


def ingest_csv(
    spark: SparkSession, csv_path: str, cleaned_path: str, number_rows: bool = False
) -> DataFrame:
    """Load the CSV export and write the rows that have an amount and a label, in time order.

    The files are fully parsed, once, before the existing table is modified.
    """
    return write_cleaned(read_csv_export(spark, csv_path, number_rows), cleaned_path)


def import_csv(
    spark: SparkSession, csv_path: str, export_path: str, number_rows: bool = False
) -> DataFrame:
    """Load all rows of the CSV export into a new raw table for labeling, sampling and splitting."""
    read_csv_export(spark, csv_path, number_rows).write.parquet(export_path)
    return read_export(spark, export_path)


def split_history(
    spark: SparkSession,
    export_path: str,
    train_path: str,
    replay_path: str,
    train_ratio: float = 0.8,
) -> dict[str, int]:
    """Split the export chronologically into a labeled training table and an unlabeled replay table.

    Returns the training table's total, fraud and normal counts.
    """
    splits = materialize(
        nullify_non_finite(
            time_split(read_export(spark, export_path), "row_id", train_ratio)
        )
    )
    train = splits.filter("side = 'train'").drop("side")
    replay = splits.filter("side = 'stream'").drop("side", "is_fraud")
    counts, *_ = run_concurrently(
        spark,
        train.selectExpr(
            "count(*) total",
            "count_if(is_fraud = 1) fraud",
            "count_if(is_fraud = 0) normal",
        ).first,
        lambda: replace_table(train, train_path),
        lambda: replace_table(replay, replay_path),
    )
    log.info("Training table: %d rows, %d fraud, %d normal", *counts)
    return counts.asDict()


def sample_staging_batch(
    spark: SparkSession,
    export_path: str,
    staging_dir: str,
    fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    batch_name: str = "staging_batch_v1",
) -> None:
    """Write a deterministic, unlabeled sample of the export as a staging batch.

    Rows keep their row_id. Staging ids are assigned in row_id order and are unique across batches in ``staging_dir``.
    """
    sampled = nullify_non_finite(
        sample_fraction(read_export(spark, export_path), "row_id", fraction, seed)
    )
    row_count = sampled.count()
    id_offset = reserve_ids(
        spark, staging_dir, "staging_id", row_count, make_timestamped_name()
    )
    batch = with_rank(sampled, ["row_id"], "_place", rows=row_count).selectExpr(
        f"{literal(id_offset)} + _place AS staging_id",
        "row_id",
        f"{timestamp_literal(utc_now())} AS staged_at",
        *PAYLOAD_COLUMNS,
    )
    batch.write.mode("overwrite").parquet(f"{staging_dir}/{batch_name}.parquet")


def publish_events(
    spark: SparkSession, staging_path: str, topic: str, batches: Sequence[str] = ()
) -> None:
    """Replay staged transactions to a topic in their order, without labels.

    All batches are sent unless some are named. If none of the named ones exists, the first by name is sent.
    """
    staged = read_staging(spark, staging_path)
    if staged.isEmpty():
        raise ValueError(f"There are no staged transactions at {staging_path}")
    if batches:
        is_requested = col("batch_name").isin(*batches)
        has_match, first_batch = staged.agg(
            bool_or(is_requested), F.min("batch_name")
        ).first()
        if not has_match:
            log.warning(
                "None of the batches %s exists; sending %s instead",
                ", ".join(batches),
                first_batch,
            )
        staged = staged.filter(
            is_requested if has_match else col("batch_name") == first_batch
        )
    send_messages(encode_messages(staged, "staging_id"), topic)
