"""Backtest the production pipeline on the most recent part of the export, where labels are already known."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.labels import to_version_rows
from tillwatch.operators.messages import KEY_PREFIX, REJECTED_MESSAGES, encode_messages
from tillwatch.plans.ingest import import_csv, split_history
from tillwatch.plans.labeling import resolve_labels
from tillwatch.sources.files import exists, read_folder
from tillwatch.sources.live import read_live
from tillwatch.sources.topics import send_messages
from tillwatch.streaming.scoring import MESSAGE_FIELDS, score_message_stream
from tillwatch.streaming.staging import stage_messages

_OUTCOME = """CASE WHEN status != 'valid' THEN 'rejected'
    WHEN is_fraud = 1 THEN IF(prediction = 1, 'tp', 'fn')
    WHEN is_fraud = 0 THEN IF(prediction = 1, 'fp', 'tn')
    ELSE 'unlabeled' END"""


def backtest(
    spark: SparkSession,
    csv_path: str,
    bundle_path: str,
    output_dir: str,
    train_ratio: float = 0.8,
) -> DataFrame:
    """Evaluate the model by replaying the CSV rows after the first ``train_ratio`` through the production jobs.

    The rows are published without labels, staged and scored, and then labeled from the raw export. Each gets
    an outcome: 'rejected', 'unlabeled', 'tp', 'fp', 'tn' or 'fn'. All job outputs are written to ``output_dir``,
    which must not contain a previous backtest.
    """
    export_path, topic, staging_dir, live_dir, errors_dir = (
        f"{output_dir}/{name}"
        for name in ("export", "topic", "staging", "live", "errors")
    )
    if exists(spark, topic):
        raise FileExistsError(f"{output_dir} already holds a rehearsal")
    import_csv(spark, csv_path, export_path)
    split_history(
        spark, export_path, f"{output_dir}/train", f"{output_dir}/replay", train_ratio
    )
    send_messages(
        encode_messages(
            spark.read.parquet(f"{output_dir}/replay"), "row_id", order="row_rank"
        ),
        topic,
    )
    consumers = [
        score_message_stream(
            spark,
            topic,
            bundle_path,
            live_dir,
            errors_dir,
            f"{output_dir}/progress/scoring",
        ),
        stage_messages(
            spark,
            topic,
            staging_dir,
            f"{output_dir}/malformed",
            f"{output_dir}/progress/staging",
        ),
    ]
    for consumer in consumers:
        consumer.awaitTermination()

    resolved = resolve_labels(spark, staging_dir, export_path)
    to_version_rows(resolved).write.parquet(f"{output_dir}/labeled")
    scored = read_live(spark, live_dir, MESSAGE_FIELDS).selectExpr(
        "*", "'valid' AS status"
    )
    responses = union_by_name(
        [scored, read_folder(spark, errors_dir, REJECTED_MESSAGES)]
    )
    return responses.join(
        resolved.select("source_meta.msg_offset", "is_fraud"), "msg_offset", "left"
    ).selectExpr(
        f"bigint(substr(msg_key, {len(KEY_PREFIX) + 1})) AS row_id",
        "status",
        "fraud_probability",
        "prediction",
        "is_fraud",
        f"{_OUTCOME} AS outcome",
    )
