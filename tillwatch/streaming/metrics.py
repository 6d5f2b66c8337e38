"""Streaming jobs that maintain model and service metric tables from predictions, messages and metric samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.classification import (
    CONFUSION_COLUMNS,
    confusion_counts,
    classification_metrics,
)
from tillwatch.functions.times import window_start
from tillwatch.operators.frames import aggregate, last_n_per_group, union_by_name
from tillwatch.operators.labels import LABEL_KEY, build_label_lookup, with_export_label
from tillwatch.operators.messages import (
    decode_messages,
    deduplicate_messages,
    valid_messages,
)
from tillwatch.operators.predictions import (
    RECENT_PREDICTIONS,
    summarize_predictions,
    windowed_metrics,
)
from tillwatch.operators.scoring import score_messages
from tillwatch.operators.series import latest_gauges
from tillwatch.schemas import MESSAGE_ID_COLUMNS, METRIC_SAMPLES, PREDICTION_LOG
from tillwatch.session import materialize, run_concurrently, stored
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.models import load_bundle
from tillwatch.sources.tables import read_export
from tillwatch.sources.topics import watch_folder, watch_topic
from tillwatch.streaming.runner import start_stream, start_upserts

_QUALITY = "tp bigint, fp bigint, tn bigint, fn bigint, precision_score double, recall_score double, f1_score double"


def quality_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_live_quality``."""
    return KeyedTable(
        spark,
        folder,
        f"hour_start timestamp_ntz, scored bigint, {_QUALITY}",
        ["hour_start"],
    )


def track_live_quality(
    spark: SparkSession,
    topic: str,
    bundle_path: str,
    export_path: str,
    output_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Score and label each valid message once, and maintain hourly precision, recall and F1 by event time."""
    bundle, lookup_df = run_concurrently(
        spark,
        lambda: load_bundle(spark, bundle_path),
        lambda: stored(build_label_lookup(read_export(spark, export_path))),
    )
    table = quality_table(spark, output_dir)
    count_columns = ("scored", *CONFUSION_COLUMNS)

    def process_batch(scored_df: DataFrame, load_id: str) -> None:
        labeled_df = with_export_label(scored_df, lookup_df, MESSAGE_ID_COLUMNS)
        agg_exprs = (
            "true AS touched",
            "count(*) AS scored",
            *confusion_counts("prediction", "export_label"),
        )
        combined_df = union_by_name(
            [
                aggregate(labeled_df, ["hour_start"], *agg_exprs),
                table.read(before=load_id),
            ]
        )
        totals_df = aggregate(
            combined_df,
            ["hour_start"],
            "bool_or(touched) AS touched",
            *[f"sum({c}) AS {c}" for c in count_columns],
        )
        table.upsert(
            totals_df.filter("touched").selectExpr(
                "hour_start", *count_columns, *classification_metrics()
            ),
            load_id,
        )

    valid_df = valid_messages(
        score_messages(
            decode_messages(deduplicate_messages(watch_topic(spark, topic))), bundle
        )
    )
    hourly_df = valid_df.selectExpr(
        *MESSAGE_ID_COLUMNS,
        *LABEL_KEY,
        "prediction",
        f"{window_start('sent_at', 3600)} AS hour_start",
    )
    return start_stream(hourly_df, process_batch, progress_dir, every_seconds)


def window_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_prediction_windows``."""
    schema = (
        "service string, window_start timestamp_ntz, prediction int, prediction_count bigint, "
        "probability_buckets array<bigint>, probability_sum double, latency_count bigint, latency_sum double"
    )
    return KeyedTable(spark, folder, schema, ["service", "window_start", "prediction"])


def track_prediction_windows(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain counts, probability buckets and latency per five-minute window. Late rows update their window."""
    windows_df = windowed_metrics(watch_folder(spark, log_dir, PREDICTION_LOG))
    return start_upserts(
        windows_df, window_table(spark, output_dir), progress_dir, every_seconds
    )


def recent_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_recent_predictions``."""
    schema = (
        "service string, last_log_id bigint, total_predictions bigint, mean_probability double, "
        f"std_probability double, fraud_ratio double, avg_inference_time double, {_QUALITY}"
    )
    return KeyedTable(spark, folder, schema, ["service"])


def track_recent_predictions(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    progress_dir: str,
    size: int = RECENT_PREDICTIONS,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain a summary of each service's latest ``size`` predictions by log_id, regardless of arrival order."""
    state_table = KeyedTable(
        spark, f"{progress_dir}/recent", PREDICTION_LOG, ["log_id"]
    )
    summary_table = recent_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        recent_df = materialize(
            last_n_per_group(
                union_by_name([batch_df, state_table.read(before=load_id)]),
                ["service"],
                "log_id",
                size,
            )
        )
        run_concurrently(
            spark,
            lambda: state_table.replace(recent_df, load_id),
            lambda: summary_table.upsert(
                summarize_predictions(recent_df, ["service"]), load_id
            ),
        )

    return start_stream(
        watch_folder(spark, log_dir, PREDICTION_LOG),
        process_batch,
        progress_dir,
        every_seconds,
    )


def gauge_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_latest_gauges``."""
    schema = "service string, metric string, sampled_at timestamp_ntz, gauge_value double, instance string"
    return KeyedTable(spark, folder, schema, ["service", "metric"])


def track_latest_gauges(
    spark: SparkSession,
    samples_dir: str,
    output_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain the latest value of each service's gauges. A late sample never overwrites a newer one."""
    gauges_df = latest_gauges(
        watch_folder(spark, samples_dir, METRIC_SAMPLES), "service"
    )
    return start_upserts(
        gauges_df, gauge_table(spark, output_dir), progress_dir, every_seconds
    )
