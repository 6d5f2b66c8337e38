"""Queries that backfill the streaming jobs from the stored tables.

Each query replays a full table into an input directory in several batches. The job stops after each batch and
resumes from its checkpoint for the next. The query returns the job's final output.
"""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, to_date

from tillwatch.functions.classification import prediction_text
from tillwatch.functions.times import to_micros
from tillwatch.operators.drift import REPORT_SCHEMA, flatten_reports
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.messages import REJECTED_MESSAGES
from tillwatch.plans.drift import read_latest_report
from tillwatch.queries.drift import PINNED_VERSION
from tillwatch.queries.versions import (
    resolve_version_pointer,
    build_store_with_versions,
)
from tillwatch.schemas import MESSAGE_ID_COLUMNS, PAYLOAD_COLUMNS
from tillwatch.session import run_concurrently, work_folder
from tillwatch.sources.files import Journal, append_load_if_absent, read_folder
from tillwatch.sources.live import read_live
from tillwatch.sources.models import DEPLOYED, ModelRegistry, load_bundle
from tillwatch.sources.staging import read_staging, with_source_columns, write_batches
from tillwatch.sources.tables import read_table, table_path
from tillwatch.sources.versions import VersionStore, version_name
from tillwatch.streaming import decisions, drift, learning, metrics, scoring, staging
from tillwatch.streaming.replay import replay, replay_staging_days

_BY_SEND_TIME = to_micros("sent_at")
_BY_WHOLE_BATCHES = "xxhash64(batch_name)"


def stage_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages into staging and return the staged rows."""
    input_dir, staging_dir, malformed_dir, checkpoint_dir = _folders(
        spark, "inbox", "staging", "malformed", "progress"
    )
    job = partial(
        staging.stage_messages,
        spark,
        input_dir,
        staging_dir,
        malformed_dir,
        checkpoint_dir,
    )
    replay(
        read_table(spark, data_dir, "transaction_events"), _BY_SEND_TIME, input_dir, job
    )
    return with_source_columns(read_staging(spark, staging_dir)).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "source_meta.topic",
        "source_meta.sent_ms",
        "received_at",
        *PAYLOAD_COLUMNS,
    )


def score_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages with the deployed model and return the union of the live table and the error output."""
    input_dir, live_dir, errors_dir, checkpoint_dir = _folders(
        spark, "inbox", "live", "errors", "progress"
    )
    bundles_path = table_path(data_dir, "model_bundles")
    job = partial(
        scoring.score_message_stream,
        spark,
        input_dir,
        bundles_path,
        live_dir,
        errors_dir,
        checkpoint_dir,
    )
    replay(
        read_table(spark, data_dir, "transaction_events"), _BY_SEND_TIME, input_dir, job
    )
    scored_df = read_live(spark, live_dir, scoring.MESSAGE_FIELDS).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "msg_key",
        "'valid' AS status",
        "time_s AS transaction_time",
        "amount",
        "fraud_probability",
        "prediction",
        f"{prediction_text('prediction')} AS message",
    )
    return union_by_name(
        [
            scored_df,
            read_folder(spark, errors_dir, REJECTED_MESSAGES).select(
                *MESSAGE_ID_COLUMNS, "msg_key", "status"
            ),
        ]
    )


def score_with_serving_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message with its service's best run, falling back to the local bundle if it is unavailable."""
    input_dir, live_dir, *other_dirs = _folders(
        spark, "inbox", "live", "errors", "fallbacks", "progress"
    )
    job = partial(
        scoring.score_for_services,
        spark,
        input_dir,
        *_model_table_paths(data_dir),
        live_dir,
        *other_dirs,
    )
    replay(
        read_table(spark, data_dir, "transaction_events"),
        _BY_SEND_TIME,
        input_dir,
        job,
        deliveries=2,
    )
    return read_live(spark, live_dir, scoring.SERVICE_FIELDS).select(
        *MESSAGE_ID_COLUMNS,
        "service",
        "model_source",
        "run_id",
        "threshold",
        "fraud_probability",
        "prediction",
    )


def rolling_amount_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid message, return rolling statistics over the last 10,000 valid amounts in its topic partition."""
    input_dir, output_dir, checkpoint_dir = _folders(
        spark, "inbox", "stats", "progress"
    )
    job = partial(
        scoring.track_running_stats, spark, input_dir, output_dir, checkpoint_dir
    )
    replay(
        read_table(spark, data_dir, "transaction_events"), "msg_offset", input_dir, job
    )
    return read_folder(spark, output_dir, scoring.RUNNING_STATS_SCHEMA)


def score_events_rolling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message using amount features derived from the rolling statistics."""
    input_dir, live_dir, errors_dir, checkpoint_dir = _folders(
        spark, "inbox", "live", "errors", "progress"
    )
    bundles_path = table_path(data_dir, "model_bundles")
    job = partial(
        scoring.score_with_running_stats,
        spark,
        input_dir,
        bundles_path,
        live_dir,
        errors_dir,
        checkpoint_dir,
    )
    replay(
        read_table(spark, data_dir, "transaction_events"), "msg_offset", input_dir, job
    )
    return read_live(spark, live_dir, scoring.MESSAGE_FIELDS).select(
        *MESSAGE_ID_COLUMNS,
        "amt_to_mean_ratio",
        "amt_to_median_ratio",
        "is_high_amount",
        "fraud_probability",
        "prediction",
    )


def label_arriving_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeling outcome of each batch that arrives in the staging directory."""
    input_dir, labeled_dir, outcomes_dir, checkpoint_dir = _folders(
        spark, "staging", "labeled", "outcomes", "progress"
    )
    export_path = table_path(data_dir, "raw_transactions")
    job = partial(
        staging.label_arriving_batches,
        spark,
        input_dir,
        export_path,
        labeled_dir,
        outcomes_dir,
        checkpoint_dir,
    )
    replay(
        read_table(spark, data_dir, "staging_batches"),
        _BY_WHOLE_BATCHES,
        input_dir,
        job,
        deliver=write_batches,
    )
    return read_folder(spark, outcomes_dir, staging.OUTCOME_SCHEMA)


def drift_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest drift report, comparing all staged batches with the pinned version."""
    input_dir, reports_dir, alerts_dir, checkpoint_dir = _folders(
        spark, "staging", "reports", "alerts", "progress"
    )
    store = build_store_with_versions(spark, data_dir, [PINNED_VERSION])
    bundles_path = table_path(data_dir, "model_bundles")
    paths = (
        input_dir,
        store.root,
        bundles_path,
        reports_dir,
        alerts_dir,
        checkpoint_dir,
    )
    job = partial(
        drift.monitor_drift,
        spark,
        *paths,
        reference_version=PINNED_VERSION,
        every_seconds=None,
    )
    replay(
        read_table(spark, data_dir, "staging_batches"),
        _BY_WHOLE_BATCHES,
        input_dir,
        job,
        deliver=write_batches,
    )
    return read_latest_report(spark, reports_dir)


def monitor_across_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift report at the end of each staging day, using the data version and model active at that time."""
    input_dir, reports_dir, *other_dirs = _folders(
        spark, "staging", "reports", "samples", "progress"
    )
    staged_df = read_table(spark, data_dir, "staging_batches")
    days = sorted(staged_df.agg(collect_set(to_date("staged_at"))).first()[0])
    pointer_by_day = {
        day: resolve_version_pointer(spark, data_dir, datetime.combine(day, time.max))
        for day in days
    }
    store = build_store_with_versions(
        spark, data_dir, map(version_name, pointer_by_day.values())
    )
    end_of_day_times = []

    def advance_to_day(day: date) -> None:
        store.point_to(pointer_by_day[day])
        end_of_day_times.append(datetime.combine(day, time.max))

    paths = (
        input_dir,
        store.root,
        *_model_table_paths(data_dir),
        reports_dir,
        *other_dirs,
    )
    job = partial(
        drift.monitor_deployments,
        spark,
        *paths,
        every_seconds=0.1,
        clock=lambda: end_of_day_times[-1],
    )
    replay_staging_days(staged_df, days, input_dir, job, advance_to_day)
    deployment_columns = ("to_date(timestamp) AS check_day", "data_version", "run_id")
    history_df = flatten_reports(
        Journal(spark, reports_dir).table(REPORT_SCHEMA), leading=deployment_columns
    )
    return history_df.drop("std_p", "min_p", "max_p", "q25", "q50", "q75")


def psi_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index (PSI) of the monitored columns for each day of messages."""
    input_dir, output_dir, checkpoint_dir = _folders(spark, "inbox", "psi", "progress")
    job = partial(
        drift.track_daily_psi,
        spark,
        input_dir,
        table_path(data_dir, "raw_transactions"),
        output_dir,
        checkpoint_dir,
    )
    replay(
        read_table(spark, data_dir, "transaction_events"), _BY_SEND_TIME, input_dir, job
    )
    return drift.daily_psi_table(spark, output_dir).read()


def live_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's precision, recall and F1 for each hour of messages."""
    input_dir, output_dir, checkpoint_dir = _folders(
        spark, "inbox", "quality", "progress"
    )
    bundles_path = table_path(data_dir, "model_bundles")
    export_path = table_path(data_dir, "raw_transactions")
    job = partial(
        metrics.track_live_quality,
        spark,
        input_dir,
        bundles_path,
        export_path,
        output_dir,
        checkpoint_dir,
    )
    replay(
        read_table(spark, data_dir, "transaction_events"), _BY_SEND_TIME, input_dir, job
    )
    return metrics.quality_table(spark, output_dir).read()


def prediction_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction counts, probability buckets and latency per service, five-minute window and class."""
    input_dir, output_dir, checkpoint_dir = _folders(
        spark, "inbox", "windows", "progress"
    )
    job = partial(
        metrics.track_prediction_windows, spark, input_dir, output_dir, checkpoint_dir
    )
    replay(read_table(spark, data_dir, "prediction_log"), "log_id", input_dir, job)
    return metrics.window_table(spark, output_dir).read()


def recent_prediction_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the last 1,000 predictions for each service."""
    input_dir, output_dir, checkpoint_dir = _folders(
        spark, "inbox", "recent", "progress"
    )
    job = partial(
        metrics.track_recent_predictions, spark, input_dir, output_dir, checkpoint_dir
    )
    replay(
        read_table(spark, data_dir, "prediction_log"),
        to_micros("logged_at"),
        input_dir,
        job,
    )
    return metrics.recent_table(spark, output_dir).read()


def latest_gauges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each service's gauges, with samples replayed out of order."""
    input_dir, output_dir, checkpoint_dir = _folders(
        spark, "inbox", "gauges", "progress"
    )
    job = partial(
        metrics.track_latest_gauges, spark, input_dir, output_dir, checkpoint_dir
    )
    replay(
        read_table(spark, data_dir, "metric_samples"),
        "xxhash64(instance, sampled_at)",
        input_dir,
        job,
    )
    return metrics.gauge_table(spark, output_dir).read()


def gauge_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of gauge alert transitions to firing or resolved."""
    input_dir, output_dir, checkpoint_dir = _folders(
        spark, "inbox", "alerts", "progress"
    )
    job = partial(
        decisions.watch_gauge_alerts, spark, input_dir, output_dir, checkpoint_dir
    )
    replay(
        read_table(spark, data_dir, "metric_samples"),
        to_micros("sampled_at"),
        input_dir,
        job,
    )
    return read_folder(spark, output_dir, decisions.ALERT_LOG_SCHEMA)


def retrain_decisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decision for each drift check. Decisions are made on arrival and never revised."""
    input_dir, output_dir, checkpoint_dir = _folders(
        spark, "inbox", "decisions", "progress"
    )
    job = partial(
        decisions.decide_retrains, spark, input_dir, output_dir, checkpoint_dir
    )
    replay(read_table(spark, data_dir, "drift_checks"), "check_id", input_dir, job)
    return read_folder(spark, output_dir, decisions.DECISION_LOG_SCHEMA)


def continuous_learning_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full learning loop in a workspace seeded from the stored tables and return one row per cycle."""
    input_dir, workspace_dir = _folders(spark, "inbox", "workspace")
    workspace = learning.Workspace.at(workspace_dir)
    store = VersionStore(spark, workspace.store)
    registry = ModelRegistry(spark, workspace.models)
    run_concurrently(
        spark,
        lambda: write_batches(
            read_table(spark, data_dir, "staging_batches"), workspace.staging
        ),
        lambda: append_load_if_absent(
            read_table(spark, data_dir, "live_predictions"), workspace.live, "earlier"
        ),
        lambda: store.adopt(
            read_table(spark, data_dir, "labeled_batches"),
            resolve_version_pointer(spark, data_dir),
        ),
        lambda: registry.save(
            load_bundle(spark, table_path(data_dir, "model_bundles")), DEPLOYED
        ),
        lambda: read_table(spark, data_dir, "model_runs").write.parquet(
            registry.runs_path
        ),
    )
    job = partial(
        learning.run_learning_loop,
        spark,
        input_dir,
        table_path(data_dir, "raw_transactions"),
        workspace_dir,
    )
    replay(
        read_table(spark, data_dir, "transaction_events"), _BY_SEND_TIME, input_dir, job
    )
    return learning.read_cycles(spark, workspace_dir)


def _model_table_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, table)
        for table in ("model_runs", "run_artifacts", "model_bundles")
    ]


def _folders(spark: SparkSession, *names: str) -> list[str]:
    work_dir = work_folder(spark, "stream")
    return [f"{work_dir}/{name}" for name in names]
