"""Column lists and the declared schemas of the standard tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

COMPONENTS = tuple(f"v{index}" for index in range(1, 29))
PAYLOAD_COLUMNS = ("time_s", *COMPONENTS, "amount")
INPUT_COLUMNS = (*COMPONENTS, "amount")
EXPORT_COLUMNS = ("row_id", *PAYLOAD_COLUMNS, "is_fraud")

# The 34 model features, in the order that stored models expect.
AMOUNT_FEATURES = (
    "log_amount",
    "amt_to_mean_ratio",
    "amt_to_median_ratio",
    "is_high_amount",
)
TIME_FEATURES = ("time_diff", "time_diff_log")
FEATURES = (*COMPONENTS, *AMOUNT_FEATURES, *TIME_FEATURES)

# Columns monitored with the population stability index (PSI). Ties for the highest PSI go to the earlier column.
KEY_COLUMNS = ("v4", "amount", "v17", "v12", "v14")

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

PAYLOAD_FIELDS = ", ".join(f"{name} double" for name in PAYLOAD_COLUMNS)
_SOURCE_META = "struct<topic: string, msg_partition: int, msg_offset: bigint, sent_ms: bigint, received_at: string>"

RAW_TRANSACTIONS = f"row_id bigint, {PAYLOAD_FIELDS}, is_fraud int"
TRANSACTION_EVENTS = "msg_offset bigint, msg_partition int, topic string, sent_at timestamp_ntz, msg_key string, msg_value string"
STAGING_BATCHES = (
    f"staging_id bigint, batch_name string, staged_at timestamp_ntz, {PAYLOAD_FIELDS}, "
    f"is_fraud int, source_meta {_SOURCE_META}"
)
LIVE_PREDICTIONS = f"live_id bigint, {PAYLOAD_FIELDS}, prediction int, fraud_probability double, prediction_time string"
LABELED_BATCHES = f"labeled_id bigint, data_version string, {PAYLOAD_FIELDS}, is_fraud double, source_meta {_SOURCE_META}"
VERSION_REQUESTS = "request_id bigint, request_kind string, data_version string, requested_at timestamp_ntz, notes map<string, string>"
_MODEL_FIELDS = (
    "threshold double, features array<string>, metrics map<string, double>, "
    "reference_stats struct<mean_amt: double, median_amt: double, threshold_95: double>, "
    "nodes array<struct<tree: int, node: int, feature: string, cut: double, "
    "if_less: int, if_not_less: int, if_missing: int, leaf: double>>"
)
MODEL_BUNDLES = f"bundle string, {_MODEL_FIELDS}"
RUN_ARTIFACTS = f"artifact_uri string, {_MODEL_FIELDS}"
MODEL_RUNS = (
    "run_id string, service string, experiment string, run_status string, started_at timestamp_ntz, "
    "params map<string, string>, metrics map<string, double>, artifact_uri string"
)
PREDICTION_LOG = (
    "log_id bigint, service string, transaction_id string, probability double, prediction int, "
    "actual_label int, inference_time double, logged_at timestamp_ntz"
)
METRIC_SAMPLES = (
    "sampled_at timestamp_ntz, service string, instance string, metric string, "
    "metric_labels map<string, string>, sample_value double"
)
ALERT_EVENTS = (
    "fired_at timestamp_ntz, service string, instance string, alertname string, severity string, "
    "component string, annotation string"
)
DRIFT_CHECKS = (
    "check_id bigint, service string, checked_at timestamp_ntz, check_status string, drift_score double, "
    "max_psi double, ks_statistic double, staging_rows bigint, labeled_rows bigint"
)

TABLES = {
    "raw_transactions": RAW_TRANSACTIONS,
    "transaction_events": TRANSACTION_EVENTS,
    "staging_batches": STAGING_BATCHES,
    "live_predictions": LIVE_PREDICTIONS,
    "labeled_batches": LABELED_BATCHES,
    "version_requests": VERSION_REQUESTS,
    "model_bundles": MODEL_BUNDLES,
    "model_runs": MODEL_RUNS,
    "run_artifacts": RUN_ARTIFACTS,
    "prediction_log": PREDICTION_LOG,
    "metric_samples": METRIC_SAMPLES,
    "alert_events": ALERT_EVENTS,
    "drift_checks": DRIFT_CHECKS,
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``columns`` missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"Missing columns: {', '.join(missing_columns)}")
