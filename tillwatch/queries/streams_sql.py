"""DuckDB SQL for the final results of the ``streams`` queries, independent of how the input is batched."""

from tillwatch.queries.common_sql import (
    AMOUNT_FEATURES,
    MESSAGE_RESULTS,
    HISTORY,
    LABELED,
    LOADABLE_MODELS,
    LOG,
    ZERO_TIME_GAPS,
    PINNED_FEATURES,
    SCORED_MESSAGES,
    RESOLVED_LABELS,
    VALID_MESSAGES,
    adaptive_features,
    confusion_metrics,
    add_features,
    join_export_labels,
    unpivot_both_sides,
    psi_indexes,
    request_outcomes,
    rolling,
    scored,
    score_with_model,
)
from tillwatch.queries.drift_sql import full_report
from tillwatch.queries.models_sql import SELECT_SERVING_MODEL
from tillwatch.queries.monitoring_sql import GAUGE_SAMPLES, GAUGE_STATES, decisions
from tillwatch.queries.predictions_sql import RECENT_BY_SERVICE, prediction_summary
from tillwatch.schemas import KEY_COLUMNS

_MESSAGES_WITH_ROLLING_STATS = rolling(
    VALID_MESSAGES, "PARTITION BY msg_partition ORDER BY msg_offset"
)

SCORE_EVENTS_STREAM = f"""
SELECT msg_partition, msg_offset, msg_key, status, IF(status = 'valid', time_s, NULL) AS transaction_time,
    IF(status = 'valid', amount, NULL) AS amount, fraud_probability, prediction, message
FROM {MESSAGE_RESULTS}
"""

_ROUTED_MESSAGES = f"""(SELECT * EXCLUDE (nodes), {AMOUNT_FEATURES}, {ZERO_TIME_GAPS} FROM {VALID_MESSAGES} JOIN serving
    ON service_no = (msg_offset % services + services) % services)"""
SCORE_WITH_SERVING_MODELS = f"""
WITH chosen AS (
    SELECT service, row_number() OVER (ORDER BY service) - 1 AS service_no, count(*) OVER () AS services,
        IF(model_name IS NULL, 'local', 'run') AS model_source, model_name AS run_id,
        IF(model_name IS NULL, (SELECT threshold FROM model_bundles WHERE bundle = 'deployed'), threshold) AS threshold
    FROM ({SELECT_SERVING_MODEL}) LEFT JOIN {LOADABLE_MODELS} ON model_name = run_id),
serving AS MATERIALIZED (
    SELECT chosen.*, unnest(reference_stats), nodes
    FROM chosen JOIN {LOADABLE_MODELS} ON model_name = coalesce(run_id, ''))
SELECT msg_partition, msg_offset, service, model_source, run_id, threshold, fraud_probability,
    (fraud_probability >= threshold)::int AS prediction
FROM {score_with_model(_ROUTED_MESSAGES, "position", "(SELECT service AS model_name, nodes FROM serving)", "service")}
"""

ROLLING_AMOUNT_STATS_STREAM = f"""
SELECT msg_partition, msg_offset, amount, window_rows, mean_amt, median_amt, threshold_95 FROM {_MESSAGES_WITH_ROLLING_STATS}
"""

SCORE_EVENTS_ROLLING_STREAM = f"""
SELECT msg_partition, msg_offset, amt_to_mean_ratio, amt_to_median_ratio, is_high_amount, fraud_probability, prediction
FROM {scored(adaptive_features(_MESSAGES_WITH_ROLLING_STATS), "position")}
"""

LABEL_ARRIVING_BATCHES_STREAM = f"""
SELECT batch_name, count(*) AS staged_rows, count(is_fraud) AS records, count(*) FILTER (is_fraud = 0) AS class_0,
    count(*) FILTER (is_fraud = 1) AS class_1, records > 0 AS success
FROM {RESOLVED_LABELS} GROUP BY batch_name
"""

DRIFT_MONITOR_STREAM = full_report(PINNED_FEATURES, "labeled_id")


def build_deployment_report_sql(day: str) -> str:
    """Build the SQL for one row of ``monitor_across_deployments``, using the tables as of the end of ``day``."""
    pointer_sql = f"""(SELECT arg_max(current_version, step) FROM {request_outcomes(f"requested_at::date <= '{day}'")})"""
    reference_sql = add_features(
        f"(SELECT * FROM {LABELED} WHERE data_version = (SELECT name FROM version))",
        "labeled_id",
    )
    return f"""WITH version AS MATERIALIZED (SELECT {pointer_sql} AS name),
        run AS MATERIALIZED (
            SELECT first(run_id ORDER BY started_at DESC, run_id) AS run_id
            FROM model_runs JOIN {LOADABLE_MODELS} ON model_name = run_id
            WHERE service = 'scorer-main' AND experiment = 'retraining' AND run_status = 'FINISHED'
                AND started_at::date <= '{day}'),
        in_force AS (SELECT nodes FROM run JOIN {LOADABLE_MODELS} ON model_name = coalesce(run_id, '')),
        so_far AS (SELECT * FROM staging_batches WHERE staged_at::date <= '{day}')
    SELECT DATE '{day}' AS check_day, name AS data_version, run_id,
        report.* EXCLUDE (std_p, min_p, max_p, q25, q50, q75)
    FROM version, run, (
        WITH model_bundles AS (SELECT 'deployed' AS bundle, 0.5 AS threshold, nodes FROM in_force),
            staging_batches AS (FROM so_far)
        FROM ({full_report(reference_sql, "labeled_id")})) report"""


PSI_EVENTS_STREAM = f"""
SELECT grp AS event_day, column_name, current_n, psi, status
FROM {psi_indexes(unpivot_both_sides(HISTORY, VALID_MESSAGES, KEY_COLUMNS, "sent_at::date"))}
"""

LIVE_QUALITY_STREAM = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS scored, {confusion_metrics("prediction = 1", "export_label")}
FROM {join_export_labels(SCORED_MESSAGES)} GROUP BY hour_start
"""

PREDICTION_METRICS_STREAM = f"""
SELECT service, time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, prediction, count(*) AS prediction_count,
    [{", ".join(f"count(*) FILTER (probability <= {bucket / 10})" for bucket in range(1, 11))}] AS probability_buckets,
    coalesce(sum(probability), 0) AS probability_sum, count(inference_time) AS latency_count,
    coalesce(sum(inference_time), 0) AS latency_sum
FROM {LOG} GROUP BY ALL
"""

RECENT_PREDICTION_METRICS_STREAM = prediction_summary(
    RECENT_BY_SERVICE, "service, max(log_id) AS last_log_id,"
)

LATEST_GAUGES_STREAM = f"""
SELECT service, metric, sampled_at, gauge_value, instance FROM {GAUGE_SAMPLES}
QUALIFY row_number() OVER (PARTITION BY service, metric ORDER BY sampled_at DESC, gauge_value DESC, instance) = 1
"""

GAUGE_ALERTS_STREAM = f"""
SELECT alertname, instance, sampled_at AS changed_at, IF(breached, 'firing', 'resolved') AS change_kind, gauge_value,
    coalesce(active_since, lag(active_since) OVER w) AS active_since
FROM {GAUGE_STATES} WINDOW w AS (PARTITION BY alertname, instance ORDER BY sampled_at)
QUALIFY (alert_state = 'firing') != (lag(alert_state, 1, 'inactive') OVER w = 'firing')
"""

RETRAIN_DECISIONS_STREAM = decisions("check_id")
