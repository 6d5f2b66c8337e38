"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from tillwatch.queries.common_sql import nullify_non_finite
from tillwatch.queries.predictions_sql import PREDICTION_METRIC_SERIES

_SAMPLES = """(SELECT service, instance, metric, metric_labels['prediction'] AS prediction, metric_labels['le'] AS le,
    sampled_at, sample_value FROM metric_samples WHERE isfinite(sample_value))"""

GAUGE_SAMPLES = f"""(SELECT *, sample_value AS gauge_value FROM {_SAMPLES}
    WHERE metric IN ('data_drift_score', 'concept_drift_score', 'model_f1_score', 'model_precision', 'model_recall',
        'drift_alert_triggered', 'training_data_count'))"""


def _series(condition: str, alias: str, keys: str = "instance") -> str:
    return f"(SELECT {keys}, sampled_at, max(sample_value) AS {alias} FROM {_SAMPLES} WHERE {condition} GROUP BY ALL)"


def _increases(series: str, keys: str, *counters: str) -> str:
    """Build SQL that sums counter deltas over each sample's trailing five-minute window using a self-join."""
    delta_exprs = ", ".join(
        f"IF(lead({c}) OVER w < {c}, lead({c}) OVER w, lead({c}) OVER w - {c}) AS {c}_step"
        for c in counters
    )
    sum_exprs = ", ".join(
        f"coalesce(sum({c}_step) FILTER (earlier < sampled_at), 0) AS {c}_increase"
        for c in counters
    )
    return f"""(SELECT {keys}, sampled_at, count(*) AS window_samples, {sum_exprs},
            (epoch_us(sampled_at) - epoch_us(min(earlier))) / 1e6 AS seconds
        FROM {series} JOIN (SELECT {keys}, sampled_at AS earlier, {delta_exprs} FROM {series}
            WINDOW w AS (PARTITION BY {keys} ORDER BY sampled_at)) USING ({keys})
        WHERE earlier BETWEEN sampled_at - INTERVAL 300 SECOND AND sampled_at GROUP BY {keys}, sampled_at)"""


def _alert_states(evaluations: str) -> str:
    """Build SQL for alert states, grouping consecutive breaches by the running count of non-breaches."""
    return f"""(SELECT *, CASE WHEN NOT breached THEN 'inactive'
            WHEN sampled_at >= active_since + to_seconds(hold) THEN 'firing' ELSE 'pending' END AS alert_state
        FROM (SELECT *, IF(breached, min(sampled_at) OVER (PARTITION BY alertname, instance, breaks, breached), NULL)
            AS active_since
        FROM (SELECT *, count(*) FILTER (NOT breached) OVER w AS breaks, lead(sampled_at) OVER w AS next_at
        FROM {evaluations} WINDOW w AS (PARTITION BY alertname, instance ORDER BY sampled_at))))"""


GAUGE_STATES = _alert_states(
    f"""(SELECT *, IF(above, gauge_value > bound, gauge_value < bound) AS breached
    FROM {_series("true", "gauge_value", "instance, metric")} JOIN (VALUES
        ('DataDriftDetected', 'data_drift_score', false, 0.05::double, 300, 'warning', 'monitoring'),
        ('ConceptDriftDetected', 'concept_drift_score', true, 0.1, 300, 'critical', 'monitoring'),
        ('ModelPerformanceDegraded', 'model_f1_score', false, 0.5, 600, 'critical', 'model')
    ) rules(alertname, metric, above, bound, hold, severity, component) USING (metric))"""
)

_RATIO_STATES = _alert_states(
    f"""(SELECT *, fraud_total > normal_total AS breached, 'HighFraudPredictionRatio' AS alertname,
        300 AS hold, 'warning' AS severity, 'monitoring' AS component
    FROM {_series("metric = 'fraud_predictions_total' AND prediction = '0'", "normal_total")}
    NATURAL JOIN {_series("metric = 'fraud_predictions_total' AND prediction = '1'", "fraud_total")})"""
)

_LATENCY_SERIES = f"""(SELECT * FROM {_series("metric = 'inference_latency_seconds_sum'", "spent")}
    NATURAL JOIN {_series("metric = 'inference_latency_seconds_count'", "served")})"""
_LATENCY_STATES = _alert_states(
    f"""(SELECT *, spent_increase / nullif(served_increase, 0) AS mean_latency,
        coalesce(mean_latency > 1, false) AS breached, 'InferenceLatencyHigh' AS alertname,
        120 AS hold, 'warning' AS severity, 'api' AS component
    FROM {_increases(_LATENCY_SERIES, "instance", "spent", "served")})"""
)

DASHBOARD_GAUGES = f"""
SELECT instance, metric, sampled_at, gauge_value, CASE metric
    WHEN 'data_drift_score' THEN IF(gauge_value >= 0.1, 'red', IF(gauge_value >= 0.05, 'yellow', 'green'))
    WHEN 'concept_drift_score' THEN IF(gauge_value >= 0.1, 'red', 'green')
    WHEN 'model_precision' THEN IF(gauge_value >= 0.01, 'red', IF(gauge_value >= 0.001, 'yellow', 'green'))
    WHEN 'model_recall' THEN IF(gauge_value >= 0.8, 'green', IF(gauge_value >= 0.5, 'yellow', 'red'))
    WHEN 'drift_alert_triggered' THEN IF(gauge_value >= 1, 'red', 'green')
    WHEN 'model_f1_score' THEN 'green' END AS color
FROM {GAUGE_SAMPLES}
QUALIFY row_number() OVER (PARTITION BY instance, metric ORDER BY sampled_at DESC, gauge_value DESC) = 1
"""

PREDICTION_TOTALS_BY_CLASS = f"""
SELECT service, eval_at, prediction, sum(sample_value) AS total, count(*) AS series_count
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, sampled_at - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS eval_at
    FROM {_SAMPLES} WHERE metric = 'fraud_predictions_total' AND prediction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service, instance, prediction, eval_at ORDER BY sampled_at DESC, sample_value DESC) = 1)
GROUP BY ALL
"""

_BUCKET_SERIES = _series(
    "metric = 'inference_latency_seconds_bucket' AND le IS NOT NULL",
    "total",
    "instance, le",
)
LATENCY_BUCKET_RATES = f"""
SELECT instance, le, sampled_at, window_samples, total_increase AS increase, total_increase / nullif(seconds, 0) AS rate
FROM {_increases(_BUCKET_SERIES, "instance, le", "total")}
"""

GAUGE_ALERT_STATES = f"""
SELECT alertname, instance, sampled_at, gauge_value, alert_state, active_since FROM {GAUGE_STATES}
"""

FRAUD_RATIO_ALERT_STATES = f"""
SELECT instance, sampled_at, normal_total, fraud_total, alert_state, active_since FROM {_RATIO_STATES}
"""

LATENCY_ALERT_STATES = f"SELECT instance, sampled_at, mean_latency, alert_state, active_since FROM {_LATENCY_STATES}"

EVALUATE_ALERT_RULES = f"""
SELECT alertname, instance, active_since, min(sampled_at) AS fired_at, last(next_at ORDER BY sampled_at) AS resolved_at,
    count(*) AS firing_samples, severity, component
FROM ({GAUGE_STATES} UNION ALL BY NAME {_RATIO_STATES} UNION ALL BY NAME {_LATENCY_STATES})
WHERE alert_state = 'firing' GROUP BY ALL
"""

INHIBIT_ALERTS = """
WITH alerts AS (
    SELECT alertname, coalesce(instance, '') AS instance, coalesce(severity, '') AS severity, fired_at,
        count(*) AS copies
    FROM alert_events GROUP BY ALL)
SELECT *, severity = 'warning' AND EXISTS (
    SELECT * FROM alerts other WHERE other.severity = 'critical' AND other.alertname = alerts.alertname
        AND other.instance = alerts.instance AND other.fired_at <= alerts.fired_at
        AND alerts.fired_at < other.fired_at + INTERVAL 5 MINUTE) AS muted
FROM alerts
"""

ROUTE_ALERT_NOTIFICATIONS = f"""
WITH RECURSIVE heard AS MATERIALIZED (SELECT * FROM ({INHIBIT_ALERTS}) WHERE NOT muted),
sent(alertname, notified_at, notification_no) AS (
    SELECT alertname, min(fired_at), 1::bigint FROM heard GROUP BY alertname
    UNION ALL
    SELECT alertname, min(fired_at), notification_no + 1 FROM sent JOIN heard USING (alertname)
    WHERE fired_at >= notified_at + INTERVAL 12 HOUR GROUP BY alertname, notification_no)
SELECT alertname, notified_at, notification_no, count(*) AS alert_count, count(DISTINCT instance) AS instance_count,
    bool_or(severity = 'critical') AS has_critical
FROM sent JOIN heard USING (alertname)
WHERE fired_at >= notified_at AND fired_at < notified_at + INTERVAL 12 HOUR GROUP BY ALL
"""

# The metric_samples and alert_events CTEs shadow the tables read by EVALUATE_ALERT_RULES and ROUTE_ALERT_NOTIFICATIONS.
ALERTS_FROM_PREDICTION_LOG = f"""
WITH scrapes AS MATERIALIZED ({PREDICTION_METRIC_SERIES}),
metric_samples AS MATERIALIZED (
    SELECT sampled_at, service, service AS instance,
        unnest(['fraud_predictions_total', 'fraud_predictions_total', 'inference_latency_seconds_sum',
            'inference_latency_seconds_count', 'model_f1_score']) AS metric,
        unnest([MAP {{'prediction': '0'}}, MAP {{'prediction': '1'}}]) AS metric_labels,
        unnest([normal_total, fraud_total, latency_sum, latency_count, model_f1_score]) AS sample_value
    FROM scrapes),
history AS MATERIALIZED ({EVALUATE_ALERT_RULES}),
alert_events AS MATERIALIZED (
    SELECT alertname, instance, severity, sampled_at AS fired_at FROM history JOIN scrapes ON instance = service
    WHERE sampled_at >= history.fired_at AND (sampled_at < resolved_at) IS NOT false)
SELECT history.*, notified_at FROM history ASOF JOIN ({ROUTE_ALERT_NOTIFICATIONS}) outbox
ON history.alertname = outbox.alertname AND fired_at >= notified_at
"""


def decisions(order_by: str) -> str:
    """Build SQL for each service's retraining decisions in ``order_by`` order, with one recursive step per retrain."""
    return f"""WITH RECURSIVE checks AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY service ORDER BY {order_by}) AS step,
            coalesce(check_status = 'ok' AND (drift_score < 0.05 OR max_psi > 0.1 OR ks_statistic > 0.1), false)
                AS alert,
            coalesce(staging_rows, 0) + coalesce(labeled_rows, 0) >= 1000 AS enough
        FROM {nullify_non_finite("drift_checks", ["drift_score", "max_psi", "ks_statistic"])}),
    retrains(service, retrain_step, last_retrain_at) AS (
        SELECT DISTINCT service, 0::bigint, NULL::timestamp FROM checks
        UNION ALL
        SELECT service, min(step), arg_min(checked_at, step) FROM retrains JOIN checks USING (service)
        WHERE step > retrain_step AND alert AND enough AND labeled_rows > 0
            AND (last_retrain_at IS NULL OR checked_at >= last_retrain_at + INTERVAL 24 HOUR)
        GROUP BY service)
    SELECT check_id, checks.service, checked_at, alert,
        CASE WHEN NOT alert THEN 'no_alert' WHEN checked_at < last_retrain_at + INTERVAL 24 HOUR THEN 'cooldown'
            WHEN NOT enough THEN 'too_little_data' WHEN labeled_rows > 0 THEN 'retrained' ELSE 'failed' END AS decision,
        last_retrain_at
    FROM checks ASOF JOIN retrains ON checks.service = retrains.service AND step > retrain_step"""


RETRAIN_DECISIONS = decisions("checked_at, check_id")
