"""DuckDB SQL equivalents of the queries in ``predictions``."""

from tillwatch.queries.common_sql import (
    LOG,
    confusion_metrics,
    pr_curve,
    score_distribution,
)

_QUALITY = ("tp", "fp", "tn", "fn", "precision_score", "recall_score", "f1_score")


def prediction_summary(rows: str, select_prefix: str = "") -> str:
    """Build SQL that summarizes predictions, grouped by the non-aggregate columns in ``select_prefix``.

    A non-empty ``select_prefix`` must end with a comma.
    """
    return f"""SELECT * REPLACE ({", ".join(f"IF(tp + fp + tn + fn > 0, {name}, NULL) AS {name}" for name in _QUALITY)})
        FROM (SELECT {select_prefix} count(*) AS total_predictions, avg(probability) AS mean_probability,
            stddev_pop(probability) AS std_probability, avg(prediction) AS fraud_ratio,
            avg(inference_time) AS avg_inference_time, {confusion_metrics("prediction = 1", "actual_label")}
        FROM {rows} GROUP BY ALL) WHERE total_predictions > 0"""


PREDICTION_DISTRIBUTION = f"""
SELECT service, count(probability) AS n, {score_distribution("probability")} FROM {LOG} GROUP BY service
"""

PRECISION_RECALL_CURVE = f"SELECT threshold, tp, fp, precision_score, recall_score, f1_score FROM {pr_curve(LOG, '0')}"

BEST_F1_THRESHOLD = f"""
SELECT grp AS service, labeled_rows, threshold, precision_score, recall_score, f1_score FROM {pr_curve(LOG, "service")}
QUALIFY row_number() OVER (PARTITION BY grp ORDER BY f1_score DESC, threshold) = 1
"""

AVERAGE_PRECISION = f"""
SELECT grp AS service, labeled_rows, frauds, sum(area) AS auprc FROM {pr_curve(LOG, "service")} GROUP BY ALL
"""

CLASSIFICATION_REPORT = """
WITH used AS (SELECT * FROM prediction_log WHERE actual_label IN (0, 1)),
classes AS (
    SELECT label::varchar AS report_row, coalesce(hits / nullif(calls, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score, support
    FROM (SELECT label, count(*) FILTER (prediction = label AND actual_label = label) AS hits,
            count(*) FILTER (prediction = label) AS calls, count(*) FILTER (actual_label = label) AS support
        FROM range(2) labels(label) LEFT JOIN used ON true GROUP BY label)),
total AS (SELECT count(*) AS n, coalesce(avg((prediction = actual_label)::int), 0) AS accuracy FROM used)
SELECT * FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, n FROM total
UNION ALL SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), n FROM classes, total GROUP BY n
UNION ALL SELECT 'weighted avg', sum(precision_score * weight), sum(recall_score * weight), sum(f1_score * weight), n
    FROM (SELECT *, support / greatest(n, 1) AS weight FROM classes, total) GROUP BY n
"""

THRESHOLD_RULE_OUTCOMES = f"""
SELECT rule_name, threshold, count(*) FILTER (called) AS flagged, {confusion_metrics("called", "actual_label")}
FROM (SELECT *, IF(rule_name = 'serving', probability >= threshold, probability > threshold) AS called
    FROM (SELECT unnest(['serving', 'evaluation', 'drift']) AS rule_name,
            unnest([threshold, threshold, 0.5]) AS threshold
        FROM model_bundles WHERE bundle = 'deployed')
    LEFT JOIN {LOG} ON true)
GROUP BY rule_name, threshold
"""

RECENT_PREDICTION_METRICS = prediction_summary(
    f"(SELECT * FROM {LOG} ORDER BY log_id DESC LIMIT 1000)"
)

RECENT_BY_SERVICE = f"""(SELECT * FROM {LOG}
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY log_id DESC) <= 1000)"""

EXPORT_MODEL_GAUGES = f"""
SELECT service, unnest(['model_f1_score', 'model_precision', 'model_recall']) AS metric,
    unnest([f1_score, precision_score, recall_score]) AS metric_value
FROM ({prediction_summary(RECENT_BY_SERVICE, "service,")}) WHERE f1_score IS NOT NULL
"""

DAILY_MODEL_QUALITY = f"""
SELECT *, f1_score < 0.5 AS degraded FROM ({prediction_summary(LOG, "service, logged_at::date AS log_day,")})
"""

EXPORT_PREDICTION_METRICS = f"""
WITH observed AS (
    SELECT service, 'fraud_prediction_probability' AS histogram, probability AS x,
        '0.1 0.2 0.3 0.4 0.5 0.6 0.7 0.8 0.9 1.0 +Inf' AS bounds FROM {LOG}
    UNION ALL SELECT service, 'inference_latency_seconds', inference_time,
        '0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf' FROM {LOG})
SELECT service, 'fraud_predictions_total' AS metric, label::varchar AS tag,
    (count(*) FILTER (prediction = label))::double AS metric_value
FROM prediction_log, range(2) labels(label) GROUP BY ALL
UNION ALL SELECT service, histogram || '_bucket', tag, count(*) FILTER (x <= tag::double)
    FROM (SELECT *, unnest(string_split(bounds, ' ')) AS tag FROM observed) GROUP BY ALL
UNION ALL SELECT service, histogram || '_count', '', count(x) FROM observed GROUP BY ALL
UNION ALL SELECT service, histogram || '_sum', '', coalesce(sum(x), 0) FROM observed GROUP BY ALL
"""

# Sum latencies as decimals so floating-point error cannot push a mean of exactly one second over the alert threshold.
PREDICTION_METRIC_SERIES = f"""
SELECT * EXCLUDE (tp, fp, fn),
    IF(labeled_rows > 0, coalesce(tp / nullif(tp + fp, 0), 0), NULL) AS model_precision,
    IF(labeled_rows > 0, coalesce(tp / nullif(tp + fn, 0), 0), NULL) AS model_recall,
    IF(labeled_rows > 0, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), NULL) AS model_f1_score
FROM (SELECT service,
        time_bucket(INTERVAL 15 SECOND, logged_at - INTERVAL 1 MICROSECOND) + INTERVAL 15 SECOND AS sampled_at,
        count(*) FILTER (prediction = 0) OVER so_far AS normal_total,
        count(*) FILTER (prediction = 1) OVER so_far AS fraud_total,
        count(inference_time) OVER so_far AS latency_count,
        coalesce(sum(inference_time::decimal(38, 18)) OVER so_far, 0)::double AS latency_sum,
        count(*) FILTER (actual_label IN (0, 1)) OVER recent AS labeled_rows,
        count(*) FILTER (prediction = 1 AND actual_label = 1) OVER recent AS tp,
        count(*) FILTER (prediction = 1 AND actual_label = 0) OVER recent AS fp,
        count(*) FILTER (prediction = 0 AND actual_label = 1) OVER recent AS fn
    FROM {LOG}
    WINDOW so_far AS (PARTITION BY service ORDER BY logged_at, log_id),
        recent AS (PARTITION BY service ORDER BY logged_at, log_id ROWS 999 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY service, sampled_at ORDER BY logged_at DESC, log_id DESC) = 1)
"""
