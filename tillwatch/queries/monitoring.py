"""Queries over service telemetry: dashboards, alerts, notifications and retraining decisions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.alerts import (
    FRAUD_RATIO_RULE,
    GAUGE_RULES,
    LATENCY_RULE,
    compute_alert_states,
)
from tillwatch.operators.retraining import decide_in_time_order
from tillwatch.operators.routing import with_inhibition
from tillwatch.operators.series import (
    bucket_rates,
    latest_gauges,
    prediction_totals,
    with_color,
)
from tillwatch.plans.telemetry import (
    backfill_metric_samples,
    raise_alerts,
    write_alert_history,
    write_outbox,
)
from tillwatch.session import work_folder
from tillwatch.sources.tables import read_table, table_path

_STATE = ("alert_state", "active_since")


def dashboard_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and status color of each gauge per instance."""
    return with_color(latest_gauges(_read_samples(spark, data_dir), "instance"))


def prediction_totals_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum prediction counters across instances, by service and class, at five-minute intervals."""
    return prediction_totals(_read_samples(spark, data_dir))


def latency_bucket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute rate of each latency bucket, accounting for counter resets."""
    return bucket_rates(_read_samples(spark, data_dir))


def gauge_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states of the data drift, concept drift and model quality alerts at each sample."""
    states_df = compute_alert_states(_read_samples(spark, data_dir), GAUGE_RULES)
    return states_df.selectExpr(
        "alertname", "instance", "sampled_at", "value AS gauge_value", *_STATE
    )


def fraud_ratio_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-instance states of the fraud ratio alert (more fraud predictions than normal ones)."""
    states_df = compute_alert_states(_read_samples(spark, data_dir), [FRAUD_RATIO_RULE])
    return states_df.select(
        "instance", "sampled_at", "normal_total", "fraud_total", *_STATE
    )


def latency_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-instance states of the latency alert (mean latency above one second)."""
    states_df = compute_alert_states(_read_samples(spark, data_dir), [LATENCY_RULE])
    return states_df.select("instance", "sampled_at", "mean_latency", *_STATE)


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five standard alert rules and return their firing intervals."""
    return write_alert_history(
        spark,
        table_path(data_dir, "metric_samples"),
        work_folder(spark, "alert-history"),
    )


def alerts_from_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill metrics from the prediction log and return alert firing intervals with their notification times."""
    work_dir = work_folder(spark, "alerting")
    backfill_metric_samples(
        spark, table_path(data_dir, "prediction_log"), f"{work_dir}/samples"
    )
    return raise_alerts(
        spark, f"{work_dir}/samples", f"{work_dir}/history", f"{work_dir}/outbox"
    )


def inhibit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming alerts and flag those inhibited by a critical alert."""
    return with_inhibition(read_table(spark, data_dir, "alert_events"))


def route_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outbox: at most one notification per alert name every twelve hours, with a summary of its alerts."""
    return write_outbox(
        spark, table_path(data_dir, "alert_events"), work_folder(spark, "outbox")
    )


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decision for each drift check, applying the minimum row count and 24-hour cooldown."""
    return decide_in_time_order(read_table(spark, data_dir, "drift_checks"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
