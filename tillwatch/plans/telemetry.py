"""Service telemetry jobs: metric exports, alert history and the notification outbox."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.alerts import (
    STANDARD_RULES,
    AlertRule,
    compute_alert_states,
    get_sent_alerts,
    get_firing_periods,
)
from tillwatch.operators.predictions import (
    LATENCY_BOUNDS,
    PROBABILITY_BOUNDS,
    RECENT_PREDICTIONS,
    RUNNING_SERIES,
    SCRAPE_SECONDS,
    exported_metrics,
    quality_gauges,
    running_metrics,
)
from tillwatch.operators.routing import (
    REPEAT_SECONDS,
    build_notifications,
    with_notified_at,
)
from tillwatch.operators.series import to_metric_samples
from tillwatch.schemas import ALERT_EVENTS, METRIC_SAMPLES, PREDICTION_LOG
from tillwatch.session import run_concurrently, stored
from tillwatch.sources.files import read_json, replace_table
from tillwatch.sources.keyed_table import KeyedTable


def export_metrics(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    probability_bounds: Sequence[float] = PROBABILITY_BOUNDS,
    latency_bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Write each service's prediction counters and histograms as a long-format table of name, labels and value."""
    prediction_log = spark.read.schema(PREDICTION_LOG).parquet(log_path)
    return replace_table(
        exported_metrics(prediction_log, probability_bounds, latency_bounds),
        output_path,
    )


def export_quality_gauges(
    spark: SparkSession, log_path: str, gauge_dir: str, size: int = RECENT_PREDICTIONS
) -> DataFrame:
    """Upsert each service's F1, precision and recall gauges from its most recent predictions.

    Gauges keep their previous values if no labels are available.
    """
    table = KeyedTable(
        spark,
        gauge_dir,
        "service string, metric string, metric_value double",
        ["service", "metric"],
    )
    table.upsert(
        quality_gauges(spark.read.schema(PREDICTION_LOG).parquet(log_path), size)
    )
    return table.read()


def backfill_metric_samples(
    spark: SparkSession,
    log_path: str,
    samples_path: str,
    scrape_seconds: int = SCRAPE_SECONDS,
    size: int = RECENT_PREDICTIONS,
) -> DataFrame:
    """Write each service's cumulative counters and sliding-window quality gauges as samples for alerts and dashboards.

    Returns the same metrics in wide format, with one row per service and timestamp.
    """
    metrics = stored(
        running_metrics(
            spark.read.schema(PREDICTION_LOG).parquet(log_path), scrape_seconds, size
        )
    )
    replace_table(to_metric_samples(metrics, RUNNING_SERIES), samples_path)
    return metrics


def load_rules(spark: SparkSession, path: str) -> list[AlertRule]:
    """Load alert rules from a JSON array of objects with AlertRule fields."""
    return [AlertRule(**fields) for fields in read_json(spark, path)]


def write_alert_history(
    spark: SparkSession,
    samples_path: str,
    history_path: str,
    rules_path: str | None = None,
) -> DataFrame:
    """Evaluate alert rules (default: ``STANDARD_RULES``) and write their firing periods."""
    return replace_table(
        get_firing_periods(_alert_states(spark, samples_path, rules_path)), history_path
    )


def raise_alerts(
    spark: SparkSession,
    samples_path: str,
    history_path: str,
    outbox_path: str,
    rules_path: str | None = None,
    repeat_seconds: int = REPEAT_SECONDS,
) -> DataFrame:
    """Evaluate alert rules once and write both the alert history and the notification outbox.

    No notifications are sent. Returns the history with the notification time of each firing period's first alert.
    """
    states = stored(
        _alert_states(spark, samples_path, rules_path).filter(
            "alert_state = 'firing' OR was_firing"
        )
    )
    history, outbox = run_concurrently(
        spark,
        lambda: replace_table(get_firing_periods(states), history_path),
        lambda: replace_table(
            build_notifications(get_sent_alerts(states), repeat_seconds), outbox_path
        ),
    )
    return with_notified_at(history, outbox)


def write_outbox(
    spark: SparkSession,
    alerts_path: str,
    outbox_path: str,
    repeat_seconds: int = REPEAT_SECONDS,
) -> DataFrame:
    """Write notifications for incoming alerts to the outbox without sending them."""
    alerts = spark.read.schema(ALERT_EVENTS).parquet(alerts_path)
    return replace_table(build_notifications(alerts, repeat_seconds), outbox_path)


def _alert_states(
    spark: SparkSession, samples_path: str, rules_path: str | None
) -> DataFrame:
    rules = load_rules(spark, rules_path) if rules_path else STANDARD_RULES
    return compute_alert_states(
        spark.read.schema(METRIC_SAMPLES).parquet(samples_path), rules
    )
