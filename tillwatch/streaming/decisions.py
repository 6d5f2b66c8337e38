"""Stateful streaming jobs for alert state transitions and retraining decisions with a cooldown.

Each job prepends a few persisted state rows per key to the micro-batch and runs the batch operator. Unlike
per-key state functions, this keeps a skewed key distributed across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.alerts import (
    FRAUD_EXCESS,
    GAUGE_RULES,
    MEAN_LATENCY,
    SERIES_KEYS,
    evaluate_rules,
    get_open_breaches,
    get_state_changes,
    with_alert_state,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.retraining import decide_in_arrival_order, update_last_retrains
from tillwatch.operators.series import filter_finite_samples
from tillwatch.plans.telemetry import load_rules
from tillwatch.schemas import DRIFT_CHECKS, METRIC_SAMPLES
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources.files import append_load_if_absent
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.topics import watch_folder
from tillwatch.streaming.runner import start_stream

ALERT_LOG_SCHEMA = (
    "alertname string, instance string, changed_at timestamp_ntz, change_kind string, gauge_value double, "
    "active_since timestamp_ntz"
)
DECISION_LOG_SCHEMA = (
    "check_id bigint, service string, checked_at timestamp_ntz, alert boolean, decision string, "
    "last_retrain_at timestamp_ntz"
)

_BREACH_SCHEMA = "alertname string, instance string, hold_seconds int, breached boolean, sampled_at timestamp_ntz"


def watch_gauge_alerts(
    spark: SparkSession,
    samples_dir: str,
    alert_log_dir: str,
    progress_dir: str,
    rules_path: str | None = None,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Log one record each time a gauge alert starts firing or resolves. Samples must arrive in event-time order."""
    rules = load_rules(spark, rules_path) if rules_path else GAUGE_RULES
    gauges = [rule.signal for rule in rules]
    if {FRAUD_EXCESS, MEAN_LATENCY} & set(gauges):
        raise ValueError(
            "This job takes only rules on gauges; evaluate rules on counters with the batch job"
        )
    state_table = KeyedTable(
        spark, f"{progress_dir}/breaches", _BREACH_SCHEMA, [*SERIES_KEYS, "sampled_at"]
    )

    def process_batch(samples_df: DataFrame, load_id: str) -> None:
        evaluated_df = evaluate_rules(samples_df, rules).withColumn("is_new", lit(True))
        states_df = materialize(
            with_alert_state(
                union_by_name([evaluated_df, state_table.read(before=load_id)])
            )
        )
        run_concurrently(
            spark,
            lambda: append_load_if_absent(
                get_state_changes(states_df.filter("is_new")), alert_log_dir, load_id
            ),
            lambda: state_table.replace(get_open_breaches(states_df), load_id),
        )

    samples_stream = filter_finite_samples(
        watch_folder(spark, samples_dir, METRIC_SAMPLES, in_order=True), gauges
    )
    return start_stream(
        samples_stream.drop("service", "metric_labels"),
        process_batch,
        progress_dir,
        every_seconds,
    )


def decide_retrains(
    spark: SparkSession,
    checks_dir: str,
    decision_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Log one retraining decision per drift check in arrival order, tracking each service's cooldown across batches."""
    state_table = KeyedTable(
        spark,
        f"{progress_dir}/retrains",
        "service string, checked_at timestamp_ntz",
        ["service"],
    )

    def process_batch(checks_df: DataFrame, load_id: str) -> None:
        last_retrains_df = state_table.read(before=load_id)
        decisions_df = materialize(decide_in_arrival_order(checks_df, last_retrains_df))
        run_concurrently(
            spark,
            lambda: append_load_if_absent(decisions_df, decision_dir, load_id),
            lambda: state_table.replace(
                update_last_retrains(decisions_df, last_retrains_df), load_id
            ),
        )

    checks_stream = watch_folder(spark, checks_dir, DRIFT_CHECKS, in_order=True)
    return start_stream(checks_stream, process_batch, progress_dir, every_seconds)
