"""Alert rules over scraped metrics: a rule fires for an instance once its condition has held long enough."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.operators.frames import aggregate, union_by_name
from tillwatch.operators.ordering import RangePartitionedOrder
from tillwatch.operators.series import (
    class_totals,
    mean_latencies,
    filter_finite_samples,
)
from tillwatch.session import materialize

SERIES_KEYS = ("alertname", "instance")

# Signals that are derived from counters. Any other signal is the name of a gauge.
FRAUD_EXCESS = "fraud_excess"
MEAN_LATENCY = "mean_latency"


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when ``signal`` stays strictly above or below ``limit`` for ``hold_seconds``."""

    alertname: str
    signal: str
    direction: Literal["above", "below"]
    limit: float
    hold_seconds: int
    severity: str
    component: str

    def __post_init__(self):
        if self.direction not in ("above", "below"):
            raise ValueError(
                f"Rule {self.alertname}: direction must be 'above' or 'below', not {self.direction!r}"
            )

    def evaluate(self, value: Column) -> Column:
        """Return a struct with the rule's labels and whether the value breaches its threshold."""
        breached = (
            value > self.limit if self.direction == "above" else value < self.limit
        )
        labels = ("alertname", "hold_seconds", "severity", "component")
        return struct(
            breached.alias("breached"),
            *[lit(getattr(self, name)).alias(name) for name in labels],
        )


# The standard rule set.
GAUGE_RULES = (
    AlertRule(
        "DataDriftDetected",
        "data_drift_score",
        "below",
        0.05,
        300,
        "warning",
        "monitoring",
    ),
    AlertRule(
        "ConceptDriftDetected",
        "concept_drift_score",
        "above",
        0.1,
        300,
        "critical",
        "monitoring",
    ),
    AlertRule(
        "ModelPerformanceDegraded",
        "model_f1_score",
        "below",
        0.5,
        600,
        "critical",
        "model",
    ),
)
FRAUD_RATIO_RULE = AlertRule(
    "HighFraudPredictionRatio", FRAUD_EXCESS, "above", 0.0, 300, "warning", "monitoring"
)
LATENCY_RULE = AlertRule(
    "InferenceLatencyHigh", MEAN_LATENCY, "above", 1.0, 120, "warning", "api"
)
STANDARD_RULES = (*GAUGE_RULES, FRAUD_RATIO_RULE, LATENCY_RULE)


def evaluate_rules(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return the signal value and a breached flag for each rule, instance and time at which the signal was sampled."""
    if not rules or len({rule.alertname for rule in rules}) < len(rules):
        raise ValueError(
            "Give at least one alert rule, and give each rule a name of its own"
        )
    required_signals = {rule.signal for rule in rules}
    signal_dfs = []
    if gauges := sorted(required_signals - {FRAUD_EXCESS, MEAN_LATENCY}):
        gauge_samples = filter_finite_samples(samples, gauges).withColumnRenamed(
            "metric", "signal"
        )
        signal_dfs.append(
            aggregate(
                gauge_samples,
                ["signal", "instance", "sampled_at"],
                "max(sample_value) AS value",
            )
        )
    if FRAUD_EXCESS in required_signals:
        excess_expr = "fraud_total - normal_total AS value"
        signal_dfs.append(
            class_totals(samples).selectExpr(
                "*", f"'{FRAUD_EXCESS}' AS signal", excess_expr
            )
        )
    if MEAN_LATENCY in required_signals:
        signal_dfs.append(
            mean_latencies(samples).selectExpr(
                "*", f"'{MEAN_LATENCY}' AS signal", "mean_latency AS value"
            )
        )
    rule_results = [
        when(col("signal") == rule.signal, rule.evaluate(col("value")))
        for rule in rules
    ]
    evaluations = union_by_name(signal_dfs).select(
        "*", inline(array_compact(array(*rule_results)))
    )
    return evaluations.drop("signal").fillna(False, ["breached"])


def with_alert_state(evaluations: DataFrame) -> DataFrame:
    """Add alert_state ('inactive', 'pending' or 'firing') and active_since, the start of the continuous breach.

    Also adds was_firing, whether the previous evaluation was firing, and run_since, which matches active_since
    but is also set on the evaluation that ends a breach.
    """
    ordering = RangePartitionedOrder(
        materialize(evaluations), ["sampled_at"], SERIES_KEYS, carry=["breached"]
    )
    lag_columns = {
        "_was_breached": ordering.previous("breached"),
        "_was_at": ordering.previous("sampled_at"),
    }
    breach_start = expr("IF(breached AND _was_breached IS NOT true, sampled_at, NULL)")
    df = (
        ordering.distribute()
        .withColumns(lag_columns)
        .withColumn("_start", breach_start)
    )
    df = ordering.with_earlier_max(df, "_start", "_last")
    active_since = "coalesce(_start, _last)"
    fires_at = f"{active_since} + INTERVAL '1' SECOND * hold_seconds"
    return df.selectExpr(
        *evaluations.columns,
        f"IF(breached, IF(sampled_at >= {fires_at}, 'firing', 'pending'), 'inactive') AS alert_state",
        f"IF(breached, {active_since}, NULL) AS active_since",
        f"IF(breached OR _was_breached, {active_since}, NULL) AS run_since",
        f"coalesce(_was_breached AND _was_at >= {fires_at}, false) AS was_firing",
    )


def compute_alert_states(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Compute the alert state for each rule, instance and evaluation time."""
    return with_alert_state(evaluate_rules(samples, rules))


def get_firing_periods(states: DataFrame) -> DataFrame:
    """Return one row per breach that lasted long enough to fire. resolved_at is null while it is still firing."""
    periods = aggregate(
        states.filter("alert_state = 'firing' OR was_firing").withColumn(
            "active_since", col("run_since")
        ),
        [*SERIES_KEYS, "active_since", "severity", "component"],
        "min(IF(breached, sampled_at, NULL)) AS fired_at",
        "min(IF(breached, NULL, sampled_at)) AS resolved_at",
        "count_if(breached) AS firing_samples",
    )
    return periods.select(
        *SERIES_KEYS,
        "active_since",
        "fired_at",
        "resolved_at",
        "firing_samples",
        "severity",
        "component",
    )


def get_sent_alerts(states: DataFrame) -> DataFrame:
    """Return the alerts sent to the router, one per firing evaluation."""
    return states.filter("alert_state = 'firing'").selectExpr(
        "sampled_at AS fired_at", *SERIES_KEYS, "severity", "component"
    )


def get_state_changes(states: DataFrame) -> DataFrame:
    """Return the evaluations at which an alert transitions to 'firing' or 'resolved'."""
    return states.filter("was_firing != (alert_state = 'firing')").selectExpr(
        *SERIES_KEYS,
        "sampled_at AS changed_at",
        "IF(was_firing, 'resolved', 'firing') AS change_kind",
        "value AS gauge_value",
        "run_since AS active_since",
    )


def get_open_breaches(states: DataFrame) -> DataFrame:
    """Return the first and latest evaluation of the ongoing breach for each series that is still in breach.

    Prepending these rows to later evaluations lets ``with_alert_state`` resume from the previous state.
    """
    latest = aggregate(
        states,
        [*SERIES_KEYS, "hold_seconds"],
        "max(struct(sampled_at, active_since)) AS latest",
    )
    endpoints_expr = "explode(array_distinct(array(latest.active_since, latest.sampled_at))) AS sampled_at"
    return latest.filter("latest.active_since IS NOT NULL").selectExpr(
        *SERIES_KEYS, "hold_seconds", "true AS breached", endpoints_expr
    )
