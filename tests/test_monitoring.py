"""Edge case tests for rates, alert states, inhibition and throttling."""

import json

import numpy as np
import pytest

from tests.support import at, make_df, collect_sorted_rows, write_rows
from tillwatch.operators.alerts import (
    GAUGE_RULES,
    AlertRule,
    compute_alert_states,
    get_firing_periods,
)
from tillwatch.operators.retraining import decide_in_arrival_order, decide_in_time_order
from tillwatch.operators.routing import with_inhibition
from tillwatch.operators.series import trailing_increase
from tillwatch.operators.spacing import throttle_events
from tillwatch.plans.telemetry import export_metrics, write_alert_history
from tillwatch.schemas import ALERT_EVENTS, DRIFT_CHECKS, METRIC_SAMPLES, PREDICTION_LOG

SECONDS_PER_HOUR = 3600


def sample(seconds: float, value: float, metric: str = "data_drift_score") -> tuple:
    return at(seconds), "scorer", "one", metric, {}, value


def test_trailing_increase_handles_block_boundaries_resets_and_window_bounds(spark):
    samples = [
        (SECONDS_PER_HOUR - 200, 10.0),
        (SECONDS_PER_HOUR - 50, 25.0),
        (SECONDS_PER_HOUR + 40, 4.0),
        (SECONDS_PER_HOUR + 100, 6.0),
        (SECONDS_PER_HOUR + 100.000001, 7.0),
        (9e4, 1.0),
    ]
    series_df = make_df(
        spark,
        "sampled_at timestamp_ntz, total double",
        [(at(t), value) for t, value in samples],
    )
    results = collect_sorted_rows(
        trailing_increase(series_df, [], ["total"]),
        "sampled_at",
        "window_samples",
        "total_increase",
    )
    assert [row[1:] for row in results] == [
        (1, 0),
        (2, 15),
        (3, 19),
        (4, 21),
        (4, 7),
        (1, 0),
    ]


def test_firing_period_spans_multiple_time_slices(spark):
    values = [0.05] * 10 + [0.01] * 4000 + [0.5] + [0.01] * 20 + [0.5] + [0.01] * 21
    samples_df = make_df(
        spark, METRIC_SAMPLES, [sample(15 * n, value) for n, value in enumerate(values)]
    )
    periods_df = get_firing_periods(compute_alert_states(samples_df, GAUGE_RULES))
    assert collect_sorted_rows(
        periods_df, "active_since", "fired_at", "resolved_at", "firing_samples"
    ) == [
        (at(150), at(450), at(15 * 4010), 3980),
        (at(15 * 4032), at(15 * 4052), None, 1),
    ]


def test_loads_alert_rules_from_file(spark, tmp_path):
    base_rule = {
        "signal": "model_recall",
        "direction": "below",
        "severity": "info",
        "component": "it's mine",
    }
    rules = [
        base_rule | {"alertname": name, "limit": limit, "hold_seconds": 10}
        for name, limit in [("Low", 0.5), ("Lower", 0.2)]
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    samples = [
        sample(10 * n, value, "model_recall")
        for n, value in enumerate([0.4, 0.1, 0.1, 0.9])
    ]
    samples_path = write_rows(tmp_path / "samples.parquet", METRIC_SAMPLES, samples)
    history_df = write_alert_history(
        spark, samples_path, f"{tmp_path}/history", f"{tmp_path}/rules.json"
    )
    assert collect_sorted_rows(history_df, "alertname", "fired_at", "component") == [
        ("Low", at(10), "it's mine"),
        ("Lower", at(20), "it's mine"),
    ]
    with pytest.raises(ValueError, match="direction"):
        AlertRule(**rules[0] | {"direction": "near"})


def test_critical_alert_inhibits_warnings_for_five_minutes_exclusive(spark):
    start = SECONDS_PER_HOUR - 100
    alerts = [(start, None, "critical"), (start + 400, "", "Critical")]
    alerts += [
        (start + delay, "", "warning") for delay in (-1, 0, 299.999999, 300, 400)
    ]
    events_df = make_df(
        spark,
        ALERT_EVENTS,
        [
            (at(t), "s", instance, "A", severity, None, None)
            for t, instance, severity in alerts
        ],
    )
    warnings = collect_sorted_rows(
        with_inhibition(events_df).filter("severity = 'warning'"), "fired_at", "muted"
    )
    assert [muted for _, muted in warnings] == [False, True, True, False, False]


def test_throttling_matches_sequential_reference(spark):
    rng = np.random.default_rng(9)
    timelines = {
        "dense": rng.integers(0, 3_000_000, 20_000) / 1000,
        "on the grid": np.arange(0, 3000, 5.0),
        "sparse": rng.integers(0, 3000, 25) * 1.0,
        None: np.concatenate(
            [
                start + rng.integers(0, 9000, 300) / 1000
                for start in (0, 95, 195, 700, 801)
            ]
        ),
    }
    events_df = make_df(
        spark,
        "grp string, t timestamp_ntz",
        [(group, at(t)) for group, ts in timelines.items() for t in ts],
    )
    actual = dict(
        throttle_events(events_df, ["grp"], "t", 100)
        .selectExpr("grp", "picks.micros")
        .collect()
    )
    for group, seconds in timelines.items():
        expected = []
        for micros in np.sort(np.rint(seconds * 1e6).astype(int)):
            if not expected or micros >= expected[-1] + 100_000_000:
                expected.append(micros)
        assert np.diff(actual[group]).tolist() == np.diff(expected).tolist()


def test_late_check_decisions_differ_between_arrival_and_event_time_order(spark):
    sufficient = (500, 500)
    unlabeled = (1000, 0)
    insufficient = (500, 499)
    timeline = [
        (10, sufficient),
        (5, sufficient),
        (29, sufficient),
        (34, unlabeled),
        (34, insufficient),
        (34, sufficient),
        (34, sufficient),
    ]
    rows = [
        (n, "s", at(hour * SECONDS_PER_HOUR), "ok", 0.01, 0.0, 0.0, *counts)
        for n, (hour, counts) in enumerate(timeline)
    ]
    checks_df = make_df(spark, DRIFT_CHECKS, rows)

    def format_decisions(decisions_df):
        return " ".join(
            decision
            for _, decision in collect_sorted_rows(decisions_df, "check_id", "decision")
        )

    assert (
        format_decisions(decide_in_time_order(checks_df))
        == "cooldown retrained retrained cooldown cooldown cooldown cooldown"
    )
    by_arrival_df = decide_in_arrival_order(
        checks_df, checks_df.filter("false").select("service", "checked_at")
    )
    assert (
        format_decisions(by_arrival_df)
        == "retrained cooldown cooldown failed too_little_data retrained cooldown"
    )


def test_histogram_bounds_are_configurable(spark, tmp_path):
    rows = [
        (n, "s", "t", probability, 0, None, 2.0, at(0))
        for n, probability in enumerate([0.25, 0.26, None])
    ]
    log_path = write_rows(tmp_path / "log.parquet", PREDICTION_LOG, rows)
    metrics_df = export_metrics(
        spark,
        log_path,
        f"{tmp_path}/metrics",
        probability_bounds=[0.25],
        latency_bounds=[],
    )
    buckets_df = metrics_df.filter("metric LIKE '%probability_bucket'").selectExpr(
        "metric_labels.le", "metric_value"
    )
    assert collect_sorted_rows(buckets_df) == [("+Inf", 2), ("0.25", 1)]
