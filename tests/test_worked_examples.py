"""End-to-end query tests on small tables with hand-computed expected results."""

from datetime import date
from math import exp, inf, log, nan

import pytest

from tests.support import (
    STUMP_BUNDLE,
    at,
    message,
    make_payload,
    collect_sorted_rows,
    write_rows,
)
from tillwatch.operators import serving
from tillwatch.operators.scoring import TreeNode
from tillwatch.plans.drift import report_drift
from tillwatch.plans.telemetry import backfill_metric_samples
from tillwatch.queries import drift, ingest, models, monitoring, predictions, streams
from tillwatch.schemas import PAYLOAD_COLUMNS, TABLES
from tillwatch.sources.models import ModelNotFoundError
from tillwatch.streaming.scoring import score_for_services

SECONDS_PER_DAY = 86_400
LOW, HIGH = 1 / (1 + exp(1)), 1 / (1 + exp(-1))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes all standard tables, leaving any without supplied rows empty."""

    def write_tables(**rows_by_table: list) -> str:
        for name, schema in TABLES.items():
            write_rows(
                tmp_path / f"{name}.parquet", schema, rows_by_table.get(name, [])
            )
        return str(tmp_path)

    return write_tables


def model(mean_amount: float, threshold: float = 0.5, **id_fields: str) -> dict:
    """Build a model record that scores HIGH for amounts at or above ``mean_amount`` and LOW for those below."""
    nodes = [
        TreeNode(0, 0, "amt_to_mean_ratio", 1.0, 1, 2, 1),
        TreeNode(0, 1, leaf=-1.0),
        TreeNode(0, 2, leaf=1.0),
    ]
    stats = STUMP_BUNDLE.reference_stats._replace(mean_amt=mean_amount)._asdict()
    tree_fields = {
        "features": ["amt_to_mean_ratio"],
        "nodes": [node._asdict() for node in nodes],
    }
    return {
        "threshold": threshold,
        "reference_stats": stats,
        **tree_fields,
        **id_fields,
    }


def run(
    run_id: str,
    service: str,
    experiment="initial_training",
    status="FINISHED",
    **fields,
) -> dict:
    metadata = {
        "service": service,
        "experiment": experiment,
        "run_status": status,
        "started_at": at(0),
    }
    return {"run_id": run_id, "artifact_uri": f"runs/{run_id}", **metadata, **fields}


def make_transaction(amount: float | None, **fields) -> dict:
    return dict.fromkeys(PAYLOAD_COLUMNS, 0.0) | {"amount": amount} | fields


def sample(
    seconds: float,
    metric: str,
    value: float | None,
    instance: str = "one",
    **labels: str,
) -> tuple:
    return at(seconds), "s", instance, metric, labels, value


def make_log_entry(
    log_id: int,
    seconds: float,
    prediction: int,
    label: int | None = None,
    latency=None,
    service="s",
) -> tuple:
    return log_id, service, "t", 0.5, prediction, label, latency, at(seconds)


GAUGE_SAMPLES = [
    sample(0, "model_recall", 0.9),
    sample(15, "model_recall", 0.5),
    sample(15, "model_recall", 0.2),
    sample(30, "model_recall", nan),
    sample(15, "model_recall", 0.5, "a"),
    sample(0, "data_drift_score", 0.1),
    sample(0, "training_data_count", 7),
    sample(0, "unknown_gauge", 1),
]


def test_dashboard_gauges(spark, tables):
    assert collect_sorted_rows(
        monitoring.dashboard_gauges(spark, tables(metric_samples=GAUGE_SAMPLES))
    ) == [
        ("a", "model_recall", at(15), 0.5, "yellow"),
        ("one", "data_drift_score", at(0), 0.1, "red"),
        ("one", "model_recall", at(15), 0.5, "yellow"),
        ("one", "training_data_count", at(0), 7, None),
    ]


def test_latest_gauges_stream(spark, tables):
    assert collect_sorted_rows(
        streams.latest_gauges_stream(spark, tables(metric_samples=GAUGE_SAMPLES))
    ) == [
        ("s", "data_drift_score", at(0), 0.1, "one"),
        ("s", "model_recall", at(15), 0.5, "a"),
        ("s", "training_data_count", at(0), 7, "one"),
    ]


def test_prediction_totals_use_latest_count_per_instance(spark, tables):
    counts = [
        (10, 50, "one"),
        (300, 4, "one"),
        (290, 30, "two"),
        (301, 9, "one"),
        (302, None, "two"),
    ]
    counter = "fraud_predictions_total"
    samples = [
        sample(time, counter, value, instance, prediction="1")
        for time, value, instance in counts
    ]
    totals_df = monitoring.prediction_totals_by_class(
        spark, tables(metric_samples=samples)
    )
    assert collect_sorted_rows(totals_df) == [
        ("s", at(300), "1", 34, 2),
        ("s", at(600), "1", 9, 1),
    ]


def test_large_count_outside_window_does_not_mask_counter_reset(spark, tables):
    counts = [(0, 1e18), (15, 5), (1000, 20), (1015, 25), (1030, 4)]
    samples = [
        sample(time, "inference_latency_seconds_bucket", value, le="1.0")
        for time, value in counts
    ]
    rates = collect_sorted_rows(
        monitoring.latency_bucket_rates(spark, tables(metric_samples=samples))
    )
    assert [row[3:] for row in rates] == [
        (1, 0, None),
        (2, 5, 1 / 3),
        (1, 0, None),
        (2, 5, 1 / 3),
        (3, 9, 0.3),
    ]


def test_latency_alert_states(spark, tables):
    scrapes = [(0, 0, 0), (60, 20, 10), (120, 30, 20), (180, 40, 30), (240, 50, 50)]
    samples = [
        sample(time, "inference_latency_seconds_sum", latency_sum)
        for time, latency_sum, _ in scrapes
    ]
    samples += [
        sample(time, "inference_latency_seconds_count", request_count)
        for time, _, request_count in scrapes
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            monitoring.latency_alert_states(spark, tables(metric_samples=samples))
        )
    ] == [
        (None, "inactive", None),
        (2, "pending", at(60)),
        (1.5, "pending", at(60)),
        (4 / 3, "firing", at(60)),
        (1, "inactive", None),
    ]


RUNS = [
    run("a1", "A", metrics={"AUPRC": 0.8, "F1": 0.5}, params={"threshold": "0.25"}),
    run("a2", "A", metrics={"AUPRC": 0.8}),
    run("a3", "A", metrics={"AUPRC": inf}),
    run("a4", "A", "retraining", metrics={"AUPRC": 0.55, "F1": 0.75}),
    run("a5", "A", "retraining", metrics={"F1": 0.5}),
    run("b1", "b", "Default", params={"threshold": "high"}),
    run("c1", "c", status="FAILED"),
    run("c2", "c", "Default", metrics={"AUPRC": 0.9}),
    run("c3", "c", "retraining", metrics={"F1": 0.25}),
    run("d1", "d", artifact_uri=None),
    run("e1", "e"),
]


def test_select_serving_model(spark, tables):
    data_dir = tables(
        model_runs=RUNS, model_bundles=[model(10, 0.7, bundle="deployed")]
    )
    assert collect_sorted_rows(models.select_serving_model(spark, data_dir)) == [
        ("A", "run", "a1", "initial_training", 0.8, 0.25),
        ("b", "run", "b1", "Default", None, 0.5),
        ("c", "local", None, None, None, 0.7),
        ("d", "local", None, None, None, 0.7),
        ("e", "run", "e1", "initial_training", None, 0.5),
    ]


def test_compare_runs_to_baseline(spark, tables):
    assert collect_sorted_rows(
        models.compare_runs_to_baseline(spark, tables(model_runs=RUNS))
    ) == [
        ("a4", "A", "a1", 0.25, -0.25, True),
        ("a5", "A", "a1", 0, -0.8, False),
        ("c3", "c", None, 0.25, 0, True),
    ]


def test_each_service_scores_with_its_run_or_falls_back(spark, tables, monkeypatch):
    monkeypatch.setattr(serving, "LANE_ROWS", 1)
    data_dir = tables(
        model_runs=RUNS,
        run_artifacts=[
            model(100, artifact_uri="runs/a1"),
            model(1, artifact_uri="runs/b1") | {"nodes": []},
        ],
        model_bundles=[model(1, 0.9, bundle="deployed")],
        transaction_events=[
            *(message(n, make_payload(), seconds=n) for n in (-5, -1, 0, 0, 1, 10)),
            message(2, "{"),
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            streams.score_with_serving_models(spark, data_dir)
        )
    ] == [
        (-5, "A", "run", "a1", 0.25, LOW, 1),
        (-1, "e", "local", None, 0.9, HIGH, 0),
        (0, "A", "run", "a1", 0.25, LOW, 1),
        (1, "b", "local", None, 0.9, HIGH, 0),
        (10, "A", "run", "a1", 0.25, LOW, 1),
    ]
    names = (
        "inbox",
        "model_runs.parquet",
        "run_artifacts.parquet",
        "none",
        "live",
        "errors",
        "fallbacks",
        "state",
    )
    with pytest.raises(ModelNotFoundError, match="4 services"):
        score_for_services(spark, *(f"{data_dir}/{name}" for name in names))
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/fallbacks"), "service", "fallback_reason"
    ) == [
        ("b", "artifact_empty"),
        ("c", "no_finished_run"),
        ("d", "no_artifact_uri"),
        ("e", "artifact_missing"),
    ]


def test_compare_candidate_to_deployed(spark, tables):
    staged = [
        make_transaction(n, staging_id=n, batch_name="own", is_fraud=int(n > 2))
        for n in (1, 2, 3, 4)
    ]
    data_dir = tables(
        staging_batches=staged,
        model_bundles=[model(2, bundle="deployed"), model(3, bundle="candidate")],
    )
    candidate, deployed = collect_sorted_rows(
        models.compare_candidate_to_deployed(spark, data_dir)
    )
    assert deployed == pytest.approx(("deployed", 4, 2 / 3, 0.8, 0, 0, False))
    assert candidate == pytest.approx(("candidate", 4, 1, 1, 0.2, 1 / 3, True))


def test_psi_events_stream(spark, tables):
    history = [
        make_transaction(amount, row_id=amount, is_fraud=0) for amount in (0, 10)
    ]
    payments = [(0, 0), (10, 5), (10, SECONDS_PER_DAY), (10, SECONDS_PER_DAY)]
    events = [
        message(n, make_payload(Amount=amount), seconds=time)
        for n, (amount, time) in enumerate(payments)
    ]
    psi_df = streams.psi_events_stream(
        spark, tables(raw_transactions=history, transaction_events=[*events, events[0]])
    )
    assert collect_sorted_rows(psi_df.filter("column_name = 'amount'")) == [
        (date(2025, 6, 2), "amount", 2, 0, "stable"),
        (date(2025, 6, 3), "amount", 2, pytest.approx(log(3) / 12), "low_drift"),
    ]


def test_model_gauges_exist_only_for_services_with_labels(spark, tables):
    prediction_label_pairs = [(1, 1), (1, 0), (0, 1), (0, 1), (0, 1), (1, None)]
    entries = [
        *(make_log_entry(n, n, *pair) for n, pair in enumerate(prediction_label_pairs)),
        make_log_entry(9, 0, 1, service="unlabeled"),
    ]
    assert collect_sorted_rows(
        predictions.export_model_gauges(spark, tables(prediction_log=entries))
    ) == [
        ("s", "model_f1_score", 1 / 3),
        ("s", "model_precision", 0.5),
        ("s", "model_recall", 0.25),
    ]


def test_backfill_computes_cumulative_counters_and_sliding_window_metrics(
    spark, tables
):
    entries = [
        make_log_entry(9, 0, 1, 1, 0.5),
        make_log_entry(2, 1, 0, 1, nan),
        make_log_entry(3, 10, 1, 0, 2),
        make_log_entry(1, 35, 0),
        make_log_entry(4, 40, 0),
    ]
    data_dir = tables(prediction_log=entries)
    metrics_df = backfill_metric_samples(
        spark, f"{data_dir}/prediction_log.parquet", f"{data_dir}/samples", 10, size=2
    )
    assert collect_sorted_rows(metrics_df) == [
        ("s", at(0), 0, 1, 1, 0.5, 1, 1, 1, 1),
        ("s", at(10), 1, 2, 2, 2.5, 2, 0, 0, 0),
        ("s", at(40), 3, 2, 2, 2.5, 0, None, None, None),
    ]
    samples_df = spark.read.parquet(f"{data_dir}/samples")
    assert (
        samples_df.dtypes
        == spark.read.parquet(f"{data_dir}/metric_samples.parquet").dtypes
    )
    counts_df = samples_df.groupBy("instance", "sampled_at").count()
    assert collect_sorted_rows(counts_df) == [
        ("s", at(0), 7),
        ("s", at(10), 7),
        ("s", at(40), 4),
    ]


def test_alerts_from_two_services_are_grouped_into_one_notification(spark, tables):
    events = [
        (0, 1, "a"),
        (300, 1, "a"),
        (330, 0, "a"),
        (360, 0, "a"),
        (600, 1, "b"),
        (900, 1, "b"),
        (0, 1, "brief"),
    ]
    entries = [
        make_log_entry(n, time, prediction, service=service)
        for n, (time, prediction, service) in enumerate(events)
    ]
    assert collect_sorted_rows(
        monitoring.alerts_from_prediction_log(spark, tables(prediction_log=entries))
    ) == [
        (
            "HighFraudPredictionRatio",
            "a",
            at(0),
            at(300),
            at(360),
            2,
            "warning",
            "monitoring",
            at(300),
        ),
        (
            "HighFraudPredictionRatio",
            "b",
            at(600),
            at(900),
            None,
            1,
            "warning",
            "monitoring",
            at(300),
        ),
    ]


def test_backtest_uses_latest_label_per_key(spark, tables):
    holdout = [(1, 0), (2, 1), (20, 1), (30, 1), (30, 0), (40, None), (-1, 1), (nan, 0)]
    rows = [make_transaction(5, row_id=n, is_fraud=0) for n in range(32)]
    rows += [
        make_transaction(amount, row_id=100 + n, time_s=9.0, is_fraud=label)
        for n, (amount, label) in enumerate(holdout)
    ]
    data_dir = tables(
        raw_transactions=rows, model_bundles=[model(10, bundle="deployed")]
    )
    result_df = ingest.backtest_from_csv_export(spark, data_dir)
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        ("valid", LOW, 0, 0, "tn"),
        ("valid", LOW, 0, 1, "fn"),
        ("valid", HIGH, 1, 1, "tp"),
        ("valid", HIGH, 1, 0, "fp"),
        ("valid", HIGH, 1, 0, "fp"),
        ("valid", HIGH, 1, None, "unlabeled"),
        ("negative_amount", None, None, 1, "rejected"),
        ("bad_field", None, None, 0, "rejected"),
    ]


@pytest.fixture
def drifted(tables):
    """Write tables with large amounts in 1 of 4 historical and 3 of 4 staged rows. No staged row can be labeled."""
    return tables(
        raw_transactions=[
            make_transaction(amount, row_id=n, is_fraud=0)
            for n, amount in enumerate([0, 0, 0, 8])
        ],
        staging_batches=[
            make_transaction(amount, staging_id=n, batch_name="b")
            for n, amount in enumerate([1, 7, 7, 7])
        ],
        model_bundles=[model(1, bundle="deployed")],
    )


def test_concept_drift_falls_back_to_score_distribution_without_labels(spark, drifted):
    report = drift.drift_report_labeled(spark, drifted).first()
    assert (
        report.labeled_rows,
        report.f1_score,
        report.ks_statistic,
        report.concept_drift,
    ) == (0, None, 0.5, True)


def test_psi_bins_and_drift_threshold_are_configurable(spark, drifted):
    def compute_data_drift(**options) -> dict:
        return report_drift(
            spark, *drift.drift_input_paths(drifted), f"{drifted}/reports", **options
        )["data_drift"]

    assert compute_data_drift(psi_bins=2)["max_psi"] == pytest.approx(2 * log(2) / 3)
    strict_report = compute_data_drift(psi_bins=1, drift_threshold=1.0)
    assert (
        strict_report["max_psi"],
        strict_report["threshold"],
        strict_report["drift_detected"],
    ) == (0, 1, True)
    assert strict_report["drift_score"] > 0.05


def test_daily_check_uses_data_version_and_model_active_that_day(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "work_folder", lambda *_: str(tmp_path / "work"))
    run_fields = {"service": "scorer-main", "experiment": "retraining"}
    low_score_model = model(1, artifact_uri="runs/new")
    low_score_model["nodes"][2]["leaf"] = -1.0
    data_dir = tables(
        staging_batches=[
            make_transaction(
                4, staging_id=day, batch_name="b", staged_at=at(day * SECONDS_PER_DAY)
            )
            for day in range(3)
        ],
        labeled_batches=[
            make_transaction(4, labeled_id=n, data_version=f"v000{v}")
            for n, v in enumerate([1, 2, 2])
        ],
        version_requests=[
            (1, "save", None, at(SECONDS_PER_DAY), None),
            (2, "save", None, at(3 * SECONDS_PER_DAY - 1), None),
        ],
        model_runs=[
            run(name, **run_fields, started_at=at(2 * SECONDS_PER_DAY + n))
            for n, name in enumerate(["new", "lost"])
        ],
        run_artifacts=[low_score_model],
        model_bundles=[model(1, bundle="deployed")],
    )
    columns = (
        "data_version",
        "run_id",
        "status",
        "reference_rows",
        "current_rows",
        "mean_p",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            streams.monitor_across_deployments(spark, data_dir), "check_day", *columns
        )
    ] == [
        ("v0000", None, "no_data", 0, 1, None),
        ("v0001", None, "ok", 1, 2, HIGH),
        ("v0002", "new", "ok", 2, 3, pytest.approx(LOW)),
    ]
    counts_df = spark.read.parquet(f"{tmp_path}/work/samples").filter(
        "metric = 'training_data_count'"
    )
    assert collect_sorted_rows(
        counts_df.selectExpr("day(sampled_at)", "instance", "sample_value")
    ) == [(2, "scorer-main", 0), (3, "scorer-main", 1), (4, "scorer-main", 2)]
