"""Tests for training, model persistence, evaluation and the retraining monitor."""

import json
from dataclasses import replace
from functools import partial
from math import exp, inf
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array

from tests.support import (
    STUMP_BUNDLE,
    at,
    compute_average_precision,
    compute_pr_curve,
    compute_f1,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tillwatch.operators.boosting import (
    BoostingParams,
    export_trees,
    feature_vector,
    fit_trees,
)
from tillwatch.operators.evaluation import (
    precision_recall_curve,
    sketch_best_threshold,
    summarize_curve,
)
from tillwatch.operators.scoring import with_prediction, with_probability
from tillwatch.plans.monitor import RetrainMonitor, check_and_retrain
from tillwatch.plans.scoring import score_staging
from tillwatch.plans.training import (
    TrainingError,
    refresh_model,
    retrain_model,
    train_model,
)
from tillwatch.queries import labels_sql, models, predictions
from tillwatch.queries.versions import build_full_store
from tillwatch.sources.models import (
    CANDIDATE,
    DEPLOYED,
    ModelNotFoundError,
    ModelRegistry,
)

# A small model that still fits the data, for tests of the pipeline steps around the estimator.
SMALL_MODEL_PARAMS = BoostingParams(trees=12, depth=4, learning_rate=0.3)


def assert_metrics_consistent(scored_pdf: pd.DataFrame) -> None:
    """Assert that the reported threshold and test metrics match those recomputed from the scored rows."""
    validation_pdf, test_pdf = (
        scored_pdf[scored_pdf.split_name == name] for name in ("validation", "test")
    )
    thresholds, precision, recall = compute_pr_curve(
        validation_pdf.probability, validation_pdf.is_fraud
    )
    f1 = 2 * precision * recall / (precision + recall + 1e-8)
    assert scored_pdf.probability.between(0, 1).all()
    assert set(scored_pdf.threshold) == {thresholds[f1 == f1.max()].min()}
    assert (
        scored_pdf.prediction == (scored_pdf.probability > scored_pdf.threshold)
    ).all()
    np.testing.assert_allclose(
        scored_pdf.test_auprc,
        compute_average_precision(test_pdf.probability, test_pdf.is_fraud),
    )
    np.testing.assert_allclose(
        scored_pdf.test_f1, compute_f1(test_pdf.prediction, test_pdf.is_fraud)
    )


def test_scoring_follows_split_thresholds_and_missing_value_branches(spark):
    df = make_df(spark, "id int, x double", enumerate([0.99, 1.0, None, inf]))
    assert collect_sorted_rows(
        with_prediction(df, STUMP_BUNDLE), "id", "fraud_probability", "prediction"
    ) == [
        (0, pytest.approx(1 / (1 + exp(2))), 0),
        (1, 0.5, 1),
        (2, pytest.approx(1 / (1 + exp(-3))), 1),
        (3, pytest.approx(1 / (1 + exp(-3))), 1),
    ]
    with pytest.raises(ValueError, match="Missing columns: x"):
        with_probability(df.drop("x"), STUMP_BUNDLE)


def test_exported_trees_match_fitted_model_probabilities(spark):
    df = spark.range(600).selectExpr(
        "IF(id % 9 = 0, NULL, id % 10 * 1D) AS x",
        "sin(id) AS y",
        "int(id % 9 = 0 OR id % 10 + sin(id) > 7) AS is_fraud",
    )
    model = fit_trees(df, ["x", "y"], 600, 3.0, replace(SMALL_MODEL_PARAMS, trees=4))
    bundle = replace(
        STUMP_BUNDLE, nodes=export_trees(spark, model, ["x", "y"]), features=("x", "y")
    )
    boundary_df = df.union(df.withColumn("x", df.x + 0.5))
    scored_df = model.transform(
        with_probability(boundary_df, bundle).withColumn(
            "features", feature_vector(["x", "y"])
        )
    )
    actual, expected = np.array(
        scored_df.select(
            "fraud_probability", vector_to_array("probability")[1]
        ).collect()
    ).T
    np.testing.assert_allclose(actual, expected, atol=1e-14)


def test_splits_consider_all_features_and_are_independent_of_parallelism(
    spark, monkeypatch
):
    features = [f"x{i}" for i in range(9)]
    df = spark.range(40_000).selectExpr(
        *[f"sin(id * {n + 1}) AS {name}" for n, name in enumerate(features)]
    )
    df = df.selectExpr("*", "int(x5 > 0.3) AS is_fraud")
    ensembles = []
    for parallelism in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        model = fit_trees(df, features, 40_000, 1.0, BoostingParams(trees=5, depth=1))
        ensembles.append(export_trees(spark, model, features))
    assert ensembles[0] == ensembles[1]
    assert {node.feature for node in ensembles[0] if node.node == 0} == {"x5"}


def test_pr_curve_summary_matches_known_values(spark):
    scored_df = make_df(
        spark,
        "probability double, actual_label int",
        [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (0.9, None)],
    )
    summary = summarize_curve(precision_recall_curve(scored_df)).first()
    assert (summary.auprc, summary.threshold, summary.f1_score) == pytest.approx(
        (5 / 6, 0.35, 0.8)
    )


@pytest.mark.parametrize("decimals", [1, 12])
def test_approx_threshold_is_within_tolerance(spark, decimals):
    rng = np.random.default_rng(8)
    labels = (rng.random(120_000) < 0.4).astype(int)
    scores = (rng.normal(size=len(labels)) + labels).round(decimals)
    scored_df = spark.createDataFrame(
        pd.DataFrame({"probability": scores, "actual_label": labels})
    )
    exact = summarize_curve(precision_recall_curve(scored_df)).first()
    approx = sketch_best_threshold(scored_df).first()
    assert (approx.labeled_rows, approx.frauds) == (len(labels), labels.sum())
    assert approx.f1_score == pytest.approx(
        compute_f1(scores >= approx.threshold, labels), rel=1e-12
    )
    assert (approx.f1_score, approx.auprc_estimate) == pytest.approx(
        (exact.f1_score, exact.auprc), abs=0.005
    )


def test_approx_threshold_without_positive_labels(spark, empty_tables):
    non_fraud_df = make_df(
        spark, "probability double, actual_label int", [(0.1, 0), (0.4, 0)]
    )
    assert collect_sorted_rows(sketch_best_threshold(non_fraud_df)) == [
        (2, 0, None, 0, 0)
    ]
    assert collect_sorted_rows(
        predictions.best_f1_threshold_approx(spark, empty_tables)
    ) == [(0, 0, None, 0, 0)]


def test_approx_threshold_query_is_close_to_exact_curve(spark, small_tables):
    log_df = spark.read.parquet(f"{small_tables}/prediction_log.parquet")
    exact = summarize_curve(precision_recall_curve(log_df)).first()
    approx = predictions.best_f1_threshold_approx(spark, small_tables).first()
    assert (approx.f1_score, approx.auprc_estimate) == pytest.approx(
        (exact.f1_score, exact.auprc), abs=0.005
    )


@pytest.mark.parametrize(
    "query",
    [
        models.train_fraud_model,
        models.retrain_with_oversampling,
        models.retrain_on_mixed_set,
    ],
)
def test_full_size_model_meets_min_auprc_on_test_split(spark, medium_tables, query):
    scored_pdf = query(spark, medium_tables).toPandas()
    assert_metrics_consistent(scored_pdf)
    assert scored_pdf[scored_pdf.split_name == "test"].is_fraud.sum() >= 30
    assert scored_pdf.test_auprc[0] >= 0.5


def test_training_fits_on_train_split_only_and_records_run(
    spark, rough_tables, tmp_path
):
    cleaned_path = str(tmp_path / "cleaned")
    model_dir = tmp_path / "models"
    result = train_model(
        spark,
        f"{rough_tables}/raw_transactions.parquet",
        cleaned_path,
        str(model_dir),
        SMALL_MODEL_PARAMS,
        0.5,
        0.1,
    )
    merged_pdf = pd.read_parquet(cleaned_path).merge(
        result.scored.select("row_id", "split_name").toPandas(), how="outer"
    )
    train_pdf = merged_pdf[merged_pdf.split_name == "train"]
    assert merged_pdf.split_name.notna().all()
    assert merged_pdf.split_name.value_counts(normalize=True).tolist() == pytest.approx(
        [0.5, 0.45, 0.05], abs=0.001
    )
    assert result.bundle.reference_stats == pytest.approx(
        [train_pdf.amount.mean(), *train_pdf.amount.quantile([0.5, 0.95])]
    )

    registry = ModelRegistry(spark, str(model_dir))
    run = registry.runs().first()
    assert float(run.params["fraud_weight"]) == pytest.approx(
        (train_pdf.is_fraud == 0).sum() / train_pdf.is_fraud.sum()
    )
    assert (float(run.params["threshold"]), run.metrics) == (
        result.bundle.threshold,
        result.bundle.metrics,
    )
    assert registry.load(DEPLOYED) == result.bundle
    assert (
        len(json.loads((model_dir / "reports" / f"{run.run_id}.json").read_text())) == 5
    )


def test_reloaded_models_score_identically(spark, medium_tables, monkeypatch):
    monkeypatch.setattr(
        models, "train_model", partial(train_model, params=SMALL_MODEL_PARAMS)
    )
    scored_pdf = models.model_bundle_round_trip(spark, medium_tables).toPandas()
    by_source = {
        source: pdf.set_index("staging_id").sort_index().iloc[:, 1:]
        for source, pdf in scored_pdf.groupby("loaded_from")
    }
    assert by_source["memory"].equals(by_source["run"]) and by_source["memory"].equals(
        by_source["local"]
    )
    labeled_pdf = run_sql(labels_sql.LABEL_STAGING_BATCHES, medium_tables).to_pandas()
    assert (
        compute_average_precision(
            by_source["run"].fraud_probability[labeled_pdf.staging_id],
            labeled_pdf.is_fraud,
        )
        >= 0.4
    )


def test_retraining_balances_classes_in_train_split(spark, rough_tables, monkeypatch):
    monkeypatch.setattr(
        models, "retrain_model", partial(retrain_model, params=SMALL_MODEL_PARAMS)
    )
    scored_pdf = models.retrain_with_oversampling(spark, rough_tables).toPandas()
    labeled_pdf = pd.read_parquet(f"{rough_tables}/labeled_batches.parquet").query(
        "data_version == 'v0005' and is_fraud in (0, 1)"
    )
    assert sorted(scored_pdf.labeled_id) == sorted(labeled_pdf.labeled_id)
    assert set(scored_pdf.synthetic_rows) == {
        np.ptp(scored_pdf[scored_pdf.split_name == "train"].is_fraud.value_counts())
    }
    assert_metrics_consistent(scored_pdf)


def test_refresh_saves_candidate_with_mixed_dataset_version(
    spark, tiny_tables, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.save(STUMP_BUNDLE, DEPLOYED)
    inputs = build_full_store(spark, tiny_tables).root, *(
        f"{tiny_tables}/{name}.parquet"
        for name in ("live_predictions", "raw_transactions")
    )
    result = refresh_model(
        spark,
        *inputs,
        str(tmp_path / "mixed"),
        registry.root,
        params=SMALL_MODEL_PARAMS,
    )
    stats = json.loads(next((tmp_path / "mixed").glob("stats_*.json")).read_text())
    assert registry.load(CANDIDATE).notes["version"] == stats["version"]
    assert (
        result.scored.count()
        == stats["total_records"]
        == stats["class_0"] + stats["class_1"]
    )
    assert (stats["ref_ratio"], stats["live_ratio"]) == (0.75, 0.25)
    assert registry.load(DEPLOYED) == STUMP_BUNDLE
    assert collect_sorted_rows(registry.runs(), "experiment") == [("retraining",)]


def test_insufficient_training_data_raises_and_records_failed_run(
    spark, tiny_tables, tmp_path
):
    store_dir = build_full_store(spark, tiny_tables).root
    model_dir = str(tmp_path / "models")
    with pytest.raises(TrainingError, match="no labeled rows to train on in v0099"):
        retrain_model(spark, store_dir, model_dir, "v0099")
    with pytest.raises(TrainingError, match="two complete minority rows"):
        retrain_model(spark, store_dir, model_dir, "v0003")
    spark.read.parquet(f"{tiny_tables}/raw_transactions.parquet").where(
        "is_fraud = 0"
    ).write.parquet(f"{tmp_path}/normal")
    with pytest.raises(TrainingError, match="both classes"):
        train_model(spark, f"{tmp_path}/normal", f"{tmp_path}/cleaned", model_dir)
    failed_runs = ModelRegistry(spark, model_dir).runs().orderBy("started_at").collect()
    assert [(run.run_status, run.artifact_uri) for run in failed_runs] == [
        ("FAILED", None)
    ] * 3
    assert (
        failed_runs[0].params["version"] == "v0099"
        and "both classes" in failed_runs[2].params["error"]
    )


def test_serving_prefers_best_run_and_falls_back_to_deployed_bundle(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(ModelNotFoundError):
        registry.load_for_serving()
    registry.save(replace(STUMP_BUNDLE, threshold=0.1), DEPLOYED)
    registry.save(STUMP_BUNDLE, DEPLOYED)
    assert registry.load_for_serving() == ("local", STUMP_BUNDLE)
    best_bundle = replace(STUMP_BUNDLE, threshold=0.3, metrics={"AUPRC": 0.9})
    run_id, _ = (
        registry.record_run(bundle, "initial_training", at(0), {})
        for bundle in (best_bundle, STUMP_BUNDLE)
    )
    assert registry.load_for_serving() == ("run", best_bundle)
    # The artifact is deliberately corrupted for the test.
    next((tmp_path / "artifacts" / run_id).rglob("*.parquet")).write_bytes(
        b"not parquet"
    )
    assert registry.load_for_serving() == ("local", STUMP_BUNDLE)


def test_scoring_from_registry_uses_best_run(spark, tiny_tables, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    nodes = (STUMP_BUNDLE.nodes[0]._replace(node=0),)
    high_threshold_bundle = replace(
        STUMP_BUNDLE, nodes=nodes, features=("v1",), threshold=0.9
    )

    def get_distinct_predictions() -> list[tuple]:
        scored_df = score_staging(
            spark,
            f"{tiny_tables}/staging_batches.parquet",
            registry.root,
            f"{tmp_path}/live",
        )
        return collect_sorted_rows(scored_df.select("prediction").distinct())

    registry.save(high_threshold_bundle, DEPLOYED)
    assert get_distinct_predictions() == [(0,)]
    registry.record_run(
        replace(high_threshold_bundle, threshold=0.1), "initial_training", at(0), {}
    )
    assert get_distinct_predictions() == [(1,)]


def test_monitor_decisions_persist_across_restarts(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))

    def save_candidate(f1: float):
        registry.save(
            bundle := replace(STUMP_BUNDLE, metrics={"F1": f1, "AUPRC": 0.5}), CANDIDATE
        )
        return SimpleNamespace(run_id="run", bundle=bundle)

    def raise_training_error():
        raise TrainingError("no frauds")

    def run_monitor(
        hour, retrain=pytest.fail, alert=True, row_count=1000, auto_retrain=True
    ):
        monitor = RetrainMonitor(
            registry, str(tmp_path), auto_retrain, auto_deploy=True
        )
        report = {"timestamp": at(hour * 3600).isoformat(), "alert_triggered": alert}
        record = monitor.respond(
            report, STUMP_BUNDLE, row_count, retrain, key=f"hour_{hour}"
        )
        return record["decision"], record["should_deploy"]

    assert run_monitor(0, alert=False) == ("no_alert", False)
    assert run_monitor(1, row_count=999) == ("too_little_data", False)
    assert run_monitor(2, auto_retrain=False) == ("retraining_off", False)
    assert run_monitor(3, raise_training_error) == ("failed", False)
    assert run_monitor(4, partial(save_candidate, 0.6)) == ("retrained", False)
    assert run_monitor(27, row_count=0) == ("cooldown", False)
    assert run_monitor(28, partial(save_candidate, 0.61)) == ("retrained", True)
    assert run_monitor(28) == ("retrained", True)
    assert registry.load(DEPLOYED).metrics["F1"] == 0.61
    assert len(list((tmp_path / "alerts").glob("*.json"))) == 6


def test_drift_triggers_one_retrain_then_cooldown(spark, small_tables, monkeypatch):
    monkeypatch.setattr(
        models,
        "check_and_retrain",
        partial(check_and_retrain, params=SMALL_MODEL_PARAMS),
    )
    first, second = (
        models.drift_triggered_retrain(spark, small_tables)
        .orderBy("check_no")
        .collect()
    )
    assert (first.decision, second.decision, second.new_f1) == (
        "retrained",
        "cooldown",
        None,
    )
    assert first.should_deploy == (first.new_f1 > first.old_f1)
