"""Queries for model training, persistence, selection and scoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.numbers import literal
from tillwatch.functions.times import utc_now
from tillwatch.operators.evaluation import compare_models, with_model_predictions
from tillwatch.operators.features import with_amount_features, with_time_gaps
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.runs import compare_to_baseline, select_serving_models
from tillwatch.operators.scoring import with_prediction
from tillwatch.plans.monitor import RetrainMonitor, check_and_retrain
from tillwatch.plans.scoring import score_staging
from tillwatch.plans.training import (
    TrainingResult,
    refresh_model,
    retrain_model,
    train_model,
)
from tillwatch.queries.drift import drift_input_paths
from tillwatch.queries.labels import with_resolved_labels
from tillwatch.queries.versions import build_current_version_store
from tillwatch.session import materialize, work_folder
from tillwatch.sources.models import CANDIDATE, DEPLOYED, ModelRegistry, load_bundle
from tillwatch.sources.tables import read_table, table_path


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the initial model and return each clean transaction's score, the tuned threshold and test metrics."""
    return _with_test_results(
        _train_first_model(spark, data_dir, work_folder(spark, "models"))
    )


def retrain_with_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate on the current data version with oversampling and return its scores, threshold and metrics."""
    result = retrain_model(
        spark,
        build_current_version_store(spark, data_dir).root,
        work_folder(spark, "models"),
    )
    return _with_test_results(result).selectExpr(
        "*",
        f"{literal(result.bundle.metrics['validation_F1'])} AS val_f1",
        f"{literal(result.synthetic_rows)} AS synthetic_rows",
    )


def retrain_on_mixed_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate on the current data version plus newly labeled live rows and return its scores and metrics."""
    work_dir = work_folder(spark, "refresh")
    store = build_current_version_store(spark, data_dir)
    live_path = table_path(data_dir, "live_predictions")
    raw_path = table_path(data_dir, "raw_transactions")
    result = refresh_model(
        spark,
        store.root,
        live_path,
        raw_path,
        f"{work_dir}/mixed",
        f"{work_dir}/models",
    )
    return _with_test_results(result).drop("mixed_id")


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score staging rows with three copies of a new model: in memory, loaded from its run, and the local fallback."""
    model_dir = work_folder(spark, "models")
    bundle_copies = [
        ("memory", _train_first_model(spark, data_dir, model_dir).bundle),
        ModelRegistry(spark, model_dir).load_for_serving(),
        ModelRegistry(spark, model_dir, service="without-runs").load_for_serving(),
    ]
    staging_df = materialize(
        with_time_gaps(read_table(spark, data_dir, "staging_batches"), ["staging_id"])
    )
    return union_by_name(
        with_prediction(
            with_amount_features(staging_df, bundle.reference_stats), bundle
        ).selectExpr(
            f"'{source}' AS loaded_from",
            "staging_id",
            "fraud_probability",
            f"{literal(bundle.threshold)} AS threshold",
            "prediction",
        )
        for source, bundle in bundle_copies
    )


def drift_triggered_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retraining monitor twice on the same data, with check times one hour apart, and return its decisions."""
    work_dir = work_folder(spark, "monitor")
    store = build_current_version_store(spark, data_dir)
    first_check_at = utc_now()
    for now in (first_check_at, first_check_at + timedelta(hours=1)):
        check_and_retrain(
            spark,
            *drift_input_paths(data_dir),
            store.root,
            f"{work_dir}/models",
            work_dir,
            now=now,
        )
    decisions_df = RetrainMonitor(
        ModelRegistry(spark, f"{work_dir}/models"), work_dir
    ).decisions()
    return decisions_df.select(
        "check_no",
        "alert_triggered",
        "total_records",
        "decision",
        "old_f1",
        "new_f1",
        "new_auprc",
        "should_deploy",
    )


def score_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staging row with the deployed model."""
    staging_path = table_path(data_dir, "staging_batches")
    bundles_path = table_path(data_dir, "model_bundles")
    return score_staging(spark, staging_path, bundles_path, work_folder(spark, "live"))


def deployed_threshold(spark: SparkSession, data_dir: str) -> float:
    """Return the deployed bundle's threshold without reading its trees."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    return bundles_df.filter(col("bundle") == DEPLOYED).select("threshold").first()[0]


def select_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each service's best finished run, falling back to the local bundle if it is missing or unusable."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return select_serving_models(runs_df, deployed_threshold(spark, data_dir)).drop(
        "artifact_uri"
    )


def compare_runs_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each finished retraining run outperforms its service's baseline."""
    return compare_to_baseline(read_table(spark, data_dir, "model_runs"))


def compare_candidate_to_deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both stored models on the same newly labeled rows and decide whether to deploy the candidate."""
    bundles = {
        name: load_bundle(spark, table_path(data_dir, "model_bundles"), name)
        for name in (DEPLOYED, CANDIDATE)
    }
    scored_df = with_model_predictions(
        with_time_gaps(read_table(spark, data_dir, "staging_batches"), ["staging_id"]),
        bundles,
    )
    return compare_models(
        with_resolved_labels(scored_df, data_dir, "verdicts"), list(bundles), DEPLOYED
    )


def _train_first_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> TrainingResult:
    return train_model(
        spark,
        table_path(data_dir, "raw_transactions"),
        work_folder(spark, "cleaned"),
        model_dir,
    )


def _with_test_results(result: TrainingResult) -> DataFrame:
    bundle = result.bundle
    test_results = {
        "threshold": bundle.threshold,
        "test_auprc": bundle.metrics["AUPRC"],
        "test_f1": bundle.metrics["F1"],
    }
    return result.scored.withColumns(
        {name: lit(value) for name, value in test_results.items()}
    )
