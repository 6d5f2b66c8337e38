"""Drift detection queries comparing staged data with the history or a pinned version."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.distributions import ecdf, sketch_ks
from tillwatch.operators.drift import (
    DriftDataset,
    compare_datasets,
    run_feature_ks_tests,
    prepare_drift_dataset,
    compute_performance_drift,
    compute_score_drift,
)
from tillwatch.operators.drift_history import drift_by_day
from tillwatch.operators.features import with_features
from tillwatch.operators.psi import psi_bins, psi_by_column, psi_by_group
from tillwatch.operators.scoring import PROBABILITY, ModelBundle, with_probability
from tillwatch.plans.drift import (
    load_drift_datasets,
    drift_gauge_table,
    export_gauges,
    read_latest_report,
    report_drift,
)
from tillwatch.queries.features import clean_history
from tillwatch.queries.labels import with_resolved_labels
from tillwatch.queries.versions import read_version_rows
from tillwatch.schemas import INPUT_COLUMNS, KEY_COLUMNS
from tillwatch.session import work_folder
from tillwatch.sources.models import load_bundle
from tillwatch.sources.tables import read_table, table_path

PINNED_VERSION = "v0001"


def drift_input_paths(data_dir: str) -> list[str]:
    """Return the reference, model bundle and staging paths, in the order the drift jobs expect."""
    return [
        table_path(data_dir, table)
        for table in ("raw_transactions", "model_bundles", "staging_batches")
    ]


def psi_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of the five key columns."""
    return psi_by_column(
        clean_history(spark, data_dir), _read_staged(spark, data_dir), KEY_COLUMNS
    )


def psi_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI bins of each input column, showing where its distribution has shifted."""
    return psi_bins(
        clean_history(spark, data_dir), _read_staged(spark, data_dir), INPUT_COLUMNS
    )


def psi_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each staging batch against the pinned version."""
    pinned = read_version_rows(spark, data_dir, PINNED_VERSION)
    return psi_by_group(
        pinned,
        _read_staged(spark, data_dir),
        KEY_COLUMNS,
        ["batch_name"],
        ["staging_id"],
    )


def ks_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact Kolmogorov-Smirnov (KS) test on each of the 34 model features."""
    return run_feature_ks_tests(*_load_datasets(spark, data_dir)).withColumnRenamed(
        "column_name", "feature"
    )


def ks_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KS statistic of every input column to within 0.005 in a single pass."""
    return sketch_ks(
        clean_history(spark, data_dir), _read_staged(spark, data_dir), INPUT_COLUMNS
    )


def key_column_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full empirical CDFs of the five key columns for the history and the staged data."""
    return ecdf(
        clean_history(spark, data_dir), _read_staged(spark, data_dir), KEY_COLUMNS
    )


def data_drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data drift from the mean p-value and the maximum PSI. Does not require a model."""
    comparison = compare_datasets(*_load_datasets(spark, data_dir))
    return comparison.select(
        "features_compared", "drift_score", "max_psi", "max_psi_column", "data_drift"
    )


def ks_against_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KS test per feature, deriving staged amount features from historical statistics as in serving."""
    reference_path, _, staging_path = drift_input_paths(data_dir)
    datasets = load_drift_datasets(
        spark, reference_path, staging_path, shared_stats=True
    )
    return run_feature_ks_tests(*datasets).withColumnRenamed("column_name", "feature")


def concept_drift_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in the deployed model's score distribution between the history and the staged data."""
    return compute_score_drift(
        *_load_datasets(
            spark, data_dir, load_bundle(spark, table_path(data_dir, "model_bundles"))
        )
    )


def concept_drift_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deployed model for performance degradation on staged rows with known labels."""
    bundle = load_bundle(spark, table_path(data_dir, "model_bundles"))
    scored = with_probability(
        with_features(_read_staged(spark, data_dir), ["staging_id"]), bundle
    )
    return compute_performance_drift(
        with_resolved_labels(scored, data_dir, PROBABILITY)
    )


def drift_history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative data drift against the pinned version as of the end of each staging day."""
    pinned = prepare_drift_dataset(
        read_version_rows(spark, data_dir, PINNED_VERSION), ["labeled_id"]
    )
    daily_drift = drift_by_day(pinned, _read_staged(spark, data_dir))
    return daily_drift.select(
        "check_day",
        "current_rows",
        "drift_score",
        "max_psi",
        "max_psi_column",
        "data_drift",
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a full report: data drift, score drift, score distribution and the alert flag."""
    reports_dir = work_folder(spark, "reports")
    report_drift(spark, *drift_input_paths(data_dir), reports_dir)
    return read_latest_report(spark, reports_dir)


def drift_report_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a full report using labels, where concept drift means the model's F1 has dropped."""
    reports_dir = work_folder(spark, "reports")
    report_drift(spark, *drift_input_paths(data_dir), reports_dir, use_labels=True)
    return read_latest_report(spark, reports_dir, with_quality=True)


def export_drift_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the four gauges that a scheduled drift check publishes."""
    work_dir = work_folder(spark, "gauges")
    export_gauges(
        spark, *drift_input_paths(data_dir), f"{work_dir}/gauges", f"{work_dir}/reports"
    )
    return drift_gauge_table(spark, f"{work_dir}/gauges").read()


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_batches")


def _load_datasets(
    spark: SparkSession, data_dir: str, bundle: ModelBundle | None = None
) -> list[DriftDataset]:
    reference_path, _, staging_path = drift_input_paths(data_dir)
    return load_drift_datasets(spark, reference_path, staging_path, bundle)
