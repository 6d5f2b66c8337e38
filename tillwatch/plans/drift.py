"""Check staged data for drift against a reference dataset and publish reports and gauges."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.drift import PSI_BINS
from tillwatch.functions.numbers import literal
from tillwatch.functions.times import utc_now
from tillwatch.operators.cleaning import time_sort_keys
from tillwatch.operators.drift import (
    MIN_MEAN_P_VALUE,
    REPORT_SCHEMA,
    DriftRules,
    Report,
    DriftDataset,
    flatten_reports,
    build_drift_report,
    prepare_drift_dataset,
    extract_report_gauges,
)
from tillwatch.operators.scoring import ModelBundle
from tillwatch.plans.labeling import resolve_labels
from tillwatch.session import run_concurrently
from tillwatch.sources.files import Journal
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.models import load_bundle
from tillwatch.sources.staging import read_staging
from tillwatch.sources.tables import read_history
from tillwatch.sources.versions import VersionStore


def reference_side(
    spark: SparkSession,
    path: str,
    version: str | None = None,
    bundle: ModelBundle | None = None,
) -> DriftDataset:
    """Load the reference dataset from ``path``: the export's valid rows or, if given, a stored ``version``."""
    if version is None:
        return prepare_drift_dataset(
            read_history(spark, path), time_sort_keys("row_id"), bundle
        )
    return prepare_drift_dataset(
        VersionStore(spark, path).load(version), ["labeled_id"], bundle
    )


def load_drift_datasets(
    spark: SparkSession,
    reference_path: str,
    staging_path: str,
    bundle: ModelBundle | None = None,
    shared_stats: bool = False,
    use_labels: bool = False,
) -> list[DriftDataset]:
    """Load the reference and staged datasets.

    With ``shared_stats``, staged amount features use the reference statistics. With ``use_labels``,
    staged rows are labeled from the reference export.
    """
    staged = (
        resolve_labels(spark, staging_path, reference_path)
        if use_labels
        else read_staging(spark, staging_path)
    )
    if shared_stats:
        reference = reference_side(spark, reference_path, bundle=bundle)
        return [
            reference,
            prepare_drift_dataset(staged, ["staging_id"], bundle, reference.stats),
        ]
    return run_concurrently(
        spark,
        lambda: reference_side(spark, reference_path, bundle=bundle),
        lambda: prepare_drift_dataset(staged, ["staging_id"], bundle),
    )


def report_drift(
    spark: SparkSession,
    reference_path: str,
    bundle_path: str,
    staging_path: str,
    report_dir: str,
    shared_stats: bool = False,
    use_labels: bool = False,
    psi_bins: int = PSI_BINS,
    drift_threshold: float = MIN_MEAN_P_VALUE,
) -> Report:
    """Run a full drift check and append the report to ``report_dir`` as nested JSON."""
    datasets = load_drift_datasets(
        spark,
        reference_path,
        staging_path,
        load_bundle(spark, bundle_path),
        shared_stats,
        use_labels,
    )
    report = build_drift_report(
        *datasets, utc_now(), use_labels, DriftRules(psi_bins, drift_threshold)
    )
    Journal(spark, report_dir).append(report)
    return report


def read_latest_report(
    spark: SparkSession, report_dir: str, with_quality: bool = False
) -> DataFrame:
    """Return the latest report in ``report_dir`` as a single flattened row."""
    return flatten_reports(
        Journal(spark, report_dir).table(REPORT_SCHEMA, only_last=True), with_quality
    )


def drift_gauge_table(spark: SparkSession, gauge_dir: str) -> KeyedTable:
    """Return the gauge table that ``export_gauges`` upserts into."""
    return KeyedTable(
        spark, gauge_dir, "metric string, metric_value double", ["metric"]
    )


def export_gauges(
    spark: SparkSession,
    reference_path: str,
    bundle_path: str,
    staging_path: str,
    gauge_dir: str,
    report_dir: str,
) -> Report:
    """Run a drift check and publish the results as gauges. The report is saved only if it triggers an alert."""
    report = build_drift_report(
        *load_drift_datasets(
            spark, reference_path, staging_path, load_bundle(spark, bundle_path)
        ),
        utc_now(),
    )
    entries = ", ".join(
        f"'{metric}', {literal(value)}"
        for metric, value in extract_report_gauges(report).items()
    )
    drift_gauge_table(spark, gauge_dir).upsert(
        spark.sql(f"SELECT explode(map({entries})) AS (metric, metric_value)")
    )
    if report["alert_triggered"]:
        Journal(spark, report_dir).append(report)
    return report
