"""Model evaluation queries over the prediction log: curves, thresholds, reports and exported metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.classification import METRIC_COLUMNS
from tillwatch.operators import evaluation
from tillwatch.operators.predictions import (
    daily_quality,
    probability_distribution,
    recent_summary,
)
from tillwatch.plans.telemetry import (
    backfill_metric_samples,
    export_metrics,
    export_quality_gauges,
)
from tillwatch.queries.models import deployed_threshold
from tillwatch.session import work_folder
from tillwatch.sources.tables import read_table, table_path


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of fraud probabilities per service."""
    return probability_distribution(_read_prediction_log(spark, data_dir), ["service"])


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve over all labeled predictions."""
    return evaluation.precision_recall_curve(
        _read_prediction_log(spark, data_dir)
    ).select("threshold", "tp", "fp", *METRIC_COLUMNS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each service."""
    return _service_curves(spark, data_dir).select(
        "service", "labeled_rows", "threshold", *METRIC_COLUMNS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each service's precision-recall curve, without interpolation."""
    return _service_curves(spark, data_dir).select(
        "service", "labeled_rows", "frauds", "auprc"
    )


def best_f1_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the best overall F1 threshold and the average precision, each to within 0.005."""
    return evaluation.sketch_best_threshold(_read_prediction_log(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for served predictions, plus accuracy and averages."""
    return evaluation.classification_report(_read_prediction_log(spark, data_dir))


def threshold_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving, evaluation and drift threshold rules on the logged probabilities."""
    return evaluation.compare_threshold_rules(
        _read_prediction_log(spark, data_dir), deployed_threshold(spark, data_dir)
    )


def recent_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest 1,000 predictions."""
    return recent_summary(_read_prediction_log(spark, data_dir))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predictions per service and day, flagging days with degraded model performance."""
    return daily_quality(_read_prediction_log(spark, data_dir))


def export_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counters and histograms, returning each series' single label value, if any, as ``tag``."""
    metrics_df = export_metrics(
        spark, table_path(data_dir, "prediction_log"), work_folder(spark, "metrics")
    )
    tag_expr = "coalesce(get(map_values(metric_labels), 0), '') AS tag"
    return metrics_df.selectExpr("service", "metric", tag_expr, "metric_value")


def export_model_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export F1, precision and recall gauges computed from each service's latest 1,000 predictions."""
    return export_quality_gauges(
        spark, table_path(data_dir, "prediction_log"), work_folder(spark, "gauges")
    )


def prediction_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 15-second samples of each service's counters and model quality over its latest 1,000 predictions."""
    return backfill_metric_samples(
        spark, table_path(data_dir, "prediction_log"), work_folder(spark, "samples")
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _service_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    curves_df = evaluation.precision_recall_curve(
        _read_prediction_log(spark, data_dir), ["service"]
    )
    return evaluation.summarize_curve(curves_df, ["service"])
