"""Drift detection for model inputs (data drift) and model scores (concept drift)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.classification import (
    MIN_F1,
    DEFAULT_THRESHOLD,
    confusion_counts,
    predict_label,
    classification_metrics,
)
from tillwatch.functions.drift import PSI_BINS
from tillwatch.functions.numbers import literal
from tillwatch.operators.features import (
    AmountStats,
    summarize_amounts,
    with_amount_features,
    with_time_gaps,
)
from tillwatch.operators.frames import aggregate, union_by_name
from tillwatch.operators.ks import ks_by_column
from tillwatch.operators.predictions import describe_probabilities
from tillwatch.operators.psi import psi_by_column
from tillwatch.operators.scoring import PROBABILITY, ModelBundle, with_probability
from tillwatch.schemas import AMOUNT_FEATURES, COMPONENTS, KEY_COLUMNS, TIME_FEATURES
from tillwatch.session import materialize, run_concurrently

# Drift thresholds: mean p-value and population stability index (PSI) for the inputs, KS statistic for the scores.
MIN_MEAN_P_VALUE = 0.05
MAX_PSI = 0.1
MAX_SCORE_DISTANCE = 0.1

REPORT_SCHEMA = """status string, error string, timestamp timestamp_ntz, reference_rows bigint, current_rows bigint,
    data_drift struct<drift_detected: boolean, drift_score: double, threshold: double, max_psi: double,
        max_psi_column: string, psi: map<string, struct<psi: double, status: string>>>,
    concept_drift struct<concept_drift_detected: boolean, ks_statistic: double, ks_pvalue: double,
        labeled_rows: bigint, precision: double, recall: double, f1: double>,
    prediction_distribution struct<mean_p: double, std_p: double, min_p: double, max_p: double,
        q25: double, q50: double, q75: double, fraud_ratio: double>,
    alert_triggered boolean, data_version string, run_id string, damaged_files array<string>"""

Report = dict[str, Any]


@dataclass(frozen=True)
class DriftRules:
    """Drift check settings: the number of PSI bins and the mean p-value below which data drift is flagged."""

    psi_bins: int = PSI_BINS
    drift_threshold: float = MIN_MEAN_P_VALUE

    def __post_init__(self):
        if self.psi_bins < 1 or not 0 <= self.drift_threshold <= 1:
            raise ValueError(
                "A drift check needs at least one bin and a threshold between 0 and 1"
            )


@dataclass(frozen=True)
class DriftDataset:
    """A reference or current dataset, with its row count and the amount statistics used to compute its features.

    ``inputs`` is the source table plus the amount features, and is rescanned for each check.
    ``derived`` holds the few columns that require a shuffle (the time features and scores), and is materialized.
    """

    inputs: DataFrame
    derived: DataFrame
    count: int
    stats: AmountStats | None


def prepare_drift_dataset(
    df: DataFrame,
    order: Sequence[str],
    bundle: ModelBundle | None = None,
    stats: AmountStats | None = None,
) -> DriftDataset:
    """Compute the features the available columns support, plus scores if given a bundle, once for all checks.

    Without ``stats`` the dataset is normalized by its own amount statistics, so the two ratio features do not
    reflect a uniform change of scale. Pass the other dataset's statistics to detect it.
    """
    if "amount" in df.columns and stats is None:
        row_count, _, stats = summarize_amounts(df)
    else:
        row_count = df.count()

    def maybe_add_amount_features(source_df: DataFrame) -> DataFrame:
        return (
            with_amount_features(source_df, stats)
            if "amount" in df.columns
            else source_df
        )

    derived = (
        with_time_gaps(df, order, rows=row_count) if "time_s" in df.columns else df
    )
    derived_columns = [
        name for name in (*TIME_FEATURES, "is_fraud") if name in derived.columns
    ]
    if bundle:
        derived, derived_columns = with_probability(
            maybe_add_amount_features(derived), bundle
        ), [*derived_columns, PROBABILITY]
    return DriftDataset(
        maybe_add_amount_features(df),
        materialize(derived.select(*derived_columns)),
        row_count,
        stats,
    )


def run_feature_ks_tests(reference: DriftDataset, current: DriftDataset) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each feature common to both datasets, and on their scores if present."""

    def run_tests(
        left: DataFrame, right: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return ks_by_column(
            left,
            right,
            _get_common_columns(columns, left, right),
            reference.count + current.count,
        )

    return union_by_name(
        run_concurrently(
            current.inputs.sparkSession,
            lambda: run_tests(
                reference.inputs, current.inputs, (*COMPONENTS, *AMOUNT_FEATURES)
            ),
            lambda: run_tests(
                reference.derived, current.derived, (*TIME_FEATURES, PROBABILITY)
            ),
        )
    )


def compare_datasets(
    reference: DriftDataset, current: DriftDataset, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Return the single-row ``drift_verdict`` result for the columns common to both datasets."""
    key_columns = _get_common_columns(KEY_COLUMNS, reference.inputs, current.inputs)
    ks, psi = run_concurrently(
        current.inputs.sparkSession,
        lambda: run_feature_ks_tests(reference, current),
        lambda: materialize(
            psi_by_column(reference.inputs, current.inputs, key_columns, rules.psi_bins)
        ),
    )
    return drift_verdict(ks, psi, threshold=rules.drift_threshold)


def _get_common_columns(
    columns: Sequence[str], left: DataFrame, right: DataFrame
) -> list[str]:
    return [name for name in columns if name in left.columns and name in right.columns]


def drift_verdict(
    ks: DataFrame,
    psi: DataFrame,
    by: Sequence[str] = (),
    threshold: float = MIN_MEAN_P_VALUE,
) -> DataFrame:
    """Aggregate per-column test results into one row per group.

    data_drift is based on the mean p-value of the features and the maximum PSI. concept_drift is based on the
    KS statistic of the scores, if they were among the tested columns.
    """
    feature_filter, score_filter = (
        f"FILTER (WHERE column_name {op} '{PROBABILITY}')" for op in ("!=", "=")
    )
    tie_breaker = f"array_position(array{KEY_COLUMNS!r}, column_name)"
    metrics = aggregate(
        union_by_name([ks, psi]),
        by,
        f"int(count(p_value) {feature_filter}) AS features_compared",
        f"coalesce(avg(p_value) {feature_filter}, 1D) AS drift_score",
        "coalesce(max(psi), 0D) AS max_psi",
        f"min_by(column_name, struct(-psi, {tie_breaker})) FILTER (WHERE psi > 0) AS max_psi_column",
        "map_from_entries(collect_list(IF(psi IS NULL, NULL, struct(column_name, struct(psi, status))))) AS psi",
        f"max(ks_statistic) {score_filter} AS ks_statistic",
        f"max(p_value) {score_filter} AS ks_pvalue",
    )
    return metrics.selectExpr(
        "*",
        f"{has_data_drift(threshold)} AS data_drift",
        f"{has_score_drift()} AS concept_drift",
    )


def has_data_drift(threshold: float = MIN_MEAN_P_VALUE) -> str:
    """Return the SQL predicate for data drift on drift_score and max_psi. A null metric never breaches its threshold."""
    return f"coalesce(drift_score < {literal(threshold)} OR max_psi > {literal(MAX_PSI)}, false)"


def has_score_drift() -> str:
    """Return the SQL predicate for score drift on ks_statistic. A null metric never breaches its threshold."""
    return f"coalesce(ks_statistic > {literal(MAX_SCORE_DISTANCE)}, false)"


def compute_score_drift(reference: DriftDataset, current: DriftDataset) -> DataFrame:
    """Measure concept drift without labels, returning one row with the KS test of the two score distributions."""
    ks = ks_by_column(
        reference.derived,
        current.derived,
        [PROBABILITY],
        rows=reference.count + current.count,
    )
    return ks.selectExpr(
        "reference_n AS reference_rows",
        "current_n AS current_rows",
        "ks_statistic",
        "p_value AS ks_pvalue",
        f"{has_score_drift()} AS concept_drift",
    )


def compute_performance_drift(scored: DataFrame) -> DataFrame:
    """Measure concept drift with labels, returning one row of metrics for fraud_probability against is_fraud."""
    prediction = predict_label(PROBABILITY, DEFAULT_THRESHOLD, inclusive=False)
    labeled = scored.filter("is_fraud IN (0, 1)")
    counts = labeled.selectExpr(
        "count(*) AS labeled_rows", *confusion_counts(prediction, "is_fraud")
    )
    is_degraded = f"labeled_rows > 0 AND f1_score < {literal(MIN_F1)}"
    return counts.selectExpr("*", *classification_metrics()).withColumn(
        "concept_drift", expr(is_degraded)
    )


def build_drift_report(
    reference: DriftDataset,
    current: DriftDataset,
    checked_at: datetime,
    use_labels: bool = False,
    rules: DriftRules = DriftRules(),
) -> Report:
    """Run a full drift check on two scored datasets and return a report matching REPORT_SCHEMA.

    With ``use_labels``, concept drift is based on F1 against the current dataset's labels instead of scores alone.
    If no labels have arrived yet, F1 is omitted and the check falls back to score drift.
    """
    metadata = {
        "timestamp": checked_at.isoformat(),
        "reference_rows": reference.count,
        "current_rows": current.count,
    }
    if not (reference.count and current.count):
        return {"status": "no_data", **metadata, "alert_triggered": False}
    comparison, distribution = run_concurrently(
        current.derived.sparkSession,
        lambda: compare_datasets(reference, current, rules)
        .first()
        .asDict(recursive=True),
        lambda: describe_probabilities(current.derived, PROBABILITY),
    )
    data_drift = {
        "drift_detected": comparison["data_drift"],
        "threshold": rules.drift_threshold,
        **{
            name: comparison[name]
            for name in ("drift_score", "max_psi", "max_psi_column", "psi")
        },
    }
    concept_drift = {
        "concept_drift_detected": comparison["concept_drift"],
        **{name: comparison[name] for name in ("ks_statistic", "ks_pvalue")},
    }
    if use_labels:
        performance = compute_performance_drift(current.derived).first()
        concept_drift["labeled_rows"] = performance.labeled_rows
        if performance.labeled_rows:
            concept_drift |= {
                name: performance[f"{name}_score"]
                for name in ("precision", "recall", "f1")
            }
            concept_drift["concept_drift_detected"] = performance.concept_drift
    return {
        "status": "ok",
        **metadata,
        "data_drift": data_drift,
        "concept_drift": concept_drift,
        "prediction_distribution": distribution,
        "alert_triggered": data_drift["drift_detected"]
        or concept_drift["concept_drift_detected"],
    }


def build_failure_report(error: Exception, checked_at: datetime) -> Report:
    """Build the error report for a drift check that could not be completed."""
    return {
        "status": "error",
        "error": str(error),
        "timestamp": checked_at.isoformat(),
        "alert_triggered": False,
    }


def extract_report_gauges(report: Report) -> dict[str, float | None]:
    """Return the four gauges that a drift check publishes, with None for any that were not measured."""
    return {
        "data_drift_score": report.get("data_drift", {}).get("drift_score"),
        "concept_drift_score": report.get("concept_drift", {}).get("ks_statistic"),
        "drift_alert_triggered": float(report["alert_triggered"]),
        "training_data_count": float(report["reference_rows"]),
    }


def flatten_reports(
    reports: DataFrame, with_quality: bool = False, leading: Sequence[str] = ()
) -> DataFrame:
    """Flatten nested reports, placing the ``leading`` columns first and optionally including label-based metrics."""
    metric_columns = [
        f"concept_drift.{name} AS {name}_score"
        for name in ("precision", "recall", "f1")
    ]
    quality_columns = (
        ["concept_drift.labeled_rows", *metric_columns] if with_quality else []
    )
    return reports.selectExpr(
        *leading,
        "status",
        "reference_rows",
        "current_rows",
        "data_drift.drift_score",
        "data_drift.max_psi",
        "data_drift.max_psi_column",
        "coalesce(data_drift.drift_detected, false) AS data_drift",
        "concept_drift.ks_statistic",
        "concept_drift.ks_pvalue",
        *quality_columns,
        "coalesce(concept_drift.concept_drift_detected, false) AS concept_drift",
        "prediction_distribution.*",
        "alert_triggered",
    )
