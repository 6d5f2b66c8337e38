"""DuckDB SQL equivalents of the queries in ``drift``."""

from tillwatch.functions.classification import METRIC_COLUMNS
from tillwatch.queries.common_sql import (
    AMOUNT_STATS,
    HISTORY,
    HISTORY_FEATURES,
    PINNED,
    PINNED_FEATURES,
    RESOLVED_LABELS,
    STAGED,
    STAGED_FEATURES,
    confusion_metrics,
    ecdfs,
    add_features,
    ks_tests,
    unpivot_both_sides,
    psi_bins,
    psi_indexes,
    score_distribution,
    scored,
)
from tillwatch.schemas import FEATURES, INPUT_COLUMNS, KEY_COLUMNS


def verdicts(reference: str, current: str, group: str | None = None) -> str:
    """Detect data drift per group between the reference and current feature tables."""
    return f"""(SELECT *, drift_score < 0.05 OR max_psi > 0.1 AS data_drift
        FROM (SELECT grp, count(p_value)::int AS features_compared, coalesce(avg(p_value), 1) AS drift_score
            FROM {ks_tests(unpivot_both_sides(reference, current, FEATURES, group))} GROUP BY grp)
        JOIN (SELECT grp, max(psi) AS max_psi, max(column_name) FILTER (is_max) AS max_psi_column
            FROM {psi_indexes(unpivot_both_sides(reference, current, KEY_COLUMNS, group))} GROUP BY grp) USING (grp))"""


def scored_sides(reference: str, row_id: str) -> str:
    """Return CTEs that score a reference feature table and the staged rows, then run a KS test on the scores."""
    return f"""reference_side AS MATERIALIZED {scored(reference, row_id)},
        current_side AS MATERIALIZED {scored(STAGED_FEATURES, "staging_id")},
        score_test AS (SELECT reference_n AS reference_rows, current_n AS current_rows, ks_statistic,
                p_value AS ks_pvalue, coalesce(ks_statistic > 0.1, false) AS concept_drift
            FROM {ks_tests(unpivot_both_sides("reference_side", "current_side", ["fraud_probability"]))})"""


def full_report(reference: str, row_id: str) -> str:
    """Build the drift report query comparing the staged rows with a reference feature table."""
    return f"""WITH {scored_sides(reference, row_id)}
        SELECT 'ok' AS status, reference_rows, current_rows, drift_score, max_psi, max_psi_column, data_drift,
            ks_statistic, ks_pvalue, concept_drift, scores.*, data_drift OR concept_drift AS alert_triggered
        FROM score_test, {verdicts("reference_side", "current_side")},
            (SELECT {score_distribution("fraud_probability")} FROM current_side) scores
        WHERE least(reference_rows, current_rows) > 0
        UNION ALL BY NAME
        SELECT 'no_data' AS status, *, false AS data_drift, false AS alert_triggered FROM score_test
        WHERE least(reference_rows, current_rows) = 0"""


PSI_KEY_COLUMNS = f"""
SELECT column_name, reference_n, current_n, psi, status FROM {psi_indexes(unpivot_both_sides(HISTORY, STAGED, KEY_COLUMNS))}
"""

PSI_BIN_SHARES = f"""
SELECT column_name, bin_no, lo, hi, reference_count, current_count, reference_share, current_share, contribution
FROM {psi_bins(unpivot_both_sides(HISTORY, STAGED, INPUT_COLUMNS))} WHERE lo < hi AND least(reference_n, current_n) > 0
"""

PSI_BY_BATCH = f"""
SELECT grp AS batch_name, column_name, current_n, psi, status, is_max
FROM {psi_indexes(unpivot_both_sides(PINNED, STAGED, KEY_COLUMNS, "batch_name"))}
"""

KS_PER_FEATURE = f"""
SELECT column_name AS feature, reference_n, current_n, ks_statistic, p_value
FROM {ks_tests(unpivot_both_sides(HISTORY_FEATURES, STAGED_FEATURES, FEATURES))}
"""

_STAGED_WITH_HISTORY_STATS = add_features(
    STAGED, "staging_id", f"(SELECT {AMOUNT_STATS} FROM {HISTORY})"
)
KS_AGAINST_HISTORY_STATS = f"""
SELECT column_name AS feature, reference_n, current_n, ks_statistic, p_value
FROM {ks_tests(unpivot_both_sides(HISTORY_FEATURES, _STAGED_WITH_HISTORY_STATS, FEATURES))}
"""

KEY_COLUMN_ECDF = f"""
SELECT * EXCLUDE (grp) FROM {ecdfs(unpivot_both_sides(HISTORY, STAGED, KEY_COLUMNS))} WHERE x IS NOT NULL
"""

DATA_DRIFT_VERDICT = (
    f"SELECT * EXCLUDE (grp) FROM {verdicts(HISTORY_FEATURES, STAGED_FEATURES)}"
)

CONCEPT_DRIFT_UNLABELED = (
    f"WITH {scored_sides(HISTORY_FEATURES, 'row_id')} SELECT * FROM score_test"
)

CONCEPT_DRIFT_LABELED = f"""
SELECT count(*) AS labeled_rows, {confusion_metrics("fraud_probability > 0.5", "settled.is_fraud")},
    labeled_rows > 0 AND f1_score < 0.5 AS concept_drift
FROM {scored(STAGED_FEATURES, "staging_id")} JOIN {RESOLVED_LABELS} settled USING (staging_id) WHERE settled.is_fraud IN (0, 1)
"""

_DAILY_STATS = f"(SELECT check_day, {AMOUNT_STATS} FROM so_far GROUP BY check_day)"
DRIFT_HISTORY_BY_DAY = f"""
WITH so_far AS (
    SELECT * FROM {STAGED} JOIN (SELECT DISTINCT staged_at::date AS check_day FROM staging_batches)
    ON staged_at::date <= check_day),
daily AS MATERIALIZED {add_features("so_far", "staging_id", _DAILY_STATS, "PARTITION BY check_day")}
SELECT check_day, current_rows, drift_score, max_psi, max_psi_column, data_drift
FROM (SELECT check_day, count(*) AS current_rows FROM so_far GROUP BY ALL)
JOIN {verdicts(PINNED_FEATURES, "daily", "check_day")} ON grp = check_day
"""

DRIFT_REPORT = full_report(HISTORY_FEATURES, "row_id")

_CONCEPT_DRIFT = "IF(labeled_rows > 0, quality.concept_drift, report.concept_drift)"
DRIFT_REPORT_LABELED = f"""
SELECT status, reference_rows, current_rows, drift_score, max_psi, max_psi_column, data_drift, ks_statistic, ks_pvalue,
    labeled_rows, {", ".join(f"IF(labeled_rows > 0, {score}, NULL) AS {score}" for score in METRIC_COLUMNS)},
    {_CONCEPT_DRIFT} AS concept_drift, mean_p, std_p, min_p, max_p, q25, q50, q75, fraud_ratio,
    data_drift OR {_CONCEPT_DRIFT} AS alert_triggered
FROM ({DRIFT_REPORT}) report LEFT JOIN ({CONCEPT_DRIFT_LABELED}) quality ON status = 'ok'
"""

EXPORT_DRIFT_GAUGES = f"""
SELECT unnest(['data_drift_score', 'concept_drift_score', 'drift_alert_triggered', 'training_data_count']) AS metric,
    unnest([drift_score, ks_statistic, alert_triggered::int, reference_rows]) AS metric_value
FROM ({DRIFT_REPORT})
"""
