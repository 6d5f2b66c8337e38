"""DuckDB SQL equivalents of the queries in ``models``."""

from tillwatch.queries.common_sql import (
    RESOLVED_LABELS,
    STAGED,
    confusion_metrics,
    pr_curve,
    add_features,
    finite_or_null,
    scored,
    bundle_amount_stats,
)


def _score_staged(bundle: str) -> str:
    return scored(
        add_features(STAGED, "staging_id", bundle_amount_stats(bundle)),
        "staging_id",
        bundle,
    )


SCORE_STAGING_ROWS = f"""
SELECT staging_id, time_s AS transaction_time, fraud_probability, prediction, message FROM {_score_staged("deployed")}
"""

_RUNS = f"""(SELECT *, {finite_or_null("metrics['AUPRC']")} AS auprc, {finite_or_null("metrics['F1']")} AS f1 FROM model_runs)"""
_BEST_RUNS = f"""(SELECT * FROM {_RUNS}
    WHERE run_status = 'FINISHED' AND experiment = IF(
        service IN (SELECT service FROM model_runs WHERE experiment = 'initial_training'),
        'initial_training', 'Default')
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY auprc DESC NULLS LAST, run_id) = 1)"""

SELECT_SERVING_MODEL = f"""
SELECT service, IF(run_id IS NULL, 'local', 'run') AS model_source, run_id, experiment, auprc,
    IF(run_id IS NULL, (SELECT threshold FROM model_bundles WHERE bundle = 'deployed'),
        coalesce({finite_or_null("try_cast(params['threshold'] AS double)")}, 0.5)) AS threshold
FROM (SELECT DISTINCT service FROM model_runs)
LEFT JOIN (SELECT * FROM {_BEST_RUNS} WHERE artifact_uri IS NOT NULL) USING (service)
"""

COMPARE_RUNS_TO_BASELINE = f"""
SELECT run.run_id, service, base.run_id AS baseline_run_id,
    coalesce(run.f1, 0) - coalesce(base.f1, 0) AS f1_improvement,
    coalesce(run.auprc, 0) - coalesce(base.auprc, 0) AS auprc_improvement, f1_improvement > 0 AS should_deploy
FROM {_RUNS} run LEFT JOIN {_BEST_RUNS} base USING (service)
WHERE run.experiment = 'retraining' AND run.run_status = 'FINISHED'
"""

COMPARE_CANDIDATE_TO_DEPLOYED = f"""
WITH verdicts AS MATERIALIZED (
    SELECT bundle, fraud_probability AS probability, threshold AS cutoff, settled.is_fraud AS actual_label
    FROM (SELECT 'deployed' AS bundle, * FROM {_score_staged("deployed")}
        UNION ALL SELECT 'candidate', * FROM {_score_staged("candidate")})
    JOIN {RESOLVED_LABELS} settled USING (staging_id) WHERE settled.is_fraud IN (0, 1)),
measured AS (
    SELECT bundle, count(actual_label) AS labeled_rows, {confusion_metrics("probability > cutoff", "actual_label")},
        coalesce((SELECT sum(area) FROM {pr_curve("verdicts", "bundle")} WHERE grp = model_bundles.bundle), 0) AS auprc
    FROM model_bundles LEFT JOIN verdicts USING (bundle) GROUP BY bundle)
SELECT model.bundle, model.labeled_rows, model.auprc, model.f1_score, model.f1_score - base.f1_score AS f1_improvement,
    model.auprc - base.auprc AS auprc_improvement, f1_improvement > 0 AS should_deploy
FROM measured model JOIN measured base ON base.bundle = 'deployed'
"""
