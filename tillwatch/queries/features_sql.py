"""DuckDB SQL equivalents of the queries in ``features``."""

from tillwatch.queries.common_sql import (
    AMOUNT_FEATURE_LIST,
    AMOUNT_STATS,
    EXPORT,
    HISTORY,
    HISTORY_FEATURES,
    LIVE,
    STAGED,
    adaptive_features,
    add_features,
    rolling,
)
from tillwatch.schemas import FEATURES

AMOUNT_REFERENCE_STATS = f"SELECT count(*) AS n, {AMOUNT_STATS} FROM {HISTORY}"

ENGINEER_FEATURES = (
    f"SELECT row_id, is_fraud, {', '.join(FEATURES)} FROM {HISTORY_FEATURES}"
)

FEATURES_AGAINST_REFERENCE = f"""
SELECT staging_id, batch_name, {AMOUNT_FEATURE_LIST}, time_diff, time_diff_log
FROM {add_features(STAGED, "staging_id", f"({AMOUNT_REFERENCE_STATS})", "PARTITION BY batch_name")}
"""

ROLLING_AMOUNT_STATS = f"""
SELECT row_id, window_rows, mean_amt, median_amt, threshold_95 FROM {rolling(EXPORT, "ORDER BY row_id")}
"""

SERVING_FEATURES_ROLLING = f"""
SELECT live_id, mean_amt AS ref_mean, median_amt AS ref_median, threshold_95 AS ref_q95, {AMOUNT_FEATURE_LIST},
    time_diff, time_diff_log
FROM {adaptive_features(rolling(LIVE, "ORDER BY live_id"))}
"""

_LABELED_DATASETS = {
    "raw": "raw_transactions",
    "clean": HISTORY,
    "staging": "staging_batches",
    "labeled": "labeled_batches",
}
CLASS_BALANCE = " UNION ALL BY NAME ".join(
    [
        *(
            f"""SELECT '{name}' AS dataset, count(*) AS total_rows, count(*) FILTER (is_fraud = 0) AS class_0,
                count(*) FILTER (is_fraud = 1) AS class_1, class_1 / nullif(total_rows, 0) AS fraud_ratio,
                class_0 / nullif(class_1, 0) AS fraud_weight FROM {table}"""
            for name, table in _LABELED_DATASETS.items()
        ),
        "SELECT 'live' AS dataset, count(*) AS total_rows FROM live_predictions",
    ]
)
