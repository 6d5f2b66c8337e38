"""DuckDB SQL equivalents of the queries in ``labels``."""

from tillwatch.queries.common_sql import (
    EXPORT,
    LABELED,
    LIVE,
    PAYLOAD_LIST,
    RESOLVED_LABELS,
    STAGED,
    join_export_labels,
)

LABEL_LOOKUP_TABLE = f"""
SELECT time_s, amount, max(row_id) AS row_id, last(is_fraud ORDER BY row_id) AS is_fraud, count(*) AS key_rows,
    count(DISTINCT is_fraud) > 1 AS conflicting
FROM {EXPORT} GROUP BY time_s, amount
"""

LABEL_STAGING_BATCHES = f"""
SELECT staging_id, batch_name, time_s, amount, is_fraud, label_source FROM {RESOLVED_LABELS} WHERE is_fraud IS NOT NULL
"""

LABEL_COVERAGE_BY_BATCH = f"""
SELECT batch_name, count(*) AS total_rows, count(export_label) AS labeled_rows,
    count(*) FILTER (matched AND export_label IS NULL) AS null_label_rows,
    count(*) FILTER (NOT matched) AS unmatched_rows, labeled_rows / total_rows AS coverage,
    count(*) FILTER (is_fraud != export_label) AS changed_rows
FROM {join_export_labels(STAGED)} GROUP BY batch_name
"""

UNMATCHED_STAGING_ROWS = f"""
SELECT staging_id, batch_name, time_s, amount, IF(matched, 'null_label', 'no_match') AS reason
FROM {join_export_labels(STAGED)} WHERE export_label IS NULL
"""

LABEL_LIVE_PREDICTIONS = f"""
SELECT live_id, time_s, amount, prediction, fraud_probability, export_label AS is_fraud, matched FROM {join_export_labels(LIVE)}
"""

UNION_LABELED_AND_LIVE = f"""
SELECT 'labeled' AS origin, labeled_id AS source_id, {PAYLOAD_LIST}, data_version, is_fraud, source_meta.msg_offset
FROM {LABELED}
UNION ALL BY NAME
SELECT 'live' AS origin, live_id AS source_id, * EXCLUDE (live_id) FROM {LIVE}
"""
