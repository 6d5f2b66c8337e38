"""DuckDB SQL for the ``versions`` queries."""

from tillwatch.queries.common_sql import (
    CURRENT_ROWS,
    CURRENT_VERSION,
    LABELED,
    PAYLOAD_LIST,
    VERSION_POINTER,
    REQUEST_OUTCOMES,
    RESOLVED_LABELS,
    unpivot,
)
from tillwatch.schemas import PAYLOAD_COLUMNS

REPLAY_VERSION_REQUESTS = f"""
SELECT request_id, target_version IS NOT NULL AS accepted, target_version,
    IF(accepted AND request_kind = 'save', coalesce(stored, 0), NULL) AS saved_rows, current_version
FROM {REQUEST_OUTCOMES}
LEFT JOIN (SELECT data_version, count(*) AS stored FROM labeled_batches GROUP BY ALL) ON data_version = target_version
WHERE step > 0
"""

LOAD_CURRENT_VERSION = (
    f"SELECT labeled_id, data_version, {PAYLOAD_LIST}, is_fraud FROM {CURRENT_ROWS}"
)

LOAD_PINNED_VERSIONS = f"""
SELECT requested, labeled_id, data_version, time_s, amount, is_fraud
FROM (VALUES ('v0001'), ('v0099'), ('latest')) requests(requested)
JOIN {LABELED} ON data_version = IF(requested = 'latest', (SELECT max(data_version) FROM labeled_batches), requested)
"""

SAVE_LABELED_VERSION = f"""
WITH saved AS (SELECT printf('v%04d', {VERSION_POINTER} + 1) AS target)
SELECT data_version, count(*) AS records, count(*) FILTER (is_fraud = 0) AS class_0,
    count(*) FILTER (is_fraud = 1) AS class_1, is_current
FROM (SELECT data_version, is_fraud, false AS is_current FROM labeled_batches, saved WHERE data_version != target
    UNION ALL SELECT target, is_fraud, true FROM {RESOLVED_LABELS}, saved WHERE is_fraud IS NOT NULL)
GROUP BY ALL
"""

VERSION_COLUMN_STATISTICS = f"""
SELECT data_version, column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM {unpivot(LABELED, [*PAYLOAD_COLUMNS, "is_fraud"], "data_version,")} GROUP BY ALL
"""

CURRENT_VERSION_STATISTICS = f"""
SELECT * EXCLUDE (data_version) FROM ({VERSION_COLUMN_STATISTICS}) WHERE data_version = {CURRENT_VERSION}
"""

RETRAIN_DATA_GATE = f"""
SELECT *, staging_rows + labeled_rows AS total_records, staging_rows + labeled_rows >= 1000 AS enough_data
FROM (SELECT {CURRENT_VERSION} AS data_version, (SELECT count(*) FROM staging_batches) AS staging_rows,
    (SELECT count(*) FROM {CURRENT_ROWS}) AS labeled_rows)
"""
