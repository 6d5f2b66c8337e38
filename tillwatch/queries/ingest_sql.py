"""DuckDB SQL equivalents of the queries in ``ingest``."""

from tillwatch.queries.common_sql import (
    AMOUNT_FEATURES,
    MESSAGE_RESULTS,
    EXPORT,
    HISTORY,
    MESSAGES,
    ZERO_TIME_GAPS,
    STAGED,
    join_export_labels,
    scored,
    bundle_amount_stats,
)
from tillwatch.schemas import COMPONENTS, PAYLOAD_COLUMNS

INGEST_CLEAN_TRANSACTIONS = (
    f"SELECT row_id, time_s, amount, is_fraud, {', '.join(COMPONENTS)} FROM {HISTORY}"
)

SPLIT_HISTORY_AND_STREAM = f"""
SELECT row_id, row_rank, IF(row_rank <= n * 4 // 5, 'train', 'stream') AS side, time_s, amount,
    IF(side = 'train', is_fraud, NULL) AS is_fraud
FROM (SELECT *, row_number() OVER (ORDER BY time_s NULLS LAST, row_id) AS row_rank, count(*) OVER () AS n FROM {EXPORT})
"""

_REPLAYED = f"""(SELECT *, CASE WHEN {" OR ".join(f"{name} IS NULL" for name in PAYLOAD_COLUMNS)} THEN 'bad_field'
        WHEN amount < 0 THEN 'negative_amount' ELSE 'valid' END AS status
    FROM {EXPORT} WHERE row_id IN (SELECT row_id FROM ({SPLIT_HISTORY_AND_STREAM}) WHERE side = 'stream'))"""
_ACCEPTED = f"""(SELECT *, {AMOUNT_FEATURES}, {ZERO_TIME_GAPS} FROM {_REPLAYED}, {bundle_amount_stats("deployed")}
    WHERE status = 'valid')"""
BACKTEST_FROM_CSV_EXPORT = f"""
SELECT row_id, status, fraud_probability, prediction, export_label AS is_fraud,
    CASE WHEN status != 'valid' THEN 'rejected' WHEN coalesce(export_label, -1) NOT IN (0, 1) THEN 'unlabeled'
        ELSE IF(prediction = export_label, 't', 'f') || IF(prediction = 1, 'p', 'n') END AS outcome
FROM {join_export_labels(_REPLAYED)}
LEFT JOIN (SELECT row_id, fraud_probability, prediction FROM {scored(_ACCEPTED, "row_id")}) USING (row_id)
"""

SCAN_STAGING_FOLDER = rf"""
SELECT staging_id, batch_name, time_s, amount, is_fraud, source_meta.msg_partition, source_meta.msg_offset,
    make_timestamp(source_meta.sent_ms * 1000) AS sent_at,
    CASE WHEN regexp_full_match(source_meta.received_at, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(source_meta.received_at AS timestamp) END AS received_at
FROM {STAGED}
"""

VALIDATE_EVENTS = f"""
SELECT msg_partition, msg_offset, msg_key, status, bad_field,
    IF(status = 'valid', time_s, NULL) AS time_s, IF(status = 'valid', amount, NULL) AS amount
FROM {MESSAGES}
"""

EVENT_RESULT_LINES = f"""
SELECT msg_partition, msg_offset, status != 'valid' AS is_error,
    '[' || coalesce(nullif(msg_key, ''), 'N/A') || '] Time: ' || coalesce(printf('%.1f', round(time_s, 1)), 'N/A')
    || IF(is_error, ' | Error: ' || status,
        printf(' | Prediction: %d | Probability: %.4f | %s', prediction, round(fraud_probability, 4), message))
    AS result_line
FROM {MESSAGE_RESULTS}
"""
