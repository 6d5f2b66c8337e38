"""DuckDB SQL equivalents of the queries in ``sampling``."""

from tillwatch.queries.common_sql import CURRENT_ROWS, add_features
from tillwatch.schemas import FEATURES

MINORITY_NEIGHBORS = f"""
WITH taken AS MATERIALIZED (SELECT * FROM {CURRENT_ROWS} WHERE is_fraud IN (0, 1)),
eligible AS (
    SELECT * FROM {add_features("taken", "time_s NULLS LAST, labeled_id")}
    WHERE is_fraud = (SELECT (2 * sum(is_fraud) <= count(*))::int FROM taken) AND {" + ".join(FEATURES)} IS NOT NULL)
SELECT labeled_id, (row_number() OVER (PARTITION BY labeled_id ORDER BY distance, neighbor_id))::int AS neighbor_rank,
    neighbor_id, distance
FROM (SELECT a.labeled_id, b.labeled_id AS neighbor_id,
        sqrt({" + ".join(f"pow(a.{name} - b.{name}, 2)" for name in FEATURES)}) AS distance
    FROM eligible a JOIN eligible b ON a.labeled_id != b.labeled_id)
QUALIFY neighbor_rank <= 5
"""
