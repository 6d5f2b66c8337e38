"""Shared DuckDB SQL fragments. Each table expression is a parenthesized subquery.

They favor simplicity over performance: whole-table windows, built-in quantiles and cross joins.
"""

from collections.abc import Sequence

from tillwatch.schemas import COMPONENTS, FEATURES, KEY_COLUMNS, PAYLOAD_COLUMNS


def finite_or_null(value: str) -> str:
    """Return an expression that replaces a NaN or infinite value with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def nullify_non_finite(table: str, columns: Sequence[str] = PAYLOAD_COLUMNS) -> str:
    """Replace non-finite values in the given columns with null."""
    return f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(name)} AS {name}' for name in columns)}) FROM {table})"


PAYLOAD_LIST = ", ".join(PAYLOAD_COLUMNS)
EXPORT = nullify_non_finite("raw_transactions")
HISTORY = f"(SELECT * FROM {EXPORT} WHERE amount IS NOT NULL AND is_fraud IS NOT NULL)"
STAGED = nullify_non_finite("staging_batches")
LIVE = nullify_non_finite("live_predictions")
LABELED = nullify_non_finite("labeled_batches", [*PAYLOAD_COLUMNS, "is_fraud"])
PINNED = f"(SELECT * FROM {LABELED} WHERE data_version = 'v0001')"
LOG = nullify_non_finite("prediction_log", ["probability", "inference_time"])

LOOKUP = f"""(SELECT time_s, amount, row_id, is_fraud FROM {EXPORT}
    QUALIFY row_number() OVER (PARTITION BY time_s, amount ORDER BY row_id DESC) = 1)"""


def join_export_labels(rows: str) -> str:
    """Left join the label lookup on time and amount (null-safe), adding export_label and matched."""
    return f"""(SELECT r.*, k.is_fraud AS export_label, k.row_id IS NOT NULL AS matched FROM {rows} r
        LEFT JOIN {LOOKUP} k ON r.time_s IS NOT DISTINCT FROM k.time_s AND r.amount IS NOT DISTINCT FROM k.amount)"""


RESOLVED_LABELS = f"""(SELECT * REPLACE (IF(own, is_fraud, export_label) AS is_fraud), IF(own, 'own', 'lookup') AS label_source
    FROM (SELECT *, bool_and(is_fraud IS NOT NULL) OVER (PARTITION BY batch_name) AS own FROM {join_export_labels(STAGED)}))"""


def request_outcomes(condition: str = "true") -> str:
    """Replay the version requests matching ``condition`` and return each outcome. Step 0 is the empty store."""
    return f"""(WITH RECURSIVE requests AS (
        SELECT *, row_number() OVER (ORDER BY request_id) AS step,
            IF(regexp_full_match(data_version, 'v[0-9]{{4,9}}'), try_cast(data_version[2:] AS bigint), NULL) AS number
        FROM version_requests WHERE {condition}
    ), walk(step, request_id, request_kind, target_version, pointer) AS (
        SELECT 0::bigint, NULL::bigint, NULL::varchar, NULL::varchar, 0::bigint
        UNION ALL
        SELECT r.step, r.request_id, r.request_kind,
            CASE WHEN r.request_kind = 'save' AND r.data_version IS NULL THEN printf('v%04d', pointer + 1)
                WHEN r.request_kind = 'save' AND number IS NOT NULL THEN r.data_version
                WHEN r.request_kind = 'rollback' AND number <= pointer THEN r.data_version END,
            CASE WHEN r.request_kind = 'save' AND r.data_version IS NULL THEN pointer + 1
                WHEN r.request_kind = 'save' AND number > pointer THEN number
                WHEN r.request_kind = 'rollback' AND number <= pointer THEN number ELSE pointer END
        FROM walk JOIN requests r ON r.step = walk.step + 1
    ) SELECT *, printf('v%04d', pointer) AS current_version FROM walk)"""


REQUEST_OUTCOMES = request_outcomes()
VERSION_POINTER = f"(SELECT arg_max(pointer, step) FROM {REQUEST_OUTCOMES})"
CURRENT_VERSION = f"printf('v%04d', {VERSION_POINTER})"
CURRENT_ROWS = f"(SELECT * FROM {LABELED} WHERE data_version = {CURRENT_VERSION})"

AMOUNT_STATS = "avg(amount) AS mean_amt, quantile_cont(amount, 0.5) AS median_amt, quantile_cont(amount, 0.95) AS threshold_95"
AMOUNT_FEATURE_LIST = (
    "log_amount, amt_to_mean_ratio, amt_to_median_ratio, is_high_amount"
)
AMOUNT_FEATURES = """CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
    amount / nullif(mean_amt, 0) AS amt_to_mean_ratio, amount / nullif(median_amt, 0) AS amt_to_median_ratio,
    IF(amount > threshold_95, 1, 0) AS is_high_amount"""
ZERO_TIME_GAPS = "0::double AS time_diff, 0::double AS time_diff_log"


def bundle_amount_stats(name: str) -> str:
    """Select the amount statistics that a stored model was trained with."""
    return (
        f"(SELECT unnest(reference_stats) FROM model_bundles WHERE bundle = '{name}')"
    )


def add_features(
    rows: str, order_by: str, stats: str | None = None, partition: str = ""
) -> str:
    """Add all engineered features. ``stats`` is joined on the columns it shares with ``rows``, if any."""
    stats = stats or f"(SELECT {AMOUNT_STATS} FROM {rows})"
    return f"""(SELECT *, {AMOUNT_FEATURES}, ln(1 + time_diff) AS time_diff_log FROM (
        SELECT *, true AS every_row,
            least(greatest(coalesce(time_s - lag(time_s) OVER ({partition} ORDER BY {order_by}), 0), 0), 86400)
            AS time_diff
        FROM {rows}) NATURAL JOIN (SELECT *, true AS every_row FROM {stats}))"""


HISTORY_FEATURES = add_features(HISTORY, "time_s NULLS LAST, row_id")
STAGED_FEATURES = add_features(STAGED, "staging_id")
PINNED_FEATURES = add_features(PINNED, "labeled_id")


def score_with_model(rows: str, row_id: str, models: str, model: str) -> str:
    """Add fraud_probability by traversing every tree of the entry in ``models`` named by ``model``."""
    return f"""(WITH RECURSIVE inputs AS MATERIALIZED {rows},
        nodes AS MATERIALIZED (SELECT model_name, unnest(nodes, recursive := true) FROM {models}),
        cells AS MATERIALIZED {unpivot("inputs", FEATURES, f"{row_id} AS id,")},
        walk(id, model_name, tree, node) AS (
            SELECT {row_id}, model_name, tree, node FROM inputs JOIN nodes ON model_name = {model} WHERE node = 0
            UNION ALL
            SELECT w.id, w.model_name, w.tree,
                CASE WHEN x IS NULL THEN if_missing WHEN x < cut THEN if_less ELSE if_not_less END
            FROM walk w JOIN nodes n USING (model_name, tree, node)
            LEFT JOIN cells c ON c.id = w.id AND c.column_name = n.feature
            WHERE n.feature IS NOT NULL),
        sums AS (SELECT id, 1 / (1 + exp(-sum(leaf))) AS p
            FROM walk JOIN nodes USING (model_name, tree, node) GROUP BY id)
        SELECT inputs.*, p AS fraud_probability FROM inputs JOIN sums ON id = {row_id})"""


def scored(rows: str, row_id: str, bundle: str = "deployed") -> str:
    """Score rows with a stored bundle, adding fraud_probability, threshold, prediction and message."""
    bundle_sql = (
        f"(SELECT bundle AS model_name, * FROM model_bundles WHERE bundle = '{bundle}')"
    )
    return f"""(SELECT *, (fraud_probability >= threshold)::int AS prediction,
            IF(fraud_probability >= threshold, 'Fraud detected', 'Normal transaction') AS message
        FROM {score_with_model(rows, row_id, bundle_sql, f"'{bundle}'")}, (SELECT threshold FROM {bundle_sql}))"""


# All loadable models, keyed by run ID. The local bundle's key is the empty string.
LOADABLE_MODELS = """(SELECT run_id AS model_name, reference_stats, nodes
        FROM model_runs JOIN run_artifacts USING (artifact_uri) WHERE len(nodes) > 0
    UNION ALL SELECT '', reference_stats, nodes FROM model_bundles WHERE bundle = 'deployed')"""


def unpivot(rows: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Unpivot to ``id_columns``, column_name and x, keeping nulls. ``id_columns`` needs a trailing comma."""
    values = ", ".join(f"{name}::double" for name in columns)
    return f"(SELECT {id_columns} unnest({list(columns)}) AS column_name, unnest([{values}]) AS x FROM {rows})"


def unpivot_both_sides(
    reference: str, current: str, columns: Sequence[str], group: str | None = None
) -> str:
    """Unpivot the non-null values of both datasets to grp, column_name, x and is_current.

    Every group includes the full reference dataset, plus one null placeholder row per column.
    """
    groups = (
        f"(SELECT DISTINCT {group} AS grp FROM {current})"
        if group
        else "(SELECT 0 AS grp)"
    )
    return f"""(SELECT * FROM (
        SELECT grp, column_name, x, false AS is_current FROM {unpivot(reference, columns)}, {groups}
        UNION ALL SELECT *, true FROM {unpivot(current, columns, f"{group or 0} AS grp,")}
        ) WHERE x IS NOT NULL
        UNION ALL SELECT grp, unnest({list(columns)}), NULL, NULL FROM {groups})"""


def ecdfs(unpivoted: str) -> str:
    """Compute each dataset's count and empirical CDF per group, column and value of ``unpivot_both_sides``."""
    return f"""(SELECT *,
            sum(reference_count) OVER upto / nullif(sum(reference_count) OVER whole, 0) AS reference_cdf,
            sum(current_count) OVER upto / nullif(sum(current_count) OVER whole, 0) AS current_cdf
        FROM (SELECT grp, column_name, x, count(x) FILTER (NOT is_current) AS reference_count,
            count(x) FILTER (is_current) AS current_count FROM {unpivoted} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY grp, column_name), upto AS (PARTITION BY grp, column_name ORDER BY x))"""


def ks_tests(unpivoted: str) -> str:
    """Compute the Kolmogorov-Smirnov statistic and p-value per group and column of ``unpivot_both_sides``."""
    return f"""(SELECT * EXCLUDE (z, series),
            CASE WHEN z < 0.2 THEN 1 WHEN series < 1e-300 THEN 0 WHEN z IS NOT NULL THEN least(series, 1) END AS p_value
        FROM (SELECT *, (SELECT 2 * sum(pow(-1, k - 1) * exp(-2 * k * k * z * z)) FROM range(1, 101) t(k)) AS series
        FROM (SELECT *, ks_statistic * sqrt(reference_n * current_n / nullif(reference_n + current_n, 0)) AS z
        FROM (SELECT grp, column_name, sum(reference_count)::bigint AS reference_n,
            sum(current_count)::bigint AS current_n, max(abs(reference_cdf - current_cdf)) AS ks_statistic
        FROM {ecdfs(unpivoted)} GROUP BY ALL))))"""


def psi_bins(unpivoted: str) -> str:
    """Compute the ten population stability index (PSI) bins per group and column of ``unpivot_both_sides``."""
    return f"""(SELECT *, (reference_count + 1) / (reference_n + 10) AS reference_share,
            (current_count + 1) / (current_n + 10) AS current_share,
            (current_share - reference_share) * ln(current_share / reference_share) AS contribution
        FROM (SELECT grp, column_name, bin_no::int AS bin_no, lo, hi,
            count(x) FILTER (NOT is_current) AS reference_n, count(x) FILTER (is_current) AS current_n,
            count(x) FILTER (NOT is_current AND own_bin = bin_no) AS reference_count,
            count(x) FILTER (is_current AND own_bin = bin_no) AS current_count
        FROM (SELECT *, min(x) OVER whole AS lo, max(x) OVER whole AS hi,
                least(floor((x - lo) / (hi - lo) * 10), 9) AS own_bin
            FROM {unpivoted} WINDOW whole AS (PARTITION BY grp, column_name)), range(10) bins(bin_no)
        GROUP BY ALL))"""


def psi_indexes(unpivoted: str) -> str:
    """Compute the PSI, its status and is_max per group and key column of ``unpivot_both_sides``."""
    return f"""(SELECT *,
            CASE WHEN least(reference_n, current_n) = 0 THEN 'error' WHEN lo = hi THEN 'no_variation'
                WHEN psi > 0.25 THEN 'high_drift' WHEN psi > 0.1 THEN 'moderate_drift'
                WHEN psi > 0.05 THEN 'low_drift' ELSE 'stable' END AS status,
            psi > 0 AND row_number() OVER (
                PARTITION BY grp ORDER BY psi DESC, list_position({list(KEY_COLUMNS)}, column_name)) = 1 AS is_max
        FROM (SELECT grp, column_name, reference_n, current_n, lo, hi,
            sum(IF(least(reference_n, current_n) > 0 AND lo < hi, contribution, 0) ORDER BY bin_no) AS psi
        FROM {psi_bins(unpivoted)} GROUP BY ALL))"""


def confusion_metrics(prediction: str, label: str) -> str:
    """Return aggregate expressions for the confusion matrix, precision, recall and F1."""
    return f"""count(*) FILTER (({prediction}) AND {label} = 1) AS tp, count(*) FILTER (({prediction}) AND {label} = 0) AS fp,
        count(*) FILTER (NOT ({prediction}) AND {label} = 0) AS tn, count(*) FILTER (NOT ({prediction}) AND {label} = 1) AS fn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""


def score_distribution(column: str) -> str:
    """Return aggregate expressions that summarize a probability column."""
    return f"""avg({column}) AS mean_p, stddev_pop({column}) AS std_p, min({column}) AS min_p, max({column}) AS max_p,
        quantile_cont({column}, 0.25) AS q25, quantile_cont({column}, 0.5) AS q50, quantile_cont({column}, 0.75) AS q75,
        avg(({column} > 0.5)::int) AS fraud_ratio"""


def pr_curve(rows: str, group: str) -> str:
    """Compute the precision-recall curve per group from the probability and actual_label columns."""
    return f"""(SELECT *, tp / (tp + fp) AS precision_score, coalesce(tp / nullif(frauds, 0), 0) AS recall_score,
            2 * precision_score * recall_score / (precision_score + recall_score + 1e-8) AS f1_score,
            precision_score * coalesce(hits / nullif(frauds, 0), 0) AS area
        FROM (SELECT *, (sum(hits) OVER down)::bigint AS tp, (sum(n - hits) OVER down)::bigint AS fp,
            (sum(hits) OVER whole)::bigint AS frauds, (sum(n) OVER whole)::bigint AS labeled_rows
        FROM (SELECT {group} AS grp, probability AS threshold, sum(actual_label) AS hits, count(*) AS n FROM {rows}
            WHERE probability IS NOT NULL AND actual_label IN (0, 1) GROUP BY ALL)
        WINDOW whole AS (PARTITION BY grp), down AS (PARTITION BY grp ORDER BY threshold DESC)))"""


def rolling(rows: str, window_spec: str) -> str:
    """Add rolling statistics over the last 10,000 amounts."""
    stats_with_defaults = ", ".join(
        f"IF(window_rows >= 100 AND {name} > 0, {name}, {default}) AS {name}"
        for name, default in [
            ("mean_amt", 1),
            ("median_amt", 1),
            ("threshold_95", 1000),
        ]
    )
    return f"""(SELECT * REPLACE ({stats_with_defaults}) FROM (
        SELECT *, (count(*) OVER recent)::int AS window_rows, avg(amount) OVER recent AS mean_amt,
            quantile_cont(amount, 0.5) OVER recent AS median_amt,
            quantile_cont(amount, 0.95) OVER recent AS threshold_95
        FROM {rows} WHERE amount >= 0 WINDOW recent AS ({window_spec} ROWS 9999 PRECEDING)))"""


def adaptive_features(rolling_stats: str) -> str:
    """Add features to the output of ``rolling``, computed relative to each row's three rolling statistics."""
    return f"""(SELECT *, {AMOUNT_FEATURES}, {ZERO_TIME_GAPS} FROM (
        SELECT * REPLACE (list_sum(three) / 3 AS mean_amt, three[2] AS median_amt,
            three[2] + 0.9 * (three[3] - three[2]) AS threshold_95)
        FROM (SELECT *, list_sort([mean_amt, median_amt, threshold_95]) AS three FROM {rolling_stats})))"""


_PAYLOAD_FIELDS = {
    **{name.upper(): name for name in COMPONENTS},
    "Amount": "amount",
    "Time": "time_s",
}


def _parse_field(name: str) -> str:
    text = f"(body ->> '{name}')"
    is_decimal = f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null(f'try_cast({text} AS double)')} END"


MESSAGES = f"""(SELECT *,
        CASE WHEN body IS NULL THEN NULL
            {" ".join(f"WHEN {column} IS NULL THEN '{name}'" for name, column in _PAYLOAD_FIELDS.items())} END AS bad_field,
        CASE WHEN body IS NULL THEN 'malformed' WHEN bad_field IS NOT NULL THEN 'bad_field'
            WHEN amount < 0 THEN 'negative_amount' ELSE 'valid' END AS status
    FROM (SELECT *, {", ".join(f"{_parse_field(name)} AS {column}" for name, column in _PAYLOAD_FIELDS.items())}
    FROM (SELECT DISTINCT *, msg_partition || '/' || msg_offset AS position,
        IF(json_type(try_cast(msg_value AS json)) = 'OBJECT', try_cast(msg_value AS json), NULL) AS body
    FROM transaction_events)))"""
VALID_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE status = 'valid')"
SCORED_MESSAGES = scored(
    f"(SELECT *, {AMOUNT_FEATURES}, {ZERO_TIME_GAPS} FROM {VALID_MESSAGES}, {bundle_amount_stats('deployed')})",
    "position",
)
MESSAGE_RESULTS = f"""(SELECT * FROM {MESSAGES}
    LEFT JOIN (SELECT position, fraud_probability, prediction, message FROM {SCORED_MESSAGES}) USING (position))"""
