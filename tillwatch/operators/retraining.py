"""Retraining decisions: a drift alert triggers a retrain only outside the cooldown and with enough data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillwatch.functions.times import from_micros, to_micros
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.drift import has_data_drift, has_score_drift
from tillwatch.operators.frames import aggregate, union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import RangePartitionedOrder
from tillwatch.operators.spacing import throttle_events

MIN_RETRAIN_ROWS = 1000
COOLDOWN_SECONDS = 24 * 3600

_MIN_ID = -(2**63)


def check_data_sufficiency(
    staged: DataFrame, labeled: DataFrame, min_rows: int = MIN_RETRAIN_ROWS
) -> DataFrame:
    """Return one row with the staged and labeled row counts and whether their total is enough to retrain."""
    combined = union_by_name(
        [
            staged.selectExpr("true AS is_staged"),
            labeled.selectExpr("false AS is_staged"),
        ]
    )
    return combined.selectExpr(
        "count_if(is_staged) AS staging_rows",
        "count_if(NOT is_staged) AS labeled_rows",
        "count(*) AS total_records",
        f"count(*) >= {min_rows} AS enough_data",
    )


def decide_in_time_order(
    checks: DataFrame,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    min_rows: int = MIN_RETRAIN_ROWS,
) -> DataFrame:
    """Replay each service's drift checks in checked_at order and return one decision per check."""
    evaluated = _evaluate_checks(checks, min_rows)
    candidates = evaluated.filter("outcome = 'retrained'")
    retrains = throttle_events(
        candidates, ["service"], "checked_at", cooldown_seconds, "check_id"
    )
    precedes_check = "retrain.micros < _micros OR (retrain.micros = _micros AND retrain.id < check_id)"
    return _decide(evaluated, retrains, precedes_check, cooldown_seconds)


def decide_in_arrival_order(
    checks: DataFrame,
    last_retrains: DataFrame,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    min_rows: int = MIN_RETRAIN_ROWS,
) -> DataFrame:
    """Decide on checks in check_id order, resuming from the state in ``last_retrains`` (service, checked_at).

    A retrain always has a later event time than every candidate that arrived before it. Among candidates that
    raise the running maximum of checked_at, arrival order matches event-time order, so normal throttling applies.
    """
    evaluated = _evaluate_checks(checks, min_rows)
    previous = last_retrains.select(
        "service", "checked_at", lit(_MIN_ID).alias("check_id")
    )
    candidates = union_by_name(
        [previous, evaluated.filter("outcome = 'retrained'").select(*previous.columns)]
    )
    arrival_order = RangePartitionedOrder(candidates, ["check_id"], ["service"])
    in_order_candidates = arrival_order.with_earlier_max(
        arrival_order.distribute(), "checked_at", "_record"
    )
    in_order_candidates = in_order_candidates.filter(
        "_record IS NULL OR checked_at > _record"
    )
    retrains = throttle_events(
        in_order_candidates, ["service"], "checked_at", cooldown_seconds, "check_id"
    )
    return _decide(evaluated, retrains, "retrain.id < check_id", cooldown_seconds)


def update_last_retrains(decisions: DataFrame, last_retrains: DataFrame) -> DataFrame:
    """Merge new decisions into ``last_retrains``, keeping the latest retrain time per service."""
    retrained = decisions.filter("decision = 'retrained'").select(
        "service", "checked_at"
    )
    return aggregate(
        union_by_name([last_retrains, retrained]),
        ["service"],
        "max(checked_at) AS checked_at",
    )


def _evaluate_checks(checks: DataFrame, min_rows: int) -> DataFrame:
    """Compute each check's alert flag and outcome, ignoring the cooldown."""
    alert = f"check_status = 'ok' AND ({has_data_drift()} OR {has_score_drift()})"
    outcome = f"""CASE WHEN NOT ({alert}) THEN 'no_alert'
        WHEN coalesce(double(staging_rows), 0) + coalesce(labeled_rows, 0) < {min_rows} THEN 'too_little_data'
        WHEN labeled_rows > 0 THEN 'retrained' ELSE 'failed' END"""
    return nullify_non_finite(checks).selectExpr(
        "check_id",
        "service",
        "checked_at",
        f"{to_micros('checked_at')} AS _micros",
        f"{alert} AS alert",
        f"{outcome} AS outcome",
    )


def _decide(
    evaluated: DataFrame,
    retrains: DataFrame,
    precedes_check: str,
    cooldown_seconds: int,
) -> DataFrame:
    last_retrain_at = from_micros(
        f"array_max(filter(picks, retrain -> {precedes_check}).micros)"
    )
    in_cooldown = (
        f"alert AND checked_at < last_retrain_at + INTERVAL '{cooldown_seconds}' SECOND"
    )
    joined = lookup_join(evaluated, retrains, ["service"], ["check_id"])
    joined = joined.withColumn("last_retrain_at", expr(last_retrain_at))
    return joined.selectExpr(
        "check_id",
        "service",
        "checked_at",
        "alert",
        f"IF({in_cooldown}, 'cooldown', outcome) AS decision",
        "last_retrain_at",
    )
