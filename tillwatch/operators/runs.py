"""Model selection from tracked training runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillwatch.functions.classification import DEFAULT_THRESHOLD
from tillwatch.functions.numbers import try_parse_number, finite, literal, nulls_last
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.frames import aggregate
from tillwatch.operators.joins import lookup_join

INITIAL_TRAINING = "initial_training"
RETRAINING = "retraining"
FALLBACK_EXPERIMENT = "Default"
FINISHED = "FINISHED"
FAILED = "FAILED"
# An interrupted upload leaves an artifact without trees.
HAS_TREES = "size(nodes.tree) > 0"

_METRICS = [
    f"""{finite(f"metrics['{name}']")} AS {name.lower()}""" for name in ("AUPRC", "F1")
]


def best_runs(runs: DataFrame) -> DataFrame:
    """Return each service's finished run with the highest AUPRC as the struct ``best``, or null if it has none.

    Only initial training runs are considered. A service with no such runs falls back to the default experiment.
    """
    run_struct = f"""struct({nulls_last("-auprc")} AS loss, run_id, experiment, auprc, f1, artifact_uri,
        params['threshold'] AS threshold)"""
    initial, fallback = (
        f"min({run_struct}) FILTER (WHERE experiment = '{experiment}' AND run_status = '{FINISHED}')"
        for experiment in (INITIAL_TRAINING, FALLBACK_EXPERIMENT)
    )
    best_expr = (
        f"IF(bool_or(experiment = '{INITIAL_TRAINING}'), {initial}, {fallback}) AS best"
    )
    return aggregate(runs.selectExpr("*", *_METRICS), ["service"], best_expr)


def run_threshold(run_col: str) -> str:
    """Return SQL for the logged threshold in a ``best_runs`` struct, or the default if it is not a number."""
    return f"coalesce({try_parse_number(f'{run_col}.threshold')}, {literal(DEFAULT_THRESHOLD)})"


def latest_retrained(
    runs: DataFrame, artifacts: DataFrame, service: str, as_of: datetime
) -> DataFrame:
    """Return the service's latest finished retraining run that started by ``as_of`` and has a loadable model.

    The result has at most one row, with run_id and artifact_uri.
    """
    retrained = runs.filter(
        f"experiment = '{RETRAINING}' AND run_status = '{FINISHED}'"
    )
    candidates = retrained.filter(col("service") == service).filter(
        f"started_at <= {timestamp_literal(as_of)}"
    )
    loadable = candidates.join(artifacts.filter(HAS_TREES), "artifact_uri", "left_semi")
    return (
        loadable.orderBy(desc("started_at"), "run_id")
        .select("run_id", "artifact_uri")
        .limit(1)
    )


def select_serving_models(runs: DataFrame, local_threshold: float | None) -> DataFrame:
    """Select each service's model source: its best run if that has an artifact URI, otherwise the local bundle."""
    usable_runs = best_runs(runs).selectExpr(
        "service", "IF(best.artifact_uri IS NOT NULL, best, NULL) AS best"
    )
    return usable_runs.selectExpr(
        "service",
        "IF(best IS NULL, 'local', 'run') AS model_source",
        "best.run_id",
        "best.experiment",
        "best.auprc",
        f"IF(best IS NULL, {literal(local_threshold)}, {run_threshold('best')}) AS threshold",
        "best.artifact_uri",
    )


def compare_to_baseline(runs: DataFrame) -> DataFrame:
    """Compute each finished retraining run's improvement over the service's best run. Missing metrics count as 0."""
    retrained = runs.filter(
        f"experiment = '{RETRAINING}' AND run_status = '{FINISHED}'"
    )
    joined = lookup_join(
        retrained.selectExpr("run_id", "service", *_METRICS),
        best_runs(runs),
        ["service"],
        ["run_id"],
    )
    return joined.selectExpr(
        "run_id",
        "service",
        "best.run_id AS baseline_run_id",
        *[
            f"coalesce({name}, 0D) - coalesce(best.{name}, 0D) AS {name}_improvement"
            for name in ("f1", "auprc")
        ],
        "coalesce(f1, 0D) > coalesce(best.f1, 0D) AS should_deploy",
    )
