"""Multi-model scoring, with one model per service.

Models are kept in a DataFrame because they may not all fit on one machine. Each service's rows are salted into
buckets of bounded size and cogrouped with its trees, so a high-volume service is still scored by many tasks.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.functions.numbers import literal
from tillwatch.operators.features import (
    AmountStats,
    with_amount_features,
    with_zero_time_gaps,
)
from tillwatch.operators.frames import aggregate
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import with_rank
from tillwatch.operators.runs import HAS_TREES, best_runs, run_threshold
from tillwatch.operators.scoring import PROBABILITY, Forest, ModelBundle, TreeNode
from tillwatch.session import stored

LANE_ROWS = 100_000


def serving_models(
    runs: DataFrame, artifacts: DataFrame, local: ModelBundle | None
) -> DataFrame:
    """Return one row per service with its serving model and a 0-based service_no, assigned in name order.

    The model is the best run's artifact, with that run's logged threshold. If it cannot be loaded, no other run
    is tried: model_source is 'local', fallback_reason gives the cause, and features and nodes are null.
    """
    best_df = stored(with_rank(stored(best_runs(runs)), ["service"], "place"))
    # The inner join lets Spark broadcast the few selected runs instead of shuffling all trees.
    best_artifacts = artifacts.join(
        best_df.select("service", "best.artifact_uri"), "artifact_uri"
    )
    reason = f"""CASE WHEN best IS NULL THEN 'no_finished_run' WHEN best.artifact_uri IS NULL THEN 'no_artifact_uri'
        WHEN artifact_uri IS NULL THEN 'artifact_missing' WHEN ({HAS_TREES}) IS NOT true THEN 'artifact_empty' END"""
    resolved = best_df.join(best_artifacts, "service", "left").withColumn(
        "fallback_reason", expr(reason)
    )

    def with_fallback(run_expr: str, fallback_expr: str = "NULL") -> str:
        return f"IF(fallback_reason IS NULL, {run_expr}, {fallback_expr})"

    local_stats = local.reference_stats if local else AmountStats(None, None, None)
    return resolved.selectExpr(
        "place - 1 AS service_no",
        "service",
        with_fallback("'run'", "'local'") + " AS model_source",
        "fallback_reason",
        with_fallback("best.run_id") + " AS run_id",
        with_fallback(run_threshold("best"), literal(local and local.threshold))
        + " AS threshold",
        *[
            f"{with_fallback(f'reference_stats.{name}', literal(x))} AS {name}"
            for name, x in local_stats._asdict().items()
        ],
        *[f"{with_fallback(name)} AS {name}" for name in ("features", "nodes")],
    )


def score_by_service(
    rows: DataFrame, row_id: list[str], models: DataFrame, local: ModelBundle | None
) -> DataFrame:
    """Score each row independently with the model for its service_no, and add that model's columns except the trees."""
    bucket_counts = aggregate(
        rows, ["service_no"], f"ceil(count(*) / {LANE_ROWS}) AS lanes"
    )
    active_models = stored(
        models.drop("features", "nodes").join(bucket_counts, "service_no")
    )
    features_df = with_amount_features(
        lookup_join(rows, active_models, ["service_no"], row_id), AmountStats._fields
    )
    salted = with_zero_time_gaps(features_df).withColumn(
        "lane", pmod(xxhash64(*row_id), "lanes")
    )
    buckets = active_models.selectExpr(
        "service_no AS model_no", "explode(sequence(0, lanes - 1)) AS lane"
    )
    trees = buckets.join(
        models.selectExpr("service_no AS model_no", "features", "nodes"), "model_no"
    )
    fallback_forest = local and Forest(local.nodes, local.features)

    def score_bucket(bucket: pa.Table, model: pa.Table) -> pa.Table:
        nodes = model["nodes"][0].as_py()
        features = model["features"][0].as_py()
        forest = (
            Forest([TreeNode(**node) for node in nodes], features)
            if nodes
            else fallback_forest
        )
        inputs = [bucket[name].to_numpy() for name in forest.features]
        return bucket.append_column(
            PROBABILITY, pa.array(forest.probabilities(inputs, len(bucket)))
        )

    schema = StructType([*salted.schema, StructField(PROBABILITY, DoubleType())])
    cogrouped = salted.groupBy("service_no", "lane").cogroup(
        trees.groupBy("model_no", "lane")
    )
    scored = cogrouped.applyInArrow(score_bucket, schema).drop("lane", "lanes")
    return scored.withColumn("prediction", expr(f"int({PROBABILITY} >= threshold)"))
