"""Fit gradient-boosted trees with Spark ML and export them in the model bundle format."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwatch.functions.numbers import DEFAULT_SEED, literal
from tillwatch.functions.vectors import to_double_array
from tillwatch.operators.scoring import TreeNode
from tillwatch.session import materialize, work_folder

# Spark ML trees do not support missing values. A sentinel below all real values routes them to one side of a split.
MISSING_SENTINEL = -1e300

# Fitting makes a pass per tree level, so small inputs get few tasks and large ones enough to fit in memory.
_MIN_TASKS = 4
_MAX_TASK_ROWS = 250_000


@dataclass(frozen=True)
class BoostingParams:
    """GBT hyperparameters. By default every split considers all features and a leaf may hold a single row."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    seed: int = DEFAULT_SEED
    features_per_split: str = "all"
    min_leaf_rows: int = 1


def get_fit_partition_count(rows: int) -> int:
    """Return a cluster-independent partition count for training, since Spark samples split points per partition."""
    return max(_MIN_TASKS, math.ceil(rows / _MAX_TASK_ROWS))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into a Spark ML vector, replacing nulls with ``MISSING_SENTINEL``."""
    return array_to_vector(
        expr(
            to_double_array(
                [f"coalesce({name}, {literal(MISSING_SENTINEL)})" for name in features]
            )
        )
    )


def fit_trees(
    train_df: DataFrame,
    features: Sequence[str],
    rows: int,
    fraud_weight: float,
    params: BoostingParams,
) -> GBTClassificationModel:
    """Fit an is_fraud classifier, weighting fraud rows by ``fraud_weight``. ``rows`` is the row count of ``train_df``.

    Partitioning and sorting depend only on row content and count, so input order and cluster size do not affect the fit.
    """
    examples = train_df.select(
        expr(f"xxhash64(is_fraud, {', '.join(features)})").alias("place"),
        feature_vector(features).alias("features"),
        expr("double(is_fraud)").alias("label"),
        expr(f"IF(is_fraud = 1, {literal(fraud_weight)}, 1D)").alias("weight"),
    )
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        seed=params.seed,
        featureSubsetStrategy=params.features_per_split,
        minInstancesPerNode=params.min_leaf_rows,
    )
    return classifier.fit(
        materialize(
            examples.repartition(
                get_fit_partition_count(rows), "place"
            ).sortWithinPartitions("place")
        )
    )


def export_trees(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> tuple[TreeNode, ...]:
    """Export the model as bundle nodes that reproduce its probabilities, at most 2 ** (depth + 1) per tree.

    Spark branches left on ``value <= threshold`` and a bundle on ``value < cut``, so the cut is the next double
    above the threshold. Spark multiplies the weighted sum of leaves by 2 before applying the logistic function.
    """
    model_dir = work_folder(spark, "fitted-trees")
    model.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "treeID",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        "get(nodeData.split.leftCategoriesOrThreshold, 0)",
    )
    weights = model.treeWeights

    def to_tree_node(
        tree: int,
        node: int,
        value: float,
        left: int,
        right: int,
        feature: int,
        threshold: float,
    ) -> TreeNode:
        if left < 0:
            return TreeNode(tree, node, leaf=2 * weights[tree] * value)
        cut = math.nextafter(threshold, math.inf)
        return TreeNode(
            tree,
            node,
            features[feature],
            cut,
            left,
            right,
            left if MISSING_SENTINEL < cut else right,
        )

    return tuple(to_tree_node(*row) for row in sorted(nodes_df.collect()))
