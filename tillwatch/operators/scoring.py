"""Inference with a stored tree ensemble.

A model has thousands of splits, too many for generated JVM code to compile efficiently. Instead, each Arrow
batch is scored one split at a time with vectorized comparisons.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillwatch.functions.classification import predict_label, prediction_text
from tillwatch.functions.vectors import to_matrix, to_double_array
from tillwatch.operators.features import (
    AmountStats,
    with_amount_features,
    with_zero_time_gaps,
)
from tillwatch.schemas import require_columns

PROBABILITY = "fraud_probability"


class TreeNode(NamedTuple):
    """A split on ``feature`` at threshold ``cut`` with child node ids, or a ``leaf`` value if ``feature`` is None."""

    tree: int
    node: int
    feature: str | None = None
    cut: float | None = None
    if_less: int | None = None
    if_not_less: int | None = None
    if_missing: int | None = None
    leaf: float | None = None


@dataclass(frozen=True)
class ModelBundle:
    """A model and the metadata required for inference.

    Each tree is rooted at node 0. The fraud probability is the sigmoid of the sum of the leaf values reached.
    """

    nodes: tuple[TreeNode, ...]
    threshold: float
    features: tuple[str, ...]
    reference_stats: AmountStats
    metrics: dict[str, float] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class Forest:
    """A tree ensemble indexed for vectorized scoring."""

    def __init__(self, nodes: Sequence[TreeNode], features: Sequence[str]):
        self.features = features
        self._trees = _index_trees(nodes, features)

    def probabilities(self, columns: Sequence[np.ndarray], rows: int) -> np.ndarray:
        """Predict fraud probabilities from one array per feature. NaN and infinite values are treated as missing."""
        columns = [np.where(np.isinf(values), np.nan, values) for values in columns]
        margin = np.zeros(rows)
        for splits, leaves in self._trees:
            margin += leaves.take(
                _find_leaf_indices(
                    splits, 0, columns, np.min_scalar_type(len(leaves)).type
                )
            )
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-margin))


def with_probability(
    df: DataFrame, bundle: ModelBundle, output_col: str = PROBABILITY
) -> DataFrame:
    """Add the model's fraud probability. All feature columns are required, but may contain missing values."""
    require_columns(df, bundle.features)
    forest = Forest(bundle.nodes, bundle.features)

    @arrow_udf("double")
    def fraud_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.probabilities(
                to_matrix(vectors, len(forest.features)).T, len(vectors)
            )
        )

    return df.withColumn(
        output_col, fraud_probability(F.expr(to_double_array(bundle.features)))
    )


def with_prediction(
    df: DataFrame, bundle: ModelBundle, only: str = "true"
) -> DataFrame:
    """Add fraud_probability, prediction and message, using an inclusive threshold as in serving.

    All three are null for rows that do not match the ``only`` predicate.
    """
    probability = f"IF({only}, {PROBABILITY}, NULL)"
    prediction = predict_label(probability, bundle.threshold, inclusive=True)
    columns = {
        PROBABILITY: probability,
        "prediction": prediction,
        "message": prediction_text(prediction),
    }
    return with_probability(df, bundle).withColumns(
        {name: F.expr(expr) for name, expr in columns.items()}
    )


def score_messages(decoded: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Score each valid message independently, using the amount statistics that the model was trained with."""
    features_df = with_zero_time_gaps(
        with_amount_features(decoded, bundle.reference_stats)
    )
    return with_prediction(features_df, bundle, only="status = 'valid'")


def _index_trees(
    nodes: Sequence[TreeNode], features: Sequence[str]
) -> list[tuple[dict, np.ndarray]]:
    """Return each tree's splits and leaf values, both indexed by node position, with the root at position 0."""
    nodes_by_tree = defaultdict(list)
    for node in sorted(nodes, key=lambda node: (node.tree, node.node != 0)):
        nodes_by_tree[node.tree].append(node)
    feature_indices = {name: index for index, name in enumerate(features)}
    trees = []
    for tree_nodes in nodes_by_tree.values():
        positions = {node.node: position for position, node in enumerate(tree_nodes)}
        splits = {
            positions[node.node]: (
                feature_indices[node.feature],
                node.cut,
                positions[node.if_less],
                positions[node.if_not_less],
                positions[node.if_missing],
            )
            for node in tree_nodes
            if node.feature is not None
        }
        trees.append((splits, np.array([node.leaf or 0.0 for node in tree_nodes])))
    return trees


def _find_leaf_indices(
    splits: dict, position: int, columns: Sequence[np.ndarray], index_type: type
) -> np.ndarray:
    """Return the index of the leaf that each row reaches, starting from the node at ``position``."""
    if position not in splits:
        return index_type(position)
    feature_index, threshold, left, right, missing = splits[position]
    values = columns[feature_index]
    child_leaves = {
        child: _find_leaf_indices(splits, child, columns, index_type)
        for child in {left, right, missing}
    }
    # NaN fails both comparisons and keeps the missing branch. XOR selects another branch much faster than np.where.
    leaf_indices = child_leaves[missing]
    if left != missing:
        leaf_indices = leaf_indices ^ (
            (values < threshold) * (child_leaves[left] ^ child_leaves[missing])
        )
    if right != missing:
        leaf_indices = leaf_indices ^ (
            (values >= threshold) * (child_leaves[right] ^ child_leaves[missing])
        )
    return leaf_indices
