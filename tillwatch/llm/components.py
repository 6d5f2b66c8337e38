"""Connected components by iterative graph contraction.

In each iteration, tasks independently find the components of bounded edge batches. A node that appears in several
batches links their local roots, and those links form the next, smaller graph. Each node is emitted at most once per
batch, so even a high-degree node in a giant component does not cause task skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from tillwatch.llm.batches import coalesce_batches
from tillwatch.llm.lookups import join_lookup
from tillwatch.session import stored

EDGES_PER_TASK = 500_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest over 0, 1, 2, ... where each node points to the smallest in its tree."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to a representative ``root`` of its component, given edges as long columns ``a`` and ``b``.

    Each iteration is materialized to shared storage, so losing an executor only reruns that executor's tasks.
    """
    levels = []
    for iteration in count():
        edges = stored(
            edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        num_edges = edges.count()
        if not num_edges:
            break
        # Choose roots in a new random order each iteration so that long chains shrink by a constant factor.
        ranked = edges.repartition(ceil(num_edges / edges_per_task)).select(
            "a", "b", xxhash64("a", lit(iteration)), xxhash64("b", lit(iteration))
        )
        local_roots = stored(
            ranked.mapInArrow(
                partial(_find_local_roots, rows=edges_per_task), "node long, local long"
            )
        )
        parents = local_roots.groupBy("node").agg(
            min_by("local", xxhash64("local", lit(iteration))).alias("root")
        )
        levels.append((parents, 2 * num_edges))
        edges = (
            local_roots.join(parents, "node")
            .filter("local != root")
            .selectExpr("local AS a", "root AS b")
        )
    if not levels:
        return edges.toDF("node", "root")
    roots, max_lookup_rows = levels.pop()
    for parents, max_nodes in reversed(levels):
        joined = join_lookup(
            parents,
            roots.toDF("root", "top"),
            ["root"],
            max_lookup_rows,
            spread_by="node",
        )
        roots = stored(joined.select("node", coalesce("top", "root").alias("root")))
        max_lookup_rows = max_nodes
    return roots


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    for a, b, rank_a, rank_b in coalesce_batches(batches, rows):
        # Hashing a single long is a bijection, so a rank uniquely identifies a node.
        _, first_indices, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = union_edges(
            np.arange(len(nodes)), endpoints[: len(a)], endpoints[len(a) :]
        )
        yield pa.record_batch({"node": nodes, "local": nodes[roots]})
