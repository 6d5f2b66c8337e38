"""Exact top-k inner product search using columnar branch and bound.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile processed by one task.
Within a tile, vectors use a columnar layout with one row per dimension, and scores are accumulated one block of
dimensions at a time. The remaining dimensions can contribute at most the product of the two residual norms. Pairs whose
upper bound is below the query's k-th best score are pruned, and the rest are compacted so later blocks read only those.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.batches import explode_counts
from tillwatch.session import parallelism

# Components per block of vectors: with 64 dimensions, 16,384 vectors.
BLOCK_COMPONENTS = 1 << 20
DIMENSION_BLOCKS = 8
_TILE_KEYS = ("query_block", "candidate_block")
_MAX_TASKS = 200_000
_QUERY_BATCH_SIZE = 128
_MAX_CANDIDATE_BATCH_SIZE = 2048
# Approximate cost of scoring a pair from a compacted list, relative to scoring it in a dense matrix product.
_COMPACTION_COST = 24
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_key": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Query indices, candidate indices and their scores.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id, and all candidates are returned if
    there are fewer than ``k``. With ``skip_own_id``, a query is not matched with its own id. Scores are doubles, and
    are exact for integer vectors as long as the product of the two norms is below 2**53.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Rows with the same id and vector are deduplicated; different vectors that share an id are
    ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    query_blocks, candidate_blocks = (
        _compute_block_count(df, block_components) for df in (queries, candidates)
    )
    query_df = _replicate_to_tiles(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_df = _replicate_to_tiles(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    # A tile's cost is queries times candidates, which Spark's size-based partitioning does not account for.
    partition_count = max(
        parallelism(queries.sparkSession),
        min(query_blocks * candidate_blocks, _MAX_TASKS),
    )
    query_df, candidate_df = (
        df.repartition(partition_count, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (query_df, candidate_df)
    )
    hits = query_df.cogroup(candidate_df).applyInArrow(
        lambda left, right: _search_tile(left, right, k, skip_own_id),
        from_arrow_schema(_HITS_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return rows.where(col("vec_id").isNotNull() & is_finite)


def _compute_block_count(rows: DataFrame, block_components: int) -> int:
    count, dim = rows.agg(F.count("*"), F.max(size("embedding"))).first()
    return max(1, ceil(count * (dim or 1) / block_components))


def _replicate_to_tiles(
    rows: DataFrame, block_col: str, block_count: int, other_col: str, other_count: int
) -> DataFrame:
    """Hash distinct rows into blocks and replicate each row once per block on the other side of the join."""
    keyed = rows.distinct().withColumn("key", xxhash64("vec_id", "embedding"))
    other_block_ids = explode(sequence(lit(0), lit(other_count - 1)))
    tile_cols = {
        block_col: pmod("key", lit(block_count)).cast("int"),
        other_col: other_block_ids,
    }
    return keyed.withColumns(tile_cols)


class _ColumnarVectors:
    """Columnar vectors: ``blocks[b]`` has one row per dimension, and ``rest[b]`` holds the residual norms after it."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self.ids = ids
        self.blocks = np.array_split(columns, DIMENSION_BLOCKS)
        squared_norms = np.array(
            [np.square(block).sum(axis=0) for block in self.blocks[1:]]
            + [np.zeros(len(ids))]
        )
        # Add a tolerance for rounding error so that a pair exactly on the bound is not pruned.
        self.rest = np.sqrt(
            np.cumsum(squared_norms[::-1], axis=0)[::-1]
        ) + 1e-7 * np.linalg.norm(columns, axis=0)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (queries, candidates)
    )
    query_matrix = _to_columnar(queries, dim)
    candidate_matrix = _to_columnar(candidates, dim)
    # Process the highest-magnitude dimensions first so that the residual norms shrink fastest.
    order = np.argsort(
        -np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1),
        kind="stable",
    )
    left = _ColumnarVectors(queries["vec_id"].to_numpy(), query_matrix[order])
    right = _ColumnarVectors(candidates["vec_id"].to_numpy(), candidate_matrix[order])
    batches = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    query, candidate, score = map(
        np.concatenate,
        zip(
            *(_find_top_k_pairs(left, rows, right, k, skip_own_id) for rows in batches)
        ),
    )
    return pa.table(
        [
            left.ids[query],
            queries["key"].to_numpy()[query],
            right.ids[candidate],
            score + 0.0,
        ],
        _HITS_SCHEMA,
    )


def _to_columnar(rows: pa.Table, dim: int) -> np.ndarray:
    vector_indices, dim_indices = explode_counts(
        pc.list_value_length(rows["embedding"]).to_numpy()
    )
    columns = np.zeros((dim, len(rows)))
    columns[dim_indices, vector_indices] = pc.list_flatten(rows["embedding"]).to_numpy()
    return columns


def _find_top_k_pairs(
    left: _ColumnarVectors,
    rows: slice,
    right: _ColumnarVectors,
    k: int,
    skip_own_id: bool,
) -> _Pairs:
    """Return the top-k pairs for a batch of queries.

    Candidates are scanned in batches of increasing size, each of which raises the pruning thresholds for the next.
    """
    thresholds = np.full(len(left.ids[rows]), -np.inf)
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    start = 0
    while start < len(right.ids):
        batch = slice(start, start + max(2 * k, min(start, _MAX_CANDIDATE_BATCH_SIZE)))
        query, candidate, score = scored_pairs = _prune_and_score(
            left, rows, right, batch, thresholds
        )
        # Candidates are sorted by ascending id, so a later one must strictly exceed the threshold.
        keep_mask = score > thresholds[query]
        if skip_own_id:
            keep_mask &= left.ids[rows][query] != right.ids[candidate]
        query, candidate, score = (
            np.concatenate([old, new[keep_mask]])
            for old, new in zip(top_k, scored_pairs)
        )
        order = np.lexsort((candidate, -score, query))
        _, rank = explode_counts(np.bincount(query))
        top_k = tuple(values[order[rank < k]] for values in (query, candidate, score))
        kth_indices = order[rank == k - 1]
        thresholds[query[kth_indices]] = score[kth_indices]
        start = batch.stop
    return top_k[0] + rows.start, top_k[1], top_k[2]


def _prune_and_score(
    left: _ColumnarVectors,
    rows: slice,
    right: _ColumnarVectors,
    batch: slice,
    thresholds: np.ndarray,
) -> _Pairs:
    """Prune pairs whose upper bound is below the query's threshold and return the rest with their full scores."""
    partial_scores = np.zeros((len(thresholds), len(right.ids[batch])))
    for dense_block in range(DIMENSION_BLOCKS):
        partial_scores += (
            left.blocks[dense_block][:, rows].T @ right.blocks[dense_block][:, batch]
        )
        active = (
            partial_scores
            + np.outer(left.rest[dense_block, rows], right.rest[dense_block, batch])
            >= thresholds[:, None]
        )
        if _COMPACTION_COST * np.count_nonzero(active) <= active.size:
            break
    query, candidate = np.nonzero(active)
    score = partial_scores[active]
    candidate = candidate + batch.start
    for block in range(dense_block + 1, DIMENSION_BLOCKS):
        score += np.einsum(
            "dp,dp->p",
            left.blocks[block][:, rows][:, query],
            right.blocks[block][:, candidate],
        )
        active = (
            score + left.rest[block, rows][query] * right.rest[block, candidate]
            >= thresholds[query]
        )
        query = query[active]
        candidate = candidate[active]
        score = score[active]
    return query, candidate, score
