"""K-nearest-neighbor self-join that avoids materializing all candidate pairs in Spark.

Points are partitioned into Voronoi cells around a bounded set of centroids, as in Lu et al., "Efficient Processing of
k Nearest Neighbor Joins using MapReduce" (VLDB 2012). Each query point probes cells, and each probe returns
at most k neighbors. Its own (home) cell is probed first, and the k-th neighbor there sets its search radius.

- Exact search then probes every cell that intersects that radius. It uses large cells, so the radius is tight
  and each point is shuffled to few cells. Within a cell, bounding boxes prune most candidates.
- Approximate search then probes the nearest cells. The number of probes is calibrated on a sample of the points.

To handle skew, a large cell's members are hashed into shards and a hot cell's queries into lanes, which bounds
both inputs of a task. Points are rows of ``id`` (a unique bigint) and ``vector`` (an array of finite doubles).
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillwatch.functions.distances import (
    RELATIVE_TOLERANCE,
    find_nearest_pairs,
    fit_centroids,
    assign_nearest_centroid,
    iter_row_chunks,
    squared_distances,
    squared_norms,
)
from tillwatch.functions.numbers import (
    DEFAULT_SEED,
    INFINITY,
    literal,
    literal_array,
    seeded_uniform,
)
from tillwatch.functions.vectors import to_matrix, pack_vectors, unpack_vectors
from tillwatch.operators.frames import aggregate
from tillwatch.session import materialize, parallelism

NEIGHBORS = 5

CELL_POINTS = 1024
MAX_CELLS = 4096
SHARD_POINTS = 32_768
LANE_VISITS = 65_536

_EXACT_CELL_GROWTH = 16
_MIN_CELLS = 8
_MIN_CELL_POINTS = 32
_SAMPLES_PER_CENTER = 24
_CALIBRATION_POINTS = 512
_MAX_TASKS = 100_000
_FOUND = "id bigint, neighbor_id bigint, distance double, probe int"


def exact_neighbors(
    points: DataFrame, k: int = NEIGHBORS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each point's k nearest neighbors as rows of id, neighbor_rank, neighbor_id and distance.

    Ties are broken by the smaller neighbor_id.
    """
    count = points.count()
    if count < 2:
        return _empty_neighbors(points)
    index = _CellIndex(points, count, _EXACT_CELL_GROWTH * CELL_POINTS, k, seed)
    return index.search_outward(index.within_radius())


def approximate_neighbors(
    points: DataFrame,
    k: int = NEIGHBORS,
    recall: float = 0.96,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate ``exact_neighbors``, with ``recall`` as the target fraction of true nearest neighbors found.

    Every point still gets k neighbors with exact distances, and the result is deterministic.
    """
    count = points.count()
    if count < 2:
        return _empty_neighbors(points)
    index = _CellIndex(points, count, CELL_POINTS, k, seed)
    sample = index.points.filter(
        f"{seeded_uniform('id', seed, 'calibration')} < {literal(_CALIBRATION_POINTS / count)}"
    )
    exhaustive_queries = sample.withColumn("radius", expr(INFINITY)).withColumn(
        "cells", index.closest(MAX_CELLS)
    )
    true_neighbors = _top_k_neighbors(index.visit(materialize(exhaustive_queries)), k)
    num_probes = 1 + ceil(
        true_neighbors.selectExpr(f"percentile(probe, {recall!r}D)").first()[0]
    )
    return index.search_outward(index.closest(num_probes))


class _CellIndex:
    """A nearest-neighbor index that assigns each point to the ``home`` cell of its nearest centroid."""

    def __init__(
        self, points: DataFrame, count: int, points_per_cell: int, k: int, seed: int
    ):
        self.k = k
        num_cells = min(
            max(ceil(count / points_per_cell), _MIN_CELLS),
            ceil(count / _MIN_CELL_POINTS),
            MAX_CELLS,
        )
        draws = points.selectExpr(
            f"{seeded_uniform('id', seed, 'centers')} AS draw", "vector"
        )
        sample = (
            draws.filter(
                f"draw < {literal(_SAMPLES_PER_CENTER * (num_cells + 1) / count)}"
            )
            .toArrow()
            .sort_by("draw")
        )
        dim = len(sample["vector"][0])
        self.centers = centroids = fit_centroids(
            to_matrix(sample["vector"], dim), num_cells
        )

        @arrow_udf("binary")
        def serialize(vectors: pa.Array) -> pa.Array:
            return pack_vectors(to_matrix(vectors, dim))

        @arrow_udf("int")
        def assign_home_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(assign_nearest_centroid(to_matrix(vectors, dim), centroids))

        assigned = points.select(
            "id",
            serialize("vector").alias("vector"),
            assign_home_cell("vector").alias("home"),
        )
        self.points = materialize(assigned)
        # Among duplicate vectors, only the k + 1 smallest ids can be selected as neighbors.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        members = self.points.withColumn("copy_no", duplicate_rank).filter(
            f"copy_no <= {k + 1}"
        )
        self.members = materialize(
            members.selectExpr("id AS member_id", "vector AS member", "home AS cell")
        )
        self.sizes = self._rows_per_cell(self.members)

    def within_radius(self) -> Column:
        """Select the non-empty cells whose boundary with the point's home cell is within its search radius."""
        centroids = self.centers
        is_nonempty = self.sizes > 0

        def select_in_radius(
            points: np.ndarray, home: np.ndarray, radii: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            rows = np.arange(len(points))
            sq_dists = squared_distances(points, centroids)
            sq_norms = squared_norms(centroids)
            tolerance = RELATIVE_TOLERANCE * (
                (squared_norms(points) + sq_norms[home] + radii**2)[:, None] + sq_norms
            )
            centroid_dists = np.sqrt(
                np.abs(squared_distances(centroids[home], centroids)) + tolerance
            )
            is_pruned = (
                sq_dists - sq_dists[rows, home][:, None]
                > 2 * radii[:, None] * centroid_dists + tolerance
            )
            return np.nonzero(~is_pruned & is_nonempty)

        return _assign_cells(select_in_radius, centroids.shape)

    def closest(self, num_probes: int) -> Column:
        """Select the ``num_probes`` cells with the nearest centroids, or more if needed to cover k other points."""
        centroids = self.centers
        sizes = self.sizes
        k = self.k

        def select_nearest(
            points: np.ndarray, *_: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            ranked_cells = np.argsort(
                squared_distances(points, centroids), axis=1, kind="stable"
            )
            preceding_counts = sizes[ranked_cells].cumsum(axis=1) - sizes[ranked_cells]
            rows, ranks = np.nonzero(
                (np.arange(len(centroids)) < num_probes) | (preceding_counts <= k)
            )
            return rows, ranked_cells[rows, ranks]

        return _assign_cells(select_nearest, centroids.shape)

    def search_outward(self, probe_cells: Column) -> DataFrame:
        """Find each point's k nearest neighbors in its home cell, which sets its radius, and in ``probe_cells``."""
        home_queries = self.points.selectExpr(
            "*", "array(home) AS cells", f"{INFINITY} AS radius"
        )
        home_neighbors = materialize(_top_k_neighbors(self.visit(home_queries), self.k))
        radii = home_neighbors.filter(f"neighbor_rank = {self.k}").selectExpr(
            "id", "distance AS radius"
        )
        queries = self.points.join(radii, "id", "left").withColumn(
            "radius", expr(f"coalesce(radius, {INFINITY})")
        )
        other_neighbors = self.visit(
            materialize(
                queries.withColumn("cells", array_remove(probe_cells, col("home")))
            )
        )
        return _top_k_neighbors(
            home_neighbors.drop("neighbor_rank").unionByName(other_neighbors), self.k
        ).drop("probe")

    def visit(self, queries: DataFrame) -> DataFrame:
        """Probe every shard of each query's ``cells`` for the k nearest members within the query's radius.

        The ``probe`` column is the position of the neighbor's cell in ``cells``.
        """
        k, dim = self.k, self.centers.shape[1]
        probes = queries.selectExpr(
            "id", "vector", "radius", "posexplode(cells) AS (probe, cell)"
        )
        lane_counts = np.maximum(1, -(-self._rows_per_cell(probes) // LANE_VISITS))
        shard_counts = np.maximum(1, -(-self.sizes // SHARD_POINTS))
        lanes, shards = (
            literal_array(counts.tolist(), "int")[col("cell")]
            for counts in (lane_counts, shard_counts)
        )
        probes = probes.select(
            "*",
            _hash_bucket(lanes, "id").alias("lane"),
            _explode_buckets(shards).alias("shard"),
        )
        members = self.members.select(
            "*",
            _explode_buckets(lanes).alias("lane"),
            _hash_bucket(shards, "member_id").alias("shard"),
        )

        def search_shard(lane_probes: pa.Table, shard_members: pa.Table) -> pa.Table:
            return _knn_in_shard(lane_probes, shard_members, k, dim)

        num_groups = int(lane_counts @ shard_counts)
        num_partitions = min(
            num_groups,
            max(parallelism(probes.sparkSession), num_groups // 4),
            _MAX_TASKS,
        )
        keys = ("cell", "shard", "lane")
        left, right = (
            side.repartition(num_partitions, *keys).groupBy(*keys)
            for side in (probes, members)
        )
        return left.cogroup(right).applyInArrow(search_shard, _FOUND)

    def _rows_per_cell(self, df: DataFrame) -> np.ndarray:
        counts = np.zeros(len(self.centers), dtype=np.int64)
        for cell, row_count in aggregate(df, ["cell"], "count(*)").collect():
            counts[cell] = row_count
        return counts


def _hash_bucket(num_buckets: Column, row_id: str) -> Column:
    return pmod(xxhash64(row_id), num_buckets).cast("int")


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def _assign_cells(
    select_cells: Callable[..., tuple[np.ndarray, np.ndarray]], shape: tuple[int, int]
) -> Column:
    """Build each point's array of cells to probe. ``select_cells`` returns (row, cell) index pairs sorted by row."""
    num_cells, dim = shape

    @arrow_udf("array<int>")
    def get_probe_cells(
        vectors: pa.Array, home: pa.Array, radius: pa.Array
    ) -> pa.Array:
        points = unpack_vectors(vectors, dim)
        home_cells = home.to_numpy()
        radii = radius.to_numpy()
        cell_lists = [pa.array([], pa.list_(pa.int32()))]
        for chunk in iter_row_chunks(len(points), num_cells):
            rows, cells = select_cells(points[chunk], home_cells[chunk], radii[chunk])
            offsets = np.searchsorted(rows, np.arange(len(points[chunk]) + 1))
            cell_lists.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), cells.astype(np.int32)
                )
            )
        return pa.concat_arrays(cell_lists)

    return get_probe_cells("vector", "home", "radius")


def _knn_in_shard(probes: pa.Table, members: pa.Table, k: int, dim: int) -> pa.Table:
    """Find the k nearest members of one shard for every probe in one lane, excluding self-matches."""
    ids = probes["id"].to_numpy()
    radii = probes["radius"].to_numpy()
    points = unpack_vectors(probes["vector"], dim)
    member_ids = members["member_id"].to_numpy()
    member_points = unpack_vectors(members["member"], dim)
    batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_idx, member_idx, distances in (
        find_nearest_pairs(points, member_points, k + 1, radii) if len(members) else ()
    ):
        neighbor_ids = member_ids[member_idx]
        order = np.lexsort((neighbor_ids, distances, query_idx))
        order = order[neighbor_ids[order] != ids[query_idx[order]]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        batches.append((query_idx[order], neighbor_ids[order], distances[order]))
    query_idx, neighbor_ids, distances = map(np.concatenate, zip(*batches))
    probe_idx = probes["probe"].to_numpy()[query_idx]
    return pa.table(
        {
            "id": ids[query_idx],
            "neighbor_id": neighbor_ids,
            "distance": distances,
            "probe": probe_idx,
        }
    )


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbor_id")
    )
    ranked = candidates.select(
        "id", rank.alias("neighbor_rank"), "neighbor_id", "distance", "probe"
    )
    return ranked.filter(f"neighbor_rank <= {k}")


def _empty_neighbors(points: DataFrame) -> DataFrame:
    return points.filter("false").selectExpr(
        "id", "0 AS neighbor_rank", "id AS neighbor_id", "0D AS distance"
    )
