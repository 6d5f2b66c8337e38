"""NumPy helpers for Euclidean nearest-neighbor search within a single task."""

from collections.abc import Iterator

import numpy as np

# Conservative error bound for squared distances computed by matrix multiplication, relative to the squared norms.
RELATIVE_TOLERANCE = 1e-11

LEAF_POINTS = 96

_BOX_AXES = 8
_QUERY_BATCH_SIZE = 4096
_MAX_MATRIX_CELLS = 250_000


def iter_row_chunks(rows: int, columns: int) -> Iterator[slice]:
    """Return row slices that limit the size of each chunk's distance matrix against ``columns`` points."""
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(columns, 1))
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances. Fast, but only accurate to within ``RELATIVE_TOLERANCE``."""
    return squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T


class KDTree:
    """A k-d tree that splits at the median of the highest-variance axis and stores a bounding box per node.

    ``error_bounds`` holds each point's maximum position error. Query arrays have shape (axes, queries).
    """

    def __init__(
        self, points: np.ndarray, error_bounds: np.ndarray, members: np.ndarray
    ):
        coords = points[members]
        self.members = members
        self.low = (coords - error_bounds[members, None]).min(axis=0)
        self.high = (coords + error_bounds[members, None]).max(axis=0)
        self.halves: list[KDTree] = []
        if len(members) > LEAF_POINTS:
            self.axis = coords.var(axis=0).argmax()
            sorted_members = members[np.argsort(coords[:, self.axis])]
            self.halves = [
                KDTree(points, error_bounds, half)
                for half in np.array_split(sorted_members, 2)
            ]

    def surroundings(
        self, queries: np.ndarray, rows: np.ndarray, min_size: int
    ) -> Iterator[tuple]:
        """Group query ``rows`` by the smallest subtree they fall in that has at least ``min_size`` members."""
        if not self.halves or len(self.members) < 2 * min_size:
            yield rows, self.members
        elif len(rows):
            is_left = queries[self.axis, rows] <= self.halves[0].high[self.axis]
            for child, mask in zip(self.halves, (is_left, ~is_left)):
                yield from child.surroundings(queries, rows[mask], min_size)

    def leaves_in_reach(
        self, queries: np.ndarray, rows: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple]:
        """For each leaf, yield the query ``rows`` whose radius intersects its bounding box, and the leaf's members."""
        box_offsets = queries.take(rows, axis=1)
        box_offsets -= np.minimum(
            np.maximum(box_offsets, self.low[:, None]), self.high[:, None]
        )
        rows = rows[squared_norms(box_offsets.T) <= squared_radii[rows]]
        if len(rows) and not self.halves:
            yield rows, self.members
        for child in self.halves if len(rows) else ():
            yield from child.leaves_in_reach(queries, rows, squared_radii)


def find_nearest_pairs(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of (query indexes, point indexes, exact distances) for the ``k`` nearest within each radius.

    Points are indexed in a k-d tree over their principal axes. A query with an infinite radius is first bounded using
    its local subtree. Only leaves within the radius are searched, with a matrix product selecting candidate pairs.
    Results may exceed k and always include ties with the k-th neighbor. All pairs for a query are in the same batch.
    """
    origin = np.median(points, axis=0)
    left, right = queries - origin, points - origin
    left_norms = squared_norms(left)
    right_norms = squared_norms(right)
    axes = np.linalg.eigh(right.T @ right)[1][:, -_BOX_AXES:]
    tree = KDTree(
        right @ axes, RELATIVE_TOLERANCE * np.sqrt(right_norms), np.arange(len(points))
    )
    projected = axes.T @ left.T
    # The matrix product omits each query's squared norm, so subtract it from the threshold instead.
    left = np.column_stack([left, np.ones(len(left))])
    right = np.column_stack([-2 * right, (1 - RELATIVE_TOLERANCE) * right_norms])
    thresholds = (1 + RELATIVE_TOLERANCE) * radii**2 - (
        1 - RELATIVE_TOLERANCE
    ) * left_norms

    def tighten_thresholds(
        rows: np.ndarray, members: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        kth = np.partition(
            lower_bounds + 2 * RELATIVE_TOLERANCE * right_norms[members], k - 1, axis=1
        )[:, k - 1]
        thresholds[rows] = np.minimum(
            thresholds[rows], kth + 2 * RELATIVE_TOLERANCE * left_norms[rows]
        )

    def search_leaf(rows: np.ndarray, leaf: np.ndarray) -> tuple:
        lower_bounds = left.take(rows, axis=0) @ right[leaf].T
        row, column = np.divmod(
            np.flatnonzero(lower_bounds <= thresholds[rows, None]), len(leaf)
        )
        if len(rows_over_k := np.flatnonzero(np.bincount(row) > k)):
            tighten_thresholds(rows[rows_over_k], leaf, lower_bounds[rows_over_k])
        is_candidate = lower_bounds[row, column] <= thresholds[rows[row]]
        query_idx = rows[row[is_candidate]]
        point_idx = leaf[column[is_candidate]]
        return (
            query_idx,
            point_idx,
            np.sqrt(np.square(queries[query_idx] - points[point_idx]).sum(axis=1)),
        )

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        for rows, members in tree.surroundings(
            projected, batch[np.isinf(radii[batch])], max(k, 4 * LEAF_POINTS)
        ):
            if len(members) >= k:
                tighten_thresholds(rows, members, left[rows] @ right[members].T)
        squared_radii = (1 + RELATIVE_TOLERANCE) * (
            thresholds + (1 + RELATIVE_TOLERANCE) * left_norms
        )
        if pairs := [
            search_leaf(rows, leaf)
            for rows, leaf in tree.leaves_in_reach(projected, batch, squared_radii)
        ]:
            yield tuple(map(np.concatenate, zip(*pairs)))


def fit_centroids(
    sample: np.ndarray, num_clusters: int, iterations: int = 6
) -> np.ndarray:
    """Fit up to ``num_clusters`` k-means centroids with Lloyd's algorithm. The sample must be in random order."""
    centroids = np.unique(sample[:num_clusters], axis=0)
    for _ in range(iterations):
        assignments = assign_nearest_centroid(sample, centroids)
        centroids = np.array(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


def assign_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    assignments = np.zeros(len(points), dtype=np.int32)
    for chunk in iter_row_chunks(len(points), len(centroids)):
        assignments[chunk] = squared_distances(points[chunk], centroids).argmin(axis=1)
    return assignments
