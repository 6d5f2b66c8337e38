"""Test nearest neighbor search against brute-force distances, and SMOTE oversampling invariants."""

import numpy as np
import pytest

from tests.support import compute_ks_distance, make_df, collect_sorted_rows
from tillwatch.functions.distances import KDTree, find_nearest_pairs
from tillwatch.operators import neighbors, oversampling
from tillwatch.queries import features, sampling
from tillwatch.schemas import FEATURES


def make_points_df(spark, vectors):
    return make_df(
        spark,
        "id bigint, vector array<double>",
        enumerate(np.asarray(vectors).tolist()),
    )


def compute_pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.array(
        [np.sqrt(np.square(vector - vectors).sum(axis=1)) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def make_edge_case_vectors() -> np.ndarray:
    """Generate clusters, a grid with tied distances, duplicates (a third of all rows), and a distant outlier cluster."""
    rng = np.random.default_rng(2)
    clusters = rng.normal(size=(400, 4)) + rng.integers(0, 3, (400, 1)) * 20
    outliers = rng.normal(size=(7, 4)) + 1e9
    return rng.permutation(
        np.vstack(
            [clusters, rng.integers(0, 4, (200, 4)), np.full((300, 4), 0.5), outliers]
        )
    )


def test_exact_search_matches_brute_force_when_sharded(spark, monkeypatch):
    for name, limit in {
        "CELL_POINTS": 40,
        "SHARD_POINTS": 25,
        "LANE_VISITS": 60,
    }.items():
        monkeypatch.setattr(neighbors, name, limit)
    monkeypatch.setattr("tillwatch.functions.distances.LEAF_POINTS", 2)
    vectors = make_edge_case_vectors()
    distances = compute_pairwise_distances(vectors)
    expected = [
        (row, rank + 1, int(neighbor), distances[row, neighbor])
        for row in range(len(vectors))
        for rank, neighbor in enumerate(np.argsort(distances[row], kind="stable")[:5])
    ]
    assert (
        collect_sorted_rows(neighbors.exact_neighbors(make_points_df(spark, vectors)))
        == expected
    )


def test_kd_tree_prunes_most_comparisons_without_missing_neighbors(monkeypatch):
    scaled_vectors = np.random.default_rng(3).normal(size=(5000, 4)) * [30, 9, 3, 1]
    vectors = np.vstack([scaled_vectors, make_edge_case_vectors()])
    comparison_counts = []
    original_search = KDTree.leaves_in_reach

    def search_spy(tree, *args):
        candidates = list(original_search(tree, *args))
        comparison_counts.extend(
            len(rows) * len(leaf) for rows, leaf in candidates if not tree.halves
        )
        return candidates

    monkeypatch.setattr(KDTree, "leaves_in_reach", search_spy)
    query_indices, neighbor_indices, _ = map(
        np.concatenate,
        zip(*find_nearest_pairs(vectors, vectors, 6, np.full(len(vectors), np.inf))),
    )
    distances = compute_pairwise_distances(vectors)
    expected = np.nonzero(distances <= np.partition(distances, 4, axis=1)[:, 4:5])
    assert set(zip(*expected)) <= set(zip(query_indices, neighbor_indices))
    assert sum(comparison_counts) < 0.05 * len(vectors) ** 2


@pytest.mark.parametrize(
    "search", [neighbors.exact_neighbors, neighbors.approximate_neighbors]
)
def test_fewer_points_than_neighbors(spark, search):
    assert search(make_points_df(spark, [[1.0]])).count() == 0
    actual = collect_sorted_rows(
        search(make_points_df(spark, [[0.0], [0.0], [3.0]])),
        "id",
        "neighbor_rank",
        "neighbor_id",
    )
    assert actual == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]


def test_approximate_search_is_deterministic_with_high_recall_on_unclustered_data(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "CELL_POINTS", 64)
    vectors = np.random.default_rng(4).normal(size=(3000, 34))
    actual = collect_sorted_rows(
        neighbors.approximate_neighbors(make_points_df(spark, vectors))
    )
    assert actual == collect_sorted_rows(
        neighbors.approximate_neighbors(make_points_df(spark, vectors).repartition(3))
    )
    kth_distances = np.sort(compute_pairwise_distances(vectors), axis=1)[:, 4]
    assert len(actual) == 5 * len(vectors)
    assert (
        np.mean([distance <= kth_distances[row] for row, _, _, distance in actual])
        >= 0.9
    )


def test_fraud_neighbor_distances_match_brute_force(spark, medium_tables):
    fraud_pdf = (
        features.engineer_features(spark, medium_tables)
        .where("is_fraud = 1")
        .toPandas()
        .dropna()
    )
    index_by_id = {row_id: index for index, row_id in enumerate(fraud_pdf.row_id)}
    distances = compute_pairwise_distances(fraud_pdf[list(FEATURES)].to_numpy())
    neighbors_pdf = sampling.fraud_neighbors_approx(spark, medium_tables).toPandas()
    row_indices = neighbors_pdf.row_id.map(index_by_id)
    neighbor_indices = neighbors_pdf.neighbor_id.map(index_by_id)
    assert neighbors_pdf.groupby("row_id").neighbor_id.nunique().tolist() == [5] * len(
        fraud_pdf
    )
    np.testing.assert_allclose(
        neighbors_pdf.distance, distances[row_indices, neighbor_indices]
    )
    assert (
        np.mean(
            distances[row_indices, neighbor_indices]
            <= np.sort(distances, axis=1)[row_indices, 4]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("minority_label", "broadcast_limit"),
    [(1, oversampling.MAX_BROADCAST_PAIRS), (0, 0)],
)
def test_smote_samples_interpolate_between_neighbors(
    spark, monkeypatch, minority_label, broadcast_limit
):
    monkeypatch.setattr(oversampling, "MAX_BROADCAST_PAIRS", broadcast_limit)
    vectors = np.random.default_rng(6).normal(size=(1040, 34))
    vectors[19, 3] = np.nan
    rows = [
        (n, minority_label if n < 20 else 1 - minority_label, *vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    features_df = make_df(
        spark,
        f"id bigint, is_fraud int, {', '.join(f'{name} double' for name in FEATURES)}",
        rows,
    )
    synthetic_pdf = oversampling.generate_smote_samples(
        oversampling.find_minority_class(features_df, "id")
    ).toPandas()

    assert sorted(synthetic_pdf.sample_no) == list(range(1, 1001))
    assert set(synthetic_pdf.is_fraud) == {minority_label}
    nearest_ids = np.argsort(compute_pairwise_distances(vectors[:19]), axis=1)[:, :5]
    assert all(
        neighbor_id in nearest_ids[base_id]
        for base_id, neighbor_id in zip(
            synthetic_pdf.base_id, synthetic_pdf.neighbor_id
        )
    )
    base = vectors[synthetic_pdf.base_id]
    neighbor = vectors[synthetic_pdf.neighbor_id]
    np.testing.assert_array_equal(
        np.vstack(synthetic_pdf.features),
        base + synthetic_pdf.gap.to_numpy()[:, None] * (neighbor - base),
    )
    assert compute_ks_distance(
        synthetic_pdf.gap, np.linspace(0, 1, 10_001)
    ) <= 2.5 / np.sqrt(1000)
    assert compute_ks_distance(synthetic_pdf.base_id, range(19)) <= 2.5 / np.sqrt(1000)


def test_oversampling_balances_classes_in_current_version(
    spark, tiny_tables, empty_tables
):
    labeled_df = spark.read.parquet(f"{tiny_tables}/labeled_batches.parquet").where(
        "data_version = 'v0005'"
    )
    expected_count = (
        labeled_df.where("is_fraud = 0").count()
        - labeled_df.where("is_fraud = 1").count()
    )
    assert sampling.oversample_minority(spark, tiny_tables).count() == expected_count
    assert sampling.oversample_minority(spark, empty_tables).count() == 0
