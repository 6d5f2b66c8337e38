"""Tests for top-k vector search against a brute-force baseline."""

from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows, write_rows
from tillwatch.llm import vector_search
from tillwatch.llm.queries import nearest_vectors
from tillwatch.llm.queries_sql import NEAREST_VECTORS
from tillwatch.llm.vector_search import find_top_inner_products

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("width", "block_components"), [(3, 1 << 20), (40, 1 << 20), (40, 9000)]
)
def test_search_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, width, block_components
):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-3, 4, (3000, width)) * rng.choice(
        [0, 1, 1, 1, 900], (3000, 1)
    )
    vectors[::3] = vectors[1]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        7,
        block_components=block_components,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(0, 3000, 10), 7
    )


def test_pruning_keeps_exactly_the_pairs_meeting_the_score_threshold():
    columns = (
        np.random.default_rng(8).normal(size=(64, 2000)) * 0.9 ** np.arange(64)[:, None]
    )
    vectors = vector_search._ColumnarVectors(np.arange(2000), columns)
    scores = columns[:, :50].T @ columns
    thresholds = np.sort(scores, axis=1)[:, -10]
    query_idx, candidate_idx, actual_scores = vector_search._prune_and_score(
        vectors, slice(0, 50), vectors, slice(0, 2000), thresholds
    )
    assert (
        len(query_idx) == 500
        and (scores[query_idx, candidate_idx] >= thresholds[query_idx]).all()
    )
    np.testing.assert_allclose(actual_scores, scores[query_idx, candidate_idx])


def test_search_handles_invalid_duplicate_ragged_and_empty_input(spark):
    invalid_rows = [
        (5, None),
        (6, [1, None]),
        (7, [nan, 1]),
        (8, [1, -inf]),
        (None, [9, 9]),
    ]
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), (4, [-1, 0, 5])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [*valid_rows, *invalid_rows])
    )
    queries_df = vectors_df.filter("vec_id IN (1, 5, 7)")
    assert collect_sorted_rows(find_top_inner_products(queries_df, vectors_df, 9)) == [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (1, 3, 4, -1),
    ]
    assert collect_sorted_rows(
        find_top_inner_products(queries_df, vectors_df, 1, skip_own_id=False)
    ) == [(1, 1, 1, 5)]
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        find_top_inner_products(empty_df, vectors_df, 3).count()
        == find_top_inner_products(vectors_df, empty_df, 3).count()
        == 0
    )


def test_nearest_vectors_matches_reference_sql(spark, medium_tables, tmp_path):
    rows = [
        (0, [-0.001, 0.5]),
        (-20, [1 / 64, -1 / 128]),
        (1, [nan, 0]),
        (2, None),
        (3, [0.99, None]),
        (4, [3.3, 1e4]),
    ]
    write_rows(
        tmp_path / "embeddings.parquet",
        "vec_id bigint, embedding array<float>",
        [*rows, (40, [inf, 0])],
    )
    for data_dir in (medium_tables, str(tmp_path)):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
                "embeddings"
            )
            assert_same_rows(
                nearest_vectors(spark, data_dir).toArrow(),
                pa.table(connection.sql(NEAREST_VECTORS)),
            )
