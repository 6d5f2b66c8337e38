"""Tests for SimHash fingerprints, edges and connected components against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows
from tillwatch.llm import lookups, simhash
from tillwatch.llm.components import connected_components, union_edges
from tillwatch.llm.queries import simhash_groups


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if components.get(a) is None or components.get(a) is not components.get(b):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_close_pairs(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_bits
    )


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = np.array(
        [compute_expected_fingerprint(text) for _, text in rows], np.uint64
    )
    groups = find_components(find_close_pairs(fingerprints, 4).tolist())
    return sorted(
        (rows[i][0], int(fingerprints[i]), min(rows[j][0] for j in group))
        for group in groups
        for i in group
    )


def assert_components_preserved(
    spark, values: list[int], max_bits: int, *blocking_args: int
) -> None:
    fingerprints = np.unique(np.array(values, np.uint64))
    signed = fingerprints.view(np.int64)
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(signed.tolist()))
    edges = (
        simhash.link_fingerprints(fingerprints_df, max_bits, *blocking_args)
        .distinct()
        .collect()
    )
    assert find_components(edges) == find_components(
        (a, b)
        for a, b in signed[find_close_pairs(fingerprints, max_bits)].tolist()
        if a != b
    )


def test_near_duplicate_groups_match_brute_force(spark):
    long_text = generate_text(2000, 1)
    variants = [f"{long_text} {'more ' * n_extra}" for n_extra in range(8)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "A b",
                "a  B",
                *variants,
                long_text.upper(),
                generate_text(70_000, 2),
                generate_text(40, 3),
            ],
            -3,
        )
    )
    actual = collect_sorted_rows(
        simhash.find_near_duplicate_groups(documents(spark, [*rows, rows[-1]]))
    )
    assert [
        (doc_id, signed % 2**64, group_id) for doc_id, signed, group_id in actual
    ] == compute_expected_rows([*rows, rows[-1]])


def test_fingerprint_is_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", 3)
    for text in (*EDGE_CASE_TEXTS[1:], "only three words", generate_text(50, 5)):
        assert simhash.simhash(
            text.encode(), 4
        ) % 2**64 == compute_expected_fingerprint(text)


@pytest.mark.parametrize(
    ("max_bits", "segment_bits", "block_points"), [(4, 2, 16), (3, 8, 1024), (6, 5, 64)]
)
def test_grid_blocking_and_tiling_preserve_components(
    spark, monkeypatch, max_bits, segment_bits, block_points
):
    monkeypatch.setattr(simhash, "_ROWS_AT_ONCE", 100)
    rng = random.Random(4)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    seeds = [rng.getrandbits(64) for _ in range(400)]
    chain = [0]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], max_bits))
    dense_cluster = [flip_random_bits(seeds[0], rng.randint(1, 7)) for _ in range(500)]
    neighbors = [
        flip_random_bits(seed, max_bits + i % 2) for i, seed in enumerate(seeds)
    ]
    assert_components_preserved(
        spark,
        [*seeds, *neighbors, *chain, *dense_cluster],
        max_bits,
        segment_bits,
        block_points,
    )


def test_finds_cross_block_edges_when_embeddings_are_identical(spark):
    """With one set bit per segment, all points share a cell in every grid. Most edges cross block boundaries."""
    rng, center = random.Random(5), int("01" * 32, 2)

    def flip_segments(value: int, segments) -> int:
        return value ^ sum(3 << 2 * segment for segment in segments)

    core_points = [
        flip_segments(center, segments)
        for size in range(7)
        for segments in combinations(range(6), size)
    ]
    border_points = [
        flip_segments(rng.choice(core_points), (i, i + 1)) for i in range(6, 32, 2)
    ]
    outliers = [flip_segments(center, rng.sample(range(32), 16)) for _ in range(150)]
    neighbors = [
        flip_segments(outlier, rng.sample(range(32), 2 + i % 2))
        for i, outlier in enumerate(outliers)
    ]
    assert_components_preserved(
        spark, [*core_points, *border_points, *outliers, *neighbors], 4, 2, 8
    )


def test_dense_cluster_is_shuffled_once_per_grid(spark, monkeypatch):
    shuffled_row_counts = []
    original_links_inside = simhash._links_inside

    def spy_links_inside(points, *args):
        shuffled_row_counts.append(points.count())
        return original_links_inside(points, *args)

    monkeypatch.setattr(simhash, "_links_inside", spy_links_inside)
    edges = simhash.link_fingerprints(
        spark.range(2**12).toDF("fingerprint"), 4, block_points=64
    ).collect()
    roots = union_edges(np.arange(2**12), *np.array(edges).T)
    assert not roots.any() and shuffled_row_counts == [15 * 2**12, 0]


def test_embedding_counts_set_bits_per_segment(spark):
    embedding = simhash.segment_popcounts(lit(-(2**63) + 0b1010_0100_1111), 4)
    assert spark.range(1).select(embedding).first()[0] == 2**60 + 0b0011_0001_1111


def test_grid_count_scales_with_point_count():
    assert [
        len(simhash.build_grid_masks(n_points, 4, 2))
        for n_points in (0, 10**6, 10**7, 10**10)
    ] == [15, 15, 35, 330]


def test_connected_components_of_chains_stars_and_cliques_with_small_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, -n) for n in range(1, 150)]
        + [(500, 500)]
    )
    edges += [(a, b) for a in range(200, 212) for b in range(200, 212)]
    roots = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_task=80
    ).collect()
    assert (
        len(roots) == len({node for node, _ in roots})
        and len({root for _, root in roots}) == 4
    )
    assert find_components(roots) == find_components(edges)


@pytest.mark.parametrize("broadcast_limit", [lookups.MAX_BROADCAST_ENTRIES, 0])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", broadcast_limit)
    text_a, text_b, text_c, text_d = (generate_text(3000, seed) for seed in range(4))
    rows = [
        (5, text_a),
        (3, f"{text_a} end"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (8, text_b),
        (5, text_c),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, text_d), (None, text_d), (1, None), (2, "")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (3, f"{text_a} end"),
        (5, text_c),
        (7, text_b),
        (None, text_d),
    ]
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_empty_input_has_no_groups(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_tables):
    docs = pd.read_parquet(f"{small_tables}/documents.parquet")
    groups = compute_expected_rows(list(zip(docs.doc_id, docs.text)))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert collect_sorted_rows(simhash_groups(spark, small_tables)) == expected
