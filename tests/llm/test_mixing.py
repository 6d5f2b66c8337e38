"""Tests for source mixing: water-filling against a cap-and-redistribute reference, and sampling invariants."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from tillwatch.llm.mixing import allocate_budget, mix_documents, plan_mix
from tillwatch.llm.queries import repeating_weights, source_mix


def compute_expected_targets(
    sizes: dict, weights: dict, budget: int, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget, total_weight = budget - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        allocations = {
            source: Fraction(remaining_budget * weights[source], total_weight)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), max_size=8),
    st.integers(0, 9000),
)
def test_single_pass_allocation_matches_iterative_redistribution(sources, budget):
    sizes, weights = (
        {str(i): source[field] for i, source in enumerate(sources)} for field in (0, 1)
    )
    assert allocate_budget(sizes, weights, budget, 3) == compute_expected_targets(
        sizes, weights, budget, 3
    )


def test_redistributed_budget_can_cap_another_source():
    sizes = {"a": 10, "b": 100, "c": 890, "unweighted": 5}
    assert allocate_budget(sizes, {"a": 5, "b": 2, "c": 1}, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "unweighted": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        allocate_budget(sizes, {"a": -1}, 1000, 3)


def test_mix_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    source_names = ["Z", "a", "\uffff", "😀", None]
    rows = [
        (
            n,
            "w " * rng.randint(1, 40),
            None,
            rng.choices(source_names, [1, 40, 9, 9, 9])[0],
        )
        for n in range(600)
    ]
    rows += [(-1 - i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "x y", None, None)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (700, None, None, "wordless")])
    )
    plan_df = plan_mix(docs, repeating_weights)
    plan_rows = plan_df.collect()
    assert all(
        row.size == len(split_words(row.text)) and row.taken == row.size * row.repeats
        for row in plan_rows
    )

    source_order = ["Z", "a", "wordless", "\uffff", "😀", None]
    sizes = {
        source: sum(row.size for row in plan_rows if row.source == source)
        for source in source_order
    }
    for source, target in compute_expected_targets(
        sizes, dict(zip(source_order, [5, 2, 1] * 2)), sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert (
            np.ptp([row.repeats for row in source_rows]) <= 1
            and max(row.repeats for row in source_rows) <= 3
        )

    mixed_df = mix_documents(docs.repartition(7), repeating_weights)
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {row.doc_id: row.repeats for row in plan_rows}
    )
    assert (
        mixed_df.columns == docs.columns
        and preserves_conflicting_columns(mixed_df)
        and preserves_conflicting_columns(plan_df)
    )
    assert collect_sorted_rows(
        plan_mix(docs, repeating_weights, seed=1), "doc_id", "repeats"
    ) != collect_sorted_rows(plan_df, "doc_id", "repeats")


def test_multi_step_cutoff_is_exact_for_large_sources(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 20000, 'hot', 'cold') AS source"
    )
    plan_df = plan_mix(docs, {"hot": 1, "cold": 3}, size=lit(1))
    assert collect_sorted_rows(plan_df.groupBy("source").sum("taken")) == [
        ("cold", 22_500),
        ("hot", 7_500),
    ]


def test_duplicate_rows_get_equal_repeats_and_empty_input_returns_no_rows(spark):
    plan_df = plan_mix(
        documents(spark, [(n // 2, "w", None, "s") for n in range(40)]),
        {"s": 1},
        budget_share=1.5,
    )
    assert (
        sorted(
            repeats
            for _, repeats in set(collect_sorted_rows(plan_df, "doc_id", "repeats"))
        )
        == [1] * 10 + [2] * 10
    )
    assert mix_documents(documents(spark, []), repeating_weights).count() == 0


def test_query_allocates_full_corpus_budget(spark, small_tables):
    by_source = source_mix(spark, small_tables).toPandas().groupby("source")
    assert by_source.target.first().sum() == pytest.approx(
        by_source["size"].sum().sum()
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
