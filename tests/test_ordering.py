"""Test range-partitioned ordering, quantile selection and salted joins for correctness and skew handling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, rank, spark_partition_id

from tests.support import at, make_df, collect_sorted_rows
from tillwatch.operators import quantiles
from tillwatch.operators.frames import last_n_per_group
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import (
    RangePartitionedOrder,
    running_counts,
    with_previous,
    with_rank,
)

SCHEMA = "id bigint, grp string, x double"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one group key, and a third share one value."""
    rng = np.random.default_rng(1)
    groups = rng.choice(
        ["hot"] * 40 + [None, "", "é"] + [f"g{n}" for n in range(37)], 6000
    )
    values = np.where(rng.random(6000) < 0.33, 9.99, rng.normal(size=6000).round(2))
    ids = rng.permutation(6000) * 2**40 - 2**50
    return [
        (int(i), group, None if i % 53 == 0 else float(x))
        for i, group, x in zip(ids, groups, values)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_df(spark, SCHEMA, rows).repartition(5)


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_rank_and_lag_match_builtin_window(table, by):
    window = Window.partitionBy(*by).orderBy("x", "id")
    assert collect_sorted_rows(
        with_rank(table, ["x", "id"], "n", by), "id", "n"
    ) == collect_sorted_rows(table.select("id", rank().over(window)))
    lagged_df = with_previous(table, "x", ["id"], "before", by)
    assert collect_sorted_rows(lagged_df, "id", "before") == collect_sorted_rows(
        table.select("id", lag("x").over(window.orderBy("id")))
    )


def test_ranked_rows_are_sorted_and_evenly_partitioned(table):
    ranked_pdf = (
        with_rank(table, ["x", "id"], "n")
        .select("n", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert ranked_pdf.n.tolist() == list(range(1, 6001))
    assert ranked_pdf.task.value_counts().max() < 6000 / 4


def test_partition_boundaries_preserve_microseconds(spark):
    timestamps_df = make_df(
        spark, "id bigint, t timestamp_ntz", [(n, at(n / 1e6)) for n in range(3000)]
    )
    assert collect_sorted_rows(
        with_previous(timestamps_df, "t", ["t"], "before"), "id", "before"
    ) == [(n, at((n - 1) / 1e6) if n else None) for n in range(3000)]


def test_preceding_max_spans_range_partitions(table):
    ordering = RangePartitionedOrder(table, ["id"], ["grp"])
    expected_max = F.max("x").over(
        Window.partitionBy("grp")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted_rows(
        ordering.with_earlier_max(ordering.distribute(), "x", "peak"), "id", "peak"
    ) == collect_sorted_rows(table.select("id", expected_max))


@pytest.mark.parametrize("tasks", [8, 23])
def test_running_counts_match_builtin_window(table, monkeypatch, tasks):
    monkeypatch.setattr("tillwatch.operators.ordering.parallelism", lambda _: tasks)
    group_window = Window.partitionBy("grp")
    expected_df = (
        table.groupBy("grp", "x")
        .count()
        .select(
            "*",
            *[
                F.sum("count").over(w)
                for w in (group_window.orderBy("x"), group_window)
            ],
        )
    )
    assert collect_sorted_rows(
        running_counts(table, "x", {"n": "true"}, ["grp"])
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("rows_given", [[], [(1, "a", 2.0)]])
def test_rank_handles_empty_and_single_row_inputs(spark, rows_given):
    ranked_df = with_rank(make_df(spark, SCHEMA, rows_given), ["id"], "n")
    assert collect_sorted_rows(ranked_df, "n") == [(1,)] * len(rows_given)


@pytest.mark.parametrize("gather_limit", [quantiles.MAX_GATHERED_VALUES, 600])
def test_exact_quantiles_match_numpy(table, rows, monkeypatch, gather_limit):
    monkeypatch.setattr(quantiles, "MAX_GATHERED_VALUES", gather_limit)
    values = [x + i / 2**60 for i, _, x in rows if x is not None]
    probabilities = [0, 0.25, 0.95, 1]
    actual = quantiles.exact_quantiles(
        table, f"x + id / {2**60}", len(values), probabilities
    )
    assert actual == pytest.approx(np.quantile(values, probabilities), rel=1e-14)


def test_rank_selection_is_exact_with_biased_sample(spark, monkeypatch):
    df = spark.range(5000)
    original_sample = type(spark.range(1)).sample

    def sample_with_initial_bias(input_df, fraction, seed):
        return (
            input_df.where("x BETWEEN 2000 AND 2500")
            if seed == 5000
            else original_sample(input_df, fraction, seed=seed)
        )

    monkeypatch.setattr(type(df), "sample", sample_with_initial_bias)
    assert quantiles.values_at_ranks(df, "id", 5000, [7, 4990]) == {7: 7, 4990: 4990}


def test_quantiles_of_known_values(spark):
    df = make_df(spark, "x double", [(float(x),) for x in [*range(1, 10), 100]])
    assert quantiles.exact_quantiles(df, "x", 10, [0.5, 0.95]) == pytest.approx(
        [5.5, 59.05]
    )


def test_grouped_quantiles_match_pandas(table, rows):
    expected = (
        pd.DataFrame(rows, columns=["id", "grp", "x"]).groupby("grp").x.quantile(0.3)
    )
    actual = dict(
        collect_sorted_rows(
            quantiles.grouped_quantiles(table, "x", ["grp"], {"q": 0.3}).dropna()
        )
    )
    assert actual == pytest.approx(expected.to_dict())


def test_last_rows_per_group(table):
    row_number = F.row_number().over(Window.partitionBy("grp").orderBy(desc("id")))
    expected_df = table.withColumn("place", row_number).where("place <= 70")
    assert collect_sorted_rows(
        last_n_per_group(table, ["grp"], "id", 70), "id"
    ) == collect_sorted_rows(expected_df, "id")


def test_lookup_join_is_null_safe_and_salts_skewed_keys(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    name_by_group = {"hot": "busy", None: "unnamed", "g1": "quiet"}
    lookup_df = make_df(session, "grp string, name string", name_by_group.items())
    joined_df = lookup_join(make_df(session, SCHEMA, rows), lookup_df, ["grp"], ["id"])
    assert collect_sorted_rows(joined_df, "id", "name") == sorted(
        (i, name_by_group.get(group)) for i, group, _ in rows
    )
    assert (
        joined_df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        < 6000 / 3
    )
