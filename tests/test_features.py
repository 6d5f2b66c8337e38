"""Tests for feature engineering, rolling statistics and approximate column profiles."""

from math import inf, log, nan

import numpy as np
import pandas as pd
import pytest

from tests.support import make_df, is_within_rank_error, collect_sorted_rows
from tillwatch.operators.cells import MAX_GROUPS
from tillwatch.operators.features import (
    AmountStats,
    model_inputs,
    with_amount_features,
    with_features,
    with_time_gaps,
)
from tillwatch.operators.profiles import profile_columns
from tillwatch.operators.rolling import with_adaptive_features, with_rolling_stats
from tillwatch.queries import features
from tillwatch.schemas import AMOUNT_FEATURES, PAYLOAD_COLUMNS


def test_time_gaps_are_clipped_and_default_to_zero_for_missing_times(spark):
    df = make_df(
        spark,
        "id int, time_s double",
        enumerate([0.0, 5.0, 5.0, 100_000.0, 99_990.0, nan, 7.0, inf, 9.0, 12.0]),
    )
    gaps = [
        gap
        for _, gap in collect_sorted_rows(with_time_gaps(df, ["id"]), "id", "time_diff")
    ]
    assert gaps == [0, 5, 0, 86_400, 0, 0, 0, 0, 0, 3]


def test_amount_features_handle_edge_cases(spark):
    df = make_df(
        spark, "id int, amount double", enumerate([8.0, 10.0, 12.0, -1.0, None, nan])
    )
    assert collect_sorted_rows(
        with_amount_features(df, AmountStats(4.0, 0.0, 10.0)), "id", *AMOUNT_FEATURES
    ) == [
        (0, pytest.approx(log(9)), 2.0, None, 0),
        (1, pytest.approx(log(11)), 2.5, None, 0),
        (2, pytest.approx(log(13)), 3.0, None, 1),
        (3, None, -0.25, None, 0),
        (4, None, None, None, 0),
        (5, None, None, None, 0),
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="time_s, amount"):
        with_features(spark.range(1), ["id"])
    incomplete_df = spark.range(1).selectExpr(
        "id", *[f"1D AS {name}" for name in PAYLOAD_COLUMNS if name not in ("v3", "v9")]
    )
    with pytest.raises(ValueError, match="v3, v9$"):
        model_inputs(with_features(incomplete_df, ["id"]))


def test_rolling_statistics_match_brute_force_across_blocks_and_groups(spark):
    rng = np.random.default_rng(3)
    amounts = {
        "busy": rng.exponential(40, 900).round(2),
        "zeros": np.zeros(30),
        "short": np.ones(3),
    }
    amounts["busy"][200] = 1e18
    rows = [
        (group, 3 * n, float(x))
        for group, values in amounts.items()
        for n, x in enumerate(values)
    ]
    results = with_rolling_stats(
        make_df(spark, "grp string, id bigint, amount double", rows),
        "id",
        ["grp"],
        50,
        10,
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        window = amounts[row.grp][max(0, row.id // 3 - 49) : row.id // 3 + 1]
        exact_stats = [window.mean(), *np.quantile(window, [0.5, 0.95])]
        expected = [
            value if len(window) >= 10 and value > 0 else default
            for value, default in zip(exact_stats, [1, 1, 1000])
        ]
        assert row[3:] == pytest.approx([*expected, len(window)], rel=1e-12)


def test_adaptive_features_treat_rolling_stats_as_a_three_value_sample(spark):
    df = make_df(
        spark,
        "amount double, mean_amt double, median_amt double, threshold_95 double",
        [(380, 100, 60, 400)],
    )
    result = with_adaptive_features(df).first()
    assert (result.ref_mean, result.ref_median, result.ref_q95) == pytest.approx(
        (560 / 3, 100, 370)
    )
    assert (result.is_high_amount, result.time_diff) == (1, 0)


def test_approximate_rolling_quantiles_are_within_rank_error(spark, medium_tables):
    raw_pdf = pd.read_parquet(f"{medium_tables}/raw_transactions.parquet").sort_values(
        "row_id"
    )
    amounts = raw_pdf.amount[
        np.isfinite(raw_pdf.amount) & (raw_pdf.amount >= 0)
    ].to_numpy()
    result_pdf = (
        features.rolling_amount_stats_approx(spark, medium_tables)
        .toPandas()
        .sort_values("row_id")
    )
    assert len(result_pdf) == len(amounts)
    for position, row in list(enumerate(result_pdf.itertuples()))[99::7]:
        window = amounts[max(0, position - 9999) : position + 1]
        assert (row.window_rows, row.mean_amt) == pytest.approx(
            (len(window), window.mean())
        )
        assert is_within_rank_error(row.median_amt, window, 0.5, 0.01)
        assert is_within_rank_error(row.threshold_95, window, 0.95, 0.01)


@pytest.mark.parametrize("groups", [3, MAX_GROUPS + 1])
def test_profiles_match_pandas_for_low_and_high_group_cardinality(spark, groups):
    rng = np.random.default_rng(11)
    group_keys = np.append(rng.integers(1, groups, 2999), 0).astype(str)
    input_pdf = pd.DataFrame(
        {
            "grp": group_keys,
            "smooth": rng.normal(size=3000),
            "tied": rng.integers(0, 4, 3000),
            "none": nan,
        }
    )
    columns = list(input_pdf.columns[1:])
    actual = (
        profile_columns(spark.createDataFrame(input_pdf), columns, "grp")
        .toPandas()
        .sort_values(["grp", "column_name"])
    )
    expected = input_pdf.melt("grp").groupby(["grp", "variable"]).value.describe()
    np.testing.assert_allclose(actual.iloc[:, 2:], expected, rtol=1e-12)


def test_approximate_statistics_are_within_rank_error(spark, medium_tables):
    raw_pdf = pd.read_parquet(f"{medium_tables}/raw_transactions.parquet").replace(
        [inf, -inf], nan
    )
    amounts = raw_pdf.dropna(subset=["amount", "is_fraud"]).amount
    stats = features.amount_stats_approx(spark, medium_tables).first()
    assert (stats.n, stats.mean_amt) == pytest.approx((len(amounts), amounts.mean()))
    assert is_within_rank_error(stats.median_amt, amounts, 0.5, 0.001)
    assert is_within_rank_error(stats.threshold_95, amounts, 0.95, 0.001)

    profiles = features.column_quartiles_approx(spark, medium_tables).collect()
    assert sorted(row.column_name for row in profiles) == sorted(PAYLOAD_COLUMNS)
    for row in profiles:
        values = raw_pdf[row.column_name].dropna()
        summary_stats = (
            row.n,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        )
        assert summary_stats == pytest.approx(
            values.agg(["count", "mean", "std", "min", "max"]).tolist()
        )
        for estimate, quantile in [(row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)]:
            assert is_within_rank_error(estimate, values, quantile, 0.001)
