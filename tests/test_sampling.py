"""Test that samples, splits and shuffles have exact sizes, are unbiased and do not depend on partitioning."""

import numpy as np
import pandas as pd
import pytest

from tests.support import compute_ks_distance, make_df, collect_sorted_rows
from tillwatch.operators.mixing import live_quota
from tillwatch.operators.sampling import (
    sample_rows,
    sample_size_for_ratio,
    shuffle_rows,
    stratified_split,
    time_split,
)
from tillwatch.queries import ingest, labels, sampling


@pytest.fixture(scope="module")
def export(rough_tables):
    return pd.read_parquet(f"{rough_tables}/raw_transactions.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def assert_representative(
    sample_pdf: pd.DataFrame, population_pdf: pd.DataFrame, critical_value: float
) -> None:
    for column in ("row_id", "time_s", "amount"):
        assert compute_ks_distance(
            sample_pdf[column], population_pdf[column]
        ) <= critical_value / np.sqrt(len(sample_pdf))


def test_staging_sample_is_representative_20_percent_without_labels(
    spark, rough_tables, export
):
    sample_pdf = (
        ingest.sample_unlabeled_staging_batch(spark, rough_tables)
        .toPandas()
        .sort_values("row_id")
    )
    assert len(sample_pdf) == len(export) // 5
    source_pdf = (
        export[export.row_id.isin(sample_pdf.row_id)]
        .drop(columns="is_fraud")
        .sort_values("row_id")
    )
    np.testing.assert_array_equal(sample_pdf, source_pdf)
    assert_representative(sample_pdf, export, 2.5)


def test_reference_sample_has_exactly_1000_valid_rows(spark, rough_tables, export):
    valid_pdf = export.dropna(subset=["amount", "is_fraud"])
    sample_pdf = sampling.sample_reference_rows(spark, rough_tables).toPandas()
    assert (
        len(sample_pdf)
        == sample_pdf.row_id.nunique()
        == valid_pdf.row_id.isin(sample_pdf.row_id).sum()
        == 1000
    )
    source_pdf = valid_pdf[valid_pdf.row_id.isin(sample_pdf.row_id)][sample_pdf.columns]
    np.testing.assert_array_equal(
        sample_pdf.sort_values("row_id"), source_pdf.sort_values("row_id")
    )
    assert_representative(sample_pdf, valid_pdf, 2.5)


def test_split_sizes_are_exact_within_each_class(spark, rough_tables, export):
    split_pdf = (
        sampling.stratified_split(spark, rough_tables)
        .toPandas()
        .merge(export, on=["row_id", "is_fraud"])
    )
    assert len(split_pdf) == len(export.dropna(subset=["amount", "is_fraud"]))
    for _, class_pdf in split_pdf.groupby("is_fraud"):
        test_size = round(len(class_pdf) / 5)
        validation_size = round((len(class_pdf) - test_size) / 5)
        expected_sizes = {
            "test": test_size,
            "validation": validation_size,
            "train": len(class_pdf) - test_size - validation_size,
        }
        assert class_pdf.split_name.value_counts().to_dict() == expected_sizes
        for _, subset_pdf in class_pdf.groupby("split_name"):
            assert_representative(subset_pdf, class_pdf, 3)


def test_split_handles_small_classes_and_drops_invalid_labels(spark):
    df = make_df(
        spark,
        "id bigint, is_fraud double",
        [(1, 0.0), (2, 0.0), (3, None), (4, float("nan")), (5, 2.0)],
    )
    assert collect_sorted_rows(stratified_split(df, "id")) == [
        (1, 0, "train"),
        (2, 0, "train"),
    ]


def test_shuffle_is_permutation_uncorrelated_with_ids(spark, small_tables):
    shuffled_pdf = sampling.shuffle_training_rows(spark, small_tables).toPandas()
    assert sorted(shuffled_pdf.shuffle_rank) == list(range(1, len(shuffled_pdf) + 1))
    assert abs(
        shuffled_pdf.shuffle_rank.corr(shuffled_pdf.labeled_id.rank())
    ) <= 5 / np.sqrt(len(shuffled_pdf))


@pytest.mark.parametrize(
    "choose",
    [
        lambda df, seed: sample_rows(df, "id", 300, seed),
        lambda df, seed: shuffle_rows(df, "id", seed),
        lambda df, seed: stratified_split(df, "id", seed=seed),
    ],
    ids=["sample", "shuffle", "split"],
)
def test_result_depends_on_seed_not_partitioning(spark, choose):
    df = spark.range(3000).selectExpr("id", "int(id < 100) AS is_fraud")
    baseline = collect_sorted_rows(choose(df, 42))
    assert baseline == collect_sorted_rows(choose(df.repartition(3, "is_fraud"), 42))
    assert baseline != collect_sorted_rows(choose(df, 43))


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (1, 1), (9, 9), (10, 10), (11, 10)]
)
def test_sample_size_edge_cases(spark, size, expected):
    assert sample_rows(spark.range(10), "id", size).count() == expected


def test_time_split_uses_exact_decimal_ratio(spark):
    df = spark.range(100).selectExpr(
        "id", "IF(id < 3, double('nan'), id % 7) AS time_s"
    )
    split_df = time_split(df, "id", 0.29)
    assert split_df.where("side = 'train'").count() == 29
    assert collect_sorted_rows(split_df.where("row_rank > 97"), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_size_for_ratio(10, 1.5)


@pytest.mark.parametrize(
    ("reference", "live", "ratio", "expected"),
    [
        (1000, 1000, 0.75, 333),
        (1000, 100, 0.75, 100),
        (3, 10, 0.25, 9),
        (0, 7, 0.75, 7),
        (8, 9, 0.8, 2),
        (5, 5, 1, 0),
    ],
)
def test_live_quota(reference, live, ratio, expected):
    assert live_quota(reference, live, ratio) == expected


@pytest.mark.parametrize("ratio", [0, -0.1, 1.01])
def test_invalid_mixing_ratios_are_rejected(ratio):
    with pytest.raises(ValueError, match="reference ratio"):
        live_quota(10, 10, ratio)


def test_mixed_set_keeps_reference_rows_samples_live_rows_and_recomputes_features(
    spark, rough_tables
):
    mixed_pdf = labels.prepare_mixed_training_set(spark, rough_tables).toPandas()
    labeled_pdf = pd.read_parquet(f"{rough_tables}/labeled_batches.parquet")
    reference_pdf = labeled_pdf[
        (labeled_pdf.data_version == "v0005") & np.isfinite(labeled_pdf.is_fraud)
    ]
    live_pdf = (
        labels.label_live_predictions(spark, rough_tables)
        .where("is_fraud IS NOT NULL")
        .toPandas()
    )
    sample_pdf = mixed_pdf[mixed_pdf.origin == "live"]
    assert sorted(mixed_pdf[mixed_pdf.origin == "reference"].source_id) == sorted(
        reference_pdf.labeled_id
    )
    assert (
        len(sample_pdf)
        == sample_pdf.source_id.nunique()
        == min(len(reference_pdf) // 3, len(live_pdf))
    )
    assert (
        sample_pdf.is_fraud.tolist()
        == live_pdf.set_index("live_id").is_fraud[sample_pdf.source_id].tolist()
    )
    assert compute_ks_distance(sample_pdf.source_id, live_pdf.live_id) <= 2.5 / np.sqrt(
        len(sample_pdf)
    )

    mixed_pdf = mixed_pdf.sort_values(["time_s", "origin", "source_id"])
    np.testing.assert_allclose(
        mixed_pdf.time_diff,
        np.clip(np.nan_to_num(np.diff(mixed_pdf.time_s, prepend=np.nan)), 0, 86400),
    )
    np.testing.assert_allclose(
        mixed_pdf.amt_to_median_ratio, mixed_pdf.amount / np.nanmedian(mixed_pdf.amount)
    )
    np.testing.assert_array_equal(
        mixed_pdf.is_high_amount,
        mixed_pdf.amount > np.nanquantile(mixed_pdf.amount, 0.95),
    )
