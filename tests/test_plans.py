"""Test physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql import DataFrame

from tillwatch.queries import (
    features,
    labels,
    monitoring,
    predictions,
    sampling,
    versions,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_feature_engineering_uses_one_shuffle_and_no_join(spark, small_tables, plan_of):
    plan = plan_of(features.engineer_features(spark, small_tables))
    assert count_shuffles(plan) == 1
    assert "Join" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query", [sampling.stratified_split, sampling.sample_reference_rows]
)
def test_samples_and_splits_prune_columns_and_avoid_shuffles(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert count_shuffles(plan) == 0 and "v28" not in plan


def test_label_join_prunes_columns_and_uses_equi_join(spark, small_tables, plan_of):
    plan = plan_of(labels.label_live_predictions(spark, small_tables))
    assert (
        "ReadSchema: struct<row_id:bigint,time_s:double,amount:double,is_fraud:int>"
        in plan
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_semi_join_filters_export_before_aggregation_for_small_key_sets(
    spark, small_tables, plan_of
):
    plan_tree = plan_of(labels.label_live_predictions(spark, small_tables)).partition(
        "\n\n"
    )[0]
    assert plan_tree.rindex("HashAggregate") < plan_tree.index("LeftSemi")


def test_precision_recall_curve_avoids_single_partition(spark, small_tables, plan_of):
    curve_df = predictions.precision_recall_curve(spark, small_tables)
    assert "SinglePartition" not in plan_of(curve_df)
    partition_ids = (
        curve_df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 1 / 3


def test_latency_rates_push_down_filter_and_sort_once(spark, small_tables, plan_of):
    plan = plan_of(monitoring.latency_bucket_rates(spark, small_tables))
    assert "EqualTo(metric,inference_latency_seconds_bucket)" in plan
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1


def test_retrain_decisions_avoid_shuffles_with_few_retrains(
    spark, small_tables, plan_of
):
    assert (
        count_shuffles(plan_of(monitoring.retrain_decisions(spark, small_tables))) == 0
    )


def test_loading_version_reads_only_its_files(spark, small_tables):
    files = versions.load_current_version(spark, small_tables).inputFiles()
    assert files and all("version=labeled_v0005/" in file for file in files)
