"""Scalability tests for task distribution and codegen settings in drift checks and training."""

import uuid
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.support import STUMP_BUNDLE, at
from tillwatch.operators import oversampling
from tillwatch.operators.cells import CellCounts
from tillwatch.operators.scoring import TreeNode
from tillwatch.plans import training
from tillwatch.schemas import COMPONENTS
from tillwatch.session import job_defaults, parallelism, unless_set
from tillwatch.sources.staging import write_batches
from tillwatch.streaming.drift import StagingDriftChecker
from tillwatch.streaming.runner import start_stream

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def plain_session(spark):
    """Yield the session with the codegen method size limit reset to Spark's default."""
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    yield spark
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, original_limit)


def collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [
        stage
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    ]


def make_transactions(spark: SparkSession, rows: int, id_column: str):
    """Generate a DataFrame of synthetic transactions."""
    component_exprs = [
        f"sin(id * {i}) AS {name}" for i, name in enumerate(COMPONENTS, 1)
    ]
    return spark.range(rows).selectExpr(
        f"id AS {id_column}",
        "id * 7D AS time_s",
        *component_exprs,
        "id % 90 + 1D AS amount",
        "int(id % 8 = 0) AS is_fraud",
    )


def test_small_staging_batches_are_coalesced_into_few_tasks(spark, tmp_path):
    make_transactions(spark, 600, "row_id").coalesce(1).write.parquet(
        f"{tmp_path}/export"
    )
    staged_df = make_transactions(spark, 600, "staging_id").selectExpr(
        "*", "'batch_' || staging_id % 150 AS batch_name"
    )
    write_batches(staged_df, f"{tmp_path}/staging")
    checker = StagingDriftChecker(spark, f"{tmp_path}/staging", f"{tmp_path}/export")
    reports = []
    bundle = replace(STUMP_BUNDLE, nodes=(TreeNode(0, 0, leaf=1.0),), features=("v1",))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with job_defaults(spark), unless_set(spark, split_conf):
        stages = collect_stages(
            spark, lambda: reports.append(checker.check(bundle, at(0)))
        )
    assert max(stage.numTasks for stage in stages) <= max(20, parallelism(spark))
    assert (reports[0]["current_rows"], reports[0]["alert_triggered"]) == (600, False)


def test_cell_counts_are_exact_and_emitted_in_blocks(spark, monkeypatch):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "id % 2 AS group_no", "id % 2001 * 1D AS x"
    )
    output_dfs = []
    original_map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(*args):
        output_dfs.append(original_map_in_arrow(*args))
        return output_dfs[-1]

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    counts = CellCounts(df, ["x"], 2, borders=[np.arange(1.0, 2001, 2)]).counts
    np.testing.assert_array_equal(
        counts, [[np.bincount(np.arange(group, 40_000, 2) % 2001)] for group in (0, 1)]
    )
    assert output_dfs[0].count() < counts.size / 10


def test_streaming_jobs_apply_codegen_limit_and_restore_session_conf(
    plain_session, tmp_path
):
    spark, limits = plain_session, []
    spark.range(3).write.parquet(f"{tmp_path}/inbox")

    def record_limits(batch_df, _):
        limits.extend(
            session.conf.get(HUGE_METHOD_LIMIT_KEY)
            for session in (spark, batch_df.sparkSession)
        )

    stream_df = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/inbox")
    start_stream(
        stream_df, record_limits, f"{tmp_path}/progress", None
    ).awaitTermination()
    assert (
        limits == ["8000", "8000"]
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    )
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, "30000")
    with job_defaults(spark):
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "30000"
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "30000"


def test_training_applies_codegen_limit(plain_session, tmp_path, monkeypatch):
    spark = plain_session
    make_transactions(spark, 200, "row_id").write.parquet(f"{tmp_path}/export")

    def raise_with_current_limit(_):
        raise InterruptedError(spark.conf.get(HUGE_METHOD_LIMIT_KEY))

    monkeypatch.setattr(training, "materialize", raise_with_current_limit)
    with pytest.raises(InterruptedError, match="^8000$"):
        training.train_model(
            spark, f"{tmp_path}/export", f"{tmp_path}/cleaned", f"{tmp_path}/models"
        )
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None


def test_smote_above_broadcast_limit_distributes_samples_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(oversampling, "MAX_BROADCAST_PAIRS", 0)
    points_df = spark.range(200).selectExpr(
        "id", "array(sin(id), cos(id * 3)) AS vector"
    )
    synthetic_df = oversampling.generate_smote_samples(
        oversampling.MinorityClass(1, 8000, 200, points_df)
    )
    samples_pdf = synthetic_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(samples_pdf.sample_no) == list(range(1, 8001))
    assert samples_pdf.task.value_counts(normalize=True).max() < 1 / 3
