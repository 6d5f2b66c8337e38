"""Test failure recovery without data loss, and bounded time and storage overhead in long-running jobs."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from tests.support import STUMP_BUNDLE, at, make_df, collect_sorted_rows, write_rows
from tillwatch.schemas import PREDICTION_LOG, RAW_TRANSACTIONS, STAGING_BATCHES
from tillwatch.session import run_concurrently, scratch_tables, get_shared_dir, stored
from tillwatch.sources import files, models
from tillwatch.sources.files import Journal, reserve_ids
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.models import DEPLOYED, ModelRegistry
from tillwatch.sources.staging import get_corrupt_file_path
from tillwatch.streaming import metrics, staging

BASE_FIELDS = {"time_s": 1.0, "amount": 2.0}


@pytest.fixture
def start_labeling(spark, tmp_path):
    export_path = write_rows(
        tmp_path / "export.parquet",
        RAW_TRANSACTIONS,
        [{"row_id": 1, "is_fraud": 1, **BASE_FIELDS}],
    )
    input_dir, *output_dirs = (
        str(tmp_path / name) for name in ("inbox", "labeled", "outcomes", "progress")
    )
    return partial(
        staging.label_arriving_batches, spark, input_dir, export_path, *output_dirs
    )


def list_scratch_tables(spark) -> set[Path]:
    return set(
        Path(get_shared_dir(spark).removeprefix("file:")).glob("tillwatch/table-*")
    )


def test_labeling_fails_on_corrupt_lookup_and_recovers_on_restart(
    spark, tmp_path, start_labeling, monkeypatch
):
    def materialize_and_corrupt(lookup_df):
        materialized_df = stored(lookup_df)
        # Deliberately corrupted for the test.
        for file in (
            Path(url.removeprefix("file://")) for url in materialized_df.inputFiles()
        ):
            file.write_bytes(bytes(file.stat().st_size))
        return materialized_df

    write_rows(
        tmp_path / "inbox" / "staging_batch_a.parquet",
        STAGING_BATCHES,
        [{"staging_id": 1, **BASE_FIELDS}],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        patch.setattr(staging, "stored", materialize_and_corrupt)
        start_labeling().awaitTermination()
    assert not (tmp_path / "outcomes").exists()
    start_labeling().awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/outcomes"), "batch_name", "records"
    ) == [("staging_batch_a", 1)]


def test_corrupt_file_detection_ignores_transient_errors():
    error_prefix = "[FAILED_READ_FILE.NO_HINT] Encountered error while reading file s3a://b/a%20b.parquet.  Caused by: "
    assert (
        get_corrupt_file_path(OSError(error_prefix + "ParquetDecodingException"))
        == "b/a b.parquet"
    )
    assert (
        get_corrupt_file_path(OSError(error_prefix + "SocketTimeoutException")) is None
    )


def test_backlog_uses_bounded_micro_batches_without_splitting_staging_batches(
    spark, tmp_path, start_labeling, monkeypatch
):
    monkeypatch.setattr(files, "MAX_FILES_PER_LOAD", 2)
    for index, batch in enumerate("abacac"):
        part_file = (
            tmp_path
            / "inbox"
            / f"staging_batch_{batch} %.parquet"
            / f"part-{index}.parquet"
        )
        write_rows(part_file, STAGING_BATCHES, [{"staging_id": index, **BASE_FIELDS}])
    # Deliberately corrupted for the test.
    part_file.write_bytes(b"this is not a Parquet file")
    tables_before = list_scratch_tables(spark)
    query = start_labeling()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2]
    outcomes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/outcomes"), "batch_name", "records"
    )
    assert outcomes == [
        ("staging_batch_a %", 3),
        ("staging_batch_b %", 1),
        ("staging_batch_c %", 0),
    ]
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1
    ), "only the job's lookup table stays"


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    retained_df = stored(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with scratch_tables(spark):
        run_concurrently(
            spark, lambda: stored(retained_df), lambda: stored(retained_df)
        )
        assert len(list_scratch_tables(spark) - tables_before) == 2
    assert list_scratch_tables(spark) == tables_before and retained_df.count() == 3


def test_failed_deployment_keeps_previous_model(spark, tmp_path, monkeypatch):
    registry = ModelRegistry(spark, str(tmp_path))
    new_bundle = replace(STUMP_BUNDLE, threshold=0.9)
    registry.save(STUMP_BUNDLE, DEPLOYED)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            models,
            "_one_row",
            lambda *_: spark.sql("SELECT string(raise_error('disk full')) AS bundle"),
        )
        registry.save(new_bundle, DEPLOYED)
    assert registry.load() == STUMP_BUNDLE
    registry.save(new_bundle, DEPLOYED)
    assert registry.load() == new_bundle


def test_reserve_ids_avoids_full_scan_of_large_journal(spark, tmp_path, monkeypatch):
    (tmp_path / "_ids").mkdir()
    for entry_id in range(1, 5001):
        (tmp_path / "_ids" / f"{entry_id:010d}.json").write_text(
            f'{{"after": {entry_id}, "count": 1}}'
        )
    accessed_paths, original_locate = [], files.locate
    monkeypatch.setattr(files, "list_names", pytest.fail)
    monkeypatch.setattr(
        files,
        "locate",
        lambda session, path: accessed_paths.append(path)
        or original_locate(session, path),
    )
    assert reserve_ids(spark, str(tmp_path), "id", 7, "load") == 5001
    assert len(accessed_paths) < 50


def test_journal_ignores_key_orphaned_by_crash(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/_keys/lost", 1)
    journal = Journal(spark, str(tmp_path))
    assert journal.get("lost") is journal.last() is None
    journal.append({"n": 1}, "other")
    assert journal.get("lost") is None
    for value in (2, 3):
        journal.append({"n": value}, "lost")
    assert (journal.get("other"), journal.get("lost"), journal.last()) == (
        {"n": 1},
        {"n": 2},
        {"n": 2},
    )
    assert collect_sorted_rows(Journal(spark, str(tmp_path)).table("n int")) == [
        (1,),
        (2,),
    ]


def test_aggregation_preserves_state_when_written_micro_batch_is_replayed(
    spark, tmp_path, monkeypatch
):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "windows", "progress")
    )
    original_upsert = KeyedTable.upsert

    def process_log_entry(log_id: int) -> None:
        entry = (log_id, "s", "t", 0.5, 0, 0, 1.0, at(0))
        write_rows(tmp_path / "inbox" / f"{log_id}.parquet", PREDICTION_LOG, [entry])
        metrics.track_prediction_windows(
            spark, input_dir, output_dir, checkpoint_dir
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(
            KeyedTable, "upsert", lambda *args: original_upsert(*args) or 1 / 0
        )
        process_log_entry(1)
    process_log_entry(2)
    assert collect_sorted_rows(
        metrics.window_table(spark, output_dir).read(), "prediction_count"
    ) == [(2,)]


def test_partially_written_revision_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    table.upsert(make_df(spark, table.schema, [(1, 1)]), "first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.sql("SELECT 1 AS key, int(raise_error('disk full')) AS value"),
            "second",
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)] and not table.has_load(
        "second"
    )
