"""Test file sources and stores, and the batch jobs and CLI commands that use them."""

import json
import logging
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import make_df, collect_sorted_rows, write_rows
from tillwatch.__main__ import JOBS, build_parser, main
from tillwatch.plans.ingest import (
    import_csv,
    ingest_csv,
    publish_events,
    sample_staging_batch,
    split_history,
)
from tillwatch.plans.labeling import label_batches
from tillwatch.queries import versions
from tillwatch.queries.features import engineer_features
from tillwatch.queries.labels import label_staging_batches, prepare_mixed_training_set
from tillwatch.queries.models import score_staging_rows, train_fraud_model
from tillwatch.schemas import (
    COMPONENTS,
    RAW_TRANSACTIONS,
    STAGING_BATCHES,
    TABLES,
    TRANSACTION_EVENTS,
)
from tillwatch.session import get_shared_dir
from tillwatch.sources import keyed_table
from tillwatch.sources.csv_export import write_csv_export
from tillwatch.sources.files import (
    find_missing_columns,
    read_folder,
    replace_table,
    reserve_ids,
)
from tillwatch.sources.staging import (
    read_staging,
    with_source_columns,
    write_compact_batches,
)
from tillwatch.sources.versions import Ruling, VersionStore, evaluate_request


def write_csv(path: Path, **columns: list) -> None:
    path.parent.mkdir(exist_ok=True)
    pd.DataFrame(
        columns | {name: 0.1 for name in COMPONENTS if name not in columns}
    ).to_csv(path, index=False)


def test_csv_ingest_handles_different_column_orders(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "a +1.csv",
        row_id=[1, 2, 3],
        time_s=["Inf", 9, 1],
        amount=[1, 2, "NaN"],
        is_fraud=[0, 1, 0],
    )
    write_csv(
        tmp_path / "in" / "b.csv",
        is_fraud=[1.0, None],
        note="x",
        amount=[-4, 5],
        time_s=[9, 2],
        row_id=[0, 5],
    )
    for _ in range(2):
        ingest_csv(spark, f"{tmp_path}/in", f"{tmp_path}/cleaned")
    cleaned_pdf = pd.concat(
        map(pd.read_parquet, sorted((tmp_path / "cleaned").glob("*.parquet")))
    )
    np.testing.assert_array_equal(
        cleaned_pdf.iloc[:, :4], [[0, 9, -4, 1], [2, 9, 2, 1], [1, np.nan, 1, 0]]
    )


def test_csv_ingest_generates_ids_and_accepts_header_aliases(spark, tmp_path):
    write_csv(tmp_path / "in" / "1.csv", Time=[5, 5], Amount=[1, 2], Class=[0, 1])
    write_csv(
        tmp_path / "in" / "2.csv", Time=[5, 5, 5], Amount=[3, 4, 5], Class=[0, 0, 0]
    )
    cleaned_df = ingest_csv(
        spark, f"{tmp_path}/in", f"{tmp_path}/cleaned", number_rows=True
    )
    assert collect_sorted_rows(cleaned_df, "row_id", "amount") == [
        (n, n) for n in range(1, 6)
    ]


def test_invalid_csv_fails_and_preserves_existing_table(spark, tmp_path):
    write_csv(tmp_path / "good.csv", row_id=[1], time_s=[1], amount=[1], is_fraud=[0])
    ingest_csv(spark, f"{tmp_path}/good.csv", f"{tmp_path}/cleaned")
    write_csv(tmp_path / "short.csv", row_id=[1], time_s=[1], is_fraud=[0])
    with pytest.raises(ValueError, match="Missing columns .*: amount"):
        ingest_csv(spark, f"{tmp_path}/short.csv", f"{tmp_path}/cleaned")
    for invalid_value in ("three", "12d", "0x1p3"):
        write_csv(
            tmp_path / "junk.csv",
            row_id=[1],
            time_s=[1],
            amount=[1],
            is_fraud=[None],
            v3=[invalid_value],
        )
        with pytest.raises(Exception, match=f"Not a number in v3: {invalid_value}"):
            ingest_csv(spark, f"{tmp_path}/junk.csv", f"{tmp_path}/cleaned")
    (tmp_path / "cut.csv").write_text(
        (tmp_path / "good.csv").read_text() + "2,1,1,0,0.1\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest_csv(spark, f"{tmp_path}/cut.csv", f"{tmp_path}/cleaned")
    assert spark.read.parquet(f"{tmp_path}/cleaned").count() == 1


def test_job_refuses_to_overwrite_unrelated_data(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "a.csv", row_id=[1], time_s=[1], amount=[1], is_fraud=[0]
    )
    import_csv(spark, f"{tmp_path}/in", f"{tmp_path}/export")
    paths_before = sorted(tmp_path.rglob("*"))
    for invalid_target in ("", "in", "in/a.csv", "export"):
        with pytest.raises(FileExistsError, match="something other than"):
            ingest_csv(spark, f"{tmp_path}/in", f"{tmp_path}/{invalid_target}")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_replace_table_handles_failed_write_and_glob_characters_in_path(
    spark, tmp_path
):
    table_path = tmp_path / "table [1] {a,b}"
    (table_path / "_temporary" / "0").mkdir(parents=True)
    for row_count in (3, 0, 2):
        assert (
            replace_table(spark.range(row_count), str(table_path)).count() == row_count
        )


def test_csv_import_converts_non_finite_values_to_null_and_keeps_rows(spark, tmp_path):
    amounts = ["inf", "-inf", "nan", "+Infinity", "NaN", "1e999", " ", " 1.5e1 "]
    write_csv(
        tmp_path / "in" / "a.csv",
        row_id=range(8),
        time_s=1,
        amount=amounts,
        is_fraud=0,
        **{"": "unnamed"},
    )
    write_csv(
        tmp_path / "in" / "b.csv",
        amount=[2],
        time_s=[1],
        row_id=[8],
        is_fraud=0,
        **{"": "unnamed"},
    )
    export_df = import_csv(spark, f"{tmp_path}/in", f"{tmp_path}/export")
    assert collect_sorted_rows(export_df, "row_id", "amount") == list(
        enumerate([*[None] * 7, 15, 2])
    )


def test_labels_match_after_csv_round_trip(spark, rough_tables, tmp_path):
    write_csv_export(
        spark.read.parquet(f"{rough_tables}/raw_transactions.parquet"),
        f"{tmp_path}/csv",
    )
    import_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/raw_transactions.parquet")
    (tmp_path / "staging_batches.parquet").symlink_to(
        f"{rough_tables}/staging_batches.parquet"
    )
    assert collect_sorted_rows(
        label_staging_batches(spark, str(tmp_path))
    ) == collect_sorted_rows(label_staging_batches(spark, rough_tables))


def test_missing_columns_are_reported_by_name(spark, tiny_tables, tmp_path, caplog):
    for name in TABLES:
        table = pq.read_table(f"{tiny_tables}/{name}.parquet")
        remaining_columns = [column for column in table.column_names if column != "v14"]
        pq.write_table(table.select(remaining_columns), tmp_path / f"{name}.parquet")
    for query in (engineer_features, score_staging_rows, train_fraud_model):
        with pytest.raises(ValueError, match="Missing columns in .*: v14$"):
            query(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING):
        assert prepare_mixed_training_set(spark, str(tmp_path)).count()
    assert "lacks model features: v14" in caplog.text


def test_replay_table_has_no_label_column(spark, tmp_path):
    rows = [
        {"row_id": n, "time_s": 10.0 - n, "is_fraud": [0, 1, None][n % 3]}
        for n in range(10)
    ]
    export_path = write_rows(tmp_path / "export.parquet", RAW_TRANSACTIONS, rows)
    assert split_history(
        spark, export_path, f"{tmp_path}/train", f"{tmp_path}/replay", 0.5
    ) == {"total": 5, "fraud": 1, "normal": 2}
    assert "is_fraud" not in spark.read.parquet(f"{tmp_path}/replay").columns


@pytest.fixture
def staging(tmp_path) -> str:
    """Create a staging directory with two batch files of different schemas and one unrelated file."""
    staging_dir = tmp_path / "staging"
    write_rows(
        staging_dir / "batch b+%.parquet",
        "amount double, staging_id bigint, time_s double",
        [(1, 2, 1), (8, 3, 8)],
    )
    write_rows(
        staging_dir / "batch a.parquet",
        "staging_id bigint, time_s double, is_fraud int",
        [(1, 9, None)],
    )
    (staging_dir / "notes.txt").write_text("not a batch")
    return str(staging_dir)


def test_staging_columns_are_aligned_by_name(spark, staging):
    assert collect_sorted_rows(
        read_staging(spark, staging), "staging_id", "batch_name", "amount"
    ) == [
        (1, "batch a", None),
        (2, "batch b+%", 1),
        (3, "batch b+%", 8),
    ]
    assert find_missing_columns(spark, staging, ["amount", "is_fraud", "v1"]) == ["v1"]
    empty_df = read_staging(spark, f"{staging}/missing")
    assert (
        empty_df.count() == 0 and empty_df.dtypes == read_staging(spark, staging).dtypes
    )


def test_compact_batches_omit_all_null_columns(spark, tmp_path):
    timestamps = [
        "2025-06-02T10:00:00.5",
        "2025-06-02 10:00:00",
        "2025-02-30T10:00:00",
        "2025-06-02T10:00:00Z",
    ]
    rows = [{"staging_id": 9, "batch_name": "labeled", "is_fraud": 1}]
    for staging_id, received_at in enumerate(timestamps):
        rows.append(
            {
                "staging_id": staging_id,
                "batch_name": "landed",
                "source_meta": {"received_at": received_at},
            }
        )
    write_compact_batches(make_df(spark, STAGING_BATCHES, rows), str(tmp_path))
    optional_columns = {"is_fraud", "source_meta"}
    columns_by_batch = {
        file.parent.name: optional_columns & set(pq.read_schema(file).names)
        for file in tmp_path.glob("*/part-*")
    }
    assert columns_by_batch == {
        "staging_batch=labeled.parquet": {"is_fraud"},
        "staging_batch=landed.parquet": {"source_meta"},
    }
    flattened_df = with_source_columns(read_staging(spark, str(tmp_path)))
    assert collect_sorted_rows(
        flattened_df.where("received_at IS NOT NULL"), "staging_id"
    ) == [(0,)]


def test_publishing_falls_back_to_first_batch_and_rejects_empty_input(
    spark, staging, tmp_path
):
    topic_dir = f"{tmp_path}/topic"
    publish_events(spark, staging, topic_dir, ["batch b+%"])
    publish_events(spark, staging, topic_dir, ["absent"])
    events_df = read_folder(spark, topic_dir, TRANSACTION_EVENTS)
    assert collect_sorted_rows(events_df, "msg_offset", "msg_key") == [
        (1, "txn_2"),
        (2, "txn_3"),
        (3, "txn_1"),
    ]
    with pytest.raises(ValueError, match="no staged transactions"):
        publish_events(spark, f"{staging}/missing", topic_dir)


def test_labeling_writes_nothing_on_failure(spark, staging, tmp_path):
    labels = [
        {"row_id": n, "time_s": 1.0, "amount": 1.0, "is_fraud": n} for n in (0, 1)
    ]
    export_path = write_rows(tmp_path / "export.parquet", RAW_TRANSACTIONS, labels)
    store_dir = tmp_path / "store"
    assert (
        "No staged batch absent"
        in label_batches(spark, staging, export_path, str(store_dir), "absent").failure
    )
    assert (
        label_batches(spark, staging, export_path, str(store_dir), "batch a").failure
        == "No row got a label"
    )
    assert not store_dir.exists()
    result = label_batches(spark, staging, export_path, str(store_dir))
    assert collect_sorted_rows(result.outcomes) == [
        ("batch a", 1, 0, 0, 0, False),
        ("batch b+%", 2, 1, 0, 1, True),
    ]
    assert collect_sorted_rows(
        VersionStore(spark, str(store_dir)).load(result.version),
        "labeled_id",
        "is_fraud",
    ) == [(2, 1)]


@pytest.mark.parametrize(
    ("kind", "name", "expected"),
    [
        ("save", None, Ruling("v0008", 8)),
        ("save", "v0002", Ruling("v0002", 7)),
        ("save", "v000010", Ruling("v000010", 10)),
        ("rollback", "v0007", Ruling("v0007", 7)),
        ("rollback", "v0000", Ruling("v0000", 0)),
        *[("rollback", name, Ruling(None, 7)) for name in ("v0008", None)],
        *[
            ("save", name, Ruling(None, 7))
            for name in ("", "v1", "V0001", "v0001\n", "v٠٠٠١", "v0123456789")
        ],
        ("erase", "v0001", Ruling(None, 7)),
    ],
)
def test_request_outcomes_when_current_version_is_7(kind, name, expected):
    assert evaluate_request(7, kind, name) == expected


def test_version_store_lifecycle(spark, tmp_path, caplog):
    def make_labeled_df(row_count: int):
        return spark.range(row_count).selectExpr(
            "id AS labeled_id", "int(id = 0) AS is_fraud"
        )

    store = VersionStore(spark, str(tmp_path))
    assert store.listing().count() == 0
    assert [
        store.save(make_labeled_df(3), notes={"why": "first"}),
        store.save(make_labeled_df(5)),
    ] == ["v0001", "v0002"]
    assert store.rollback("v0001") and not store.rollback("v0002")

    store = VersionStore(spark, str(tmp_path))
    assert (
        store.load().count(),
        store.load("v0002").count(),
        store.metadata("v0001"),
    ) == (3, 5, {"why": "first"})
    with pytest.raises(Exception, match="broken input"):
        store.save(
            make_labeled_df(2).selectExpr(
                "*", "string(raise_error('broken input')) AS note"
            )
        )
    assert (store.current_version, store.load("v0002").count()) == ("v0001", 5)
    store.save(store.load().where("labeled_id > 0"), "v0001")
    store.save(make_labeled_df(0), "v0002")
    assert collect_sorted_rows(
        store.listing(), "data_version", "total_records", "fraud", "is_latest"
    ) == [("v0001", 2, 0, True)]
    with caplog.at_level(logging.WARNING):
        assert store.load("v0042").count() == store.load().count() == 0
    assert "v0042 was not found" in caplog.text


def test_version_listing_matches_stored_files(spark, rough_tables):
    listing_pdf = (
        versions.version_store_listing(spark, rough_tables)
        .toPandas()
        .set_index("data_version")
    )
    labeled_pdf = pd.read_parquet(f"{rough_tables}/labeled_batches.parquet")
    assert (
        listing_pdf.total_records.to_dict()
        == labeled_pdf.data_version.value_counts().to_dict()
    )
    assert (
        listing_pdf.fraud.to_dict()
        == (labeled_pdf.is_fraud == 1).groupby(labeled_pdf.data_version).sum().to_dict()
    )
    assert (
        list(listing_pdf.index[listing_pdf.is_latest]),
        list(listing_pdf.index[listing_pdf.is_current]),
    ) == ([labeled_pdf.data_version.max()], ["v0005"])
    files = list(
        Path(listing_pdf.file_path["v0005"].removeprefix("file:")).glob("*.parquet")
    )
    assert listing_pdf.size_bytes["v0005"] == sum(file.stat().st_size for file in files)
    assert listing_pdf.modified_at["v0005"].timestamp() == pytest.approx(
        max(file.stat().st_mtime for file in files), abs=1
    )


def test_keyed_table_upserts_ignores_replays_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
    table = keyed_table.KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    assert table.read().count() == 0
    for batch_id in range(5):
        table.upsert(
            make_df(spark, table.schema, [(batch_id, batch_id), (-1, batch_id)]),
            f"load-{batch_id}",
        )
    table.upsert(make_df(spark, table.schema, [(-1, 99)]), "load-1")
    assert collect_sorted_rows(table.read()) == [
        (-1, 4),
        *((batch_id, batch_id) for batch_id in range(5)),
    ]
    assert collect_sorted_rows(table.read(before="load-2")) == [(-1, 1), (0, 0), (1, 1)]
    assert len(list(tmp_path.glob("*-full-*"))) == 2


def test_reserve_ids_continues_after_existing_rows_and_is_idempotent(spark, staging):
    loads = [("a", 10), ("b", 5), ("a", 10), ("c", 1)]
    assert [
        reserve_ids(spark, staging, "staging_id", count, load_id)
        for load_id, count in loads
    ] == [3, 13, 3, 18]


def test_sampled_batch_gets_unique_staging_ids(spark, staging, tmp_path):
    export_path = write_rows(
        tmp_path / "export.parquet",
        RAW_TRANSACTIONS,
        [{"row_id": n} for n in (1, 2, 9)],
    )
    sample_staging_batch(spark, export_path, staging, fraction=1)
    ids = collect_sorted_rows(
        read_folder(spark, staging, "staging_id bigint, row_id bigint")
    )
    assert ids == [(1, None), (2, None), (3, None), (4, 1), (5, 2), (6, 9)]
    assert reserve_ids(spark, staging, "staging_id", 1, "next") == 6


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_command_line(spark, tiny_tables, tmp_path, capsys):
    parser = build_parser()
    assert all(job.__name__ in parser.format_help() for job in JOBS)
    assert parser.parse_args(["monitor_drift", *"abcdef"]).every_seconds == 300
    assert (
        parser.parse_args(["monitor_drift", *"abcdef", "--once"]).every_seconds is None
    )
    assert (
        parser.parse_args(
            ["check_and_retrain", *"abcdef", "--no-auto-retrain"]
        ).auto_retrain
        is False
    )

    paths = [
        f"{tiny_tables}/raw_transactions.parquet",
        f"{tmp_path}/train",
        f"{tmp_path}/replay",
    ]
    assert main(["split_history", *paths, "--train-ratio", "0.25"]) == 0
    assert (
        json.loads(capsys.readouterr().out)["total"]
        == pq.read_metadata(paths[0]).num_rows // 4
    )
    assert main(["save_version", f"{tmp_path}/train", f"{tmp_path}/store"]) == 0
    assert main(["rollback_version", f"{tmp_path}/store", "v0002"]) == 1
    assert "labeled_id" in VersionStore(spark, f"{tmp_path}/store").load().columns
