"""Tests for streaming jobs under redelivery, late data, corrupt files, crashes and restarts."""

import json
from dataclasses import replace
from functools import partial
from io import BytesIO
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    message,
    make_payload,
    collect_sorted_rows,
    run_sql,
    write_rows,
)
from tillwatch.operators.boosting import BoostingParams
from tillwatch.operators.scoring import TreeNode
from tillwatch.queries import streams
from tillwatch.queries.common_sql import MESSAGES, PAYLOAD_LIST
from tillwatch.queries.streams_sql import build_deployment_report_sql
from tillwatch.schemas import (
    METRIC_SAMPLES,
    PREDICTION_LOG,
    RAW_TRANSACTIONS,
    STAGING_BATCHES,
    TRANSACTION_EVENTS,
)
from tillwatch.sources.models import ModelNotFoundError, load_bundle, save_bundle
from tillwatch.sources.staging import read_staging
from tillwatch.sources.versions import VersionStore
from tillwatch.streaming import decisions, drift, learning, metrics, scoring, staging


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new Parquet file in the inbox."""
    file_ids = count()
    return lambda schema, rows: write_rows(
        tmp_path / "inbox" / f"{next(file_ids)}.parquet", schema, rows
    )


def folders(tmp_path, *names: str) -> list[str]:
    return [str(tmp_path / name) for name in names]


def run_with_crash_before_commit(monkeypatch, module, start_query) -> None:
    """Run a job that crashes after writing a micro-batch's outputs but before committing its checkpoint."""
    original_start_stream = module.start_stream

    def start_failing_stream(source, handler, *args):
        def process_batch_then_fail(batch_df, load_id):
            handler(batch_df, load_id)
            raise RuntimeError("simulated crash")

        return original_start_stream(source, process_batch_then_fail, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(module, "start_stream", start_failing_stream)
        start_query().awaitTermination()


def test_all_well_formed_messages_are_staged(spark, rough_tables):
    staged = streams.stage_events_stream(spark, rough_tables).toArrow()
    columns = f"msg_partition, msg_offset, topic, epoch_us(sent_at) // 1000 AS sent_ms, {PAYLOAD_LIST}"
    expected = run_sql(
        f"SELECT {columns} FROM {MESSAGES} WHERE status != 'malformed'", rough_tables
    )
    assert_same_rows(staged.drop_columns("received_at"), expected)
    assert staged["received_at"].null_count == 0


def test_staging_is_exactly_once_and_limits_rows_per_file(
    spark, tmp_path, deliver, monkeypatch
):
    inbox, output, malformed, checkpoint = folders(
        tmp_path, "inbox", "staging", "malformed", "progress"
    )
    start_query = partial(
        staging.stage_messages, spark, inbox, output, malformed, checkpoint, file_rows=4
    )
    deliver(
        TRANSACTION_EVENTS,
        [*(message(n, make_payload(), seconds=n) for n in range(21)), message(50, "{")],
    )
    start_query().awaitTermination()
    deliver(
        TRANSACTION_EVENTS,
        [
            message(3, make_payload(), seconds=3),
            message(50, "{"),
            message(21, "{}", seconds=-9e6),
        ],
    )
    run_with_crash_before_commit(monkeypatch, staging, start_query)
    start_query().awaitTermination()

    assert collect_sorted_rows(
        read_staging(spark, output), "staging_id", "source_meta.msg_offset"
    ) == [(n + 1, n) for n in range(22)]
    assert collect_sorted_rows(
        spark.read.parquet(malformed), "msg_offset", "msg_value"
    ) == [(50, "{")]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("staging/*/part-*")
        )
        == 4
    )


def test_scoring_requires_model_and_preserves_existing_live_rows(
    spark, tiny_tables, tmp_path, deliver
):
    inbox, live, errors = folders(tmp_path, "inbox", "live", "errors")
    with pytest.raises(ModelNotFoundError):
        scoring.score_message_stream(
            spark, inbox, f"{tmp_path}/none", live, errors, f"{tmp_path}/progress"
        )
    deliver(
        TRANSACTION_EVENTS,
        [message(1, make_payload()), message(2, make_payload(Amount=-1))],
    )
    for new_checkpoint in folders(tmp_path, "first", "second"):
        bundles = f"{tiny_tables}/model_bundles.parquet"
        scoring.score_message_stream(
            spark, inbox, bundles, live, errors, new_checkpoint
        ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(live), "live_id", "msg_offset", "v28"
    ) == [(1, 1, 2.8), (2, 1, 2.8)]
    assert (
        collect_sorted_rows(spark.read.parquet(errors), "status")
        == [("negative_amount",)] * 2
    )


def test_rolling_window_state_persists_across_restarts(
    spark, tmp_path, deliver, monkeypatch
):
    inbox, output, checkpoint = folders(tmp_path, "inbox", "stats", "progress")
    start_query = partial(
        scoring.track_running_stats, spark, inbox, output, checkpoint, window=120
    )
    amounts = np.random.default_rng(1).exponential(30, 400).round(2)
    messages = [
        message(2 * n, make_payload(Amount=amount)) for n, amount in enumerate(amounts)
    ]
    deliver(
        TRANSACTION_EVENTS,
        [*messages[:150], message(299, "{"), message(0, make_payload(), partition=1)],
    )
    start_query().awaitTermination()
    deliver(
        TRANSACTION_EVENTS,
        [*messages[150:], messages[0], messages[149], messages[200], message(299, "{")],
    )
    run_with_crash_before_commit(monkeypatch, scoring, start_query)
    start_query().awaitTermination()

    actual = collect_sorted_rows(
        spark.read.parquet(output).filter("msg_partition = 0"),
        "msg_offset",
        "median_amt",
    )
    expected = [
        np.median(amounts[max(0, n - 119) : n + 1]) if n >= 99 else 1
        for n in range(400)
    ]
    assert [median for _, median in actual] == pytest.approx(expected)
    assert (
        scoring.RollingAmountState(spark, f"{checkpoint}/windows", 120)
        .table.read()
        .count()
        == 121
    )


def test_labeling_records_failed_batches_and_continues(spark, tmp_path):
    inbox, labeled, outcomes, checkpoint = folders(
        tmp_path, "inbox", "labeled", "outcomes", "progress"
    )
    join_key = {"time_s": 1.0, "amount": 2.0}
    export = write_rows(
        tmp_path / "export.parquet",
        RAW_TRANSACTIONS,
        [{"row_id": 1, "is_fraud": 1, **join_key}],
    )
    batches = {
        "staging_batch_a": [join_key],
        "staging_batch_empty": [],
        "staging_batch_unknown": [{}],
        "other": [join_key],
    }
    for name, rows in batches.items():
        write_rows(
            tmp_path / "inbox" / f"{name}.parquet",
            STAGING_BATCHES,
            [{"staging_id": 1, **row} for row in rows],
        )
    # Deliberately corrupted for the test.
    (tmp_path / "inbox" / "staging_batch_broken.parquet").write_bytes(
        b"this is not a Parquet file"
    )

    query = staging.label_arriving_batches(
        spark, inbox, export, labeled, outcomes, checkpoint, every_seconds=0.2
    )
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path / "arriving",
            STAGING_BATCHES,
            [{"staging_id": 2, "is_fraud": 0, **join_key}],
        )
        (tmp_path / "arriving").rename(
            tmp_path / "inbox" / "staging_batch_z [1]%.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        spark.read.parquet(outcomes), "batch_name", "staged_rows", "success"
    ) == [
        ("staging_batch_a", 1, True),
        ("staging_batch_broken", 0, False),
        ("staging_batch_empty", 0, False),
        ("staging_batch_unknown", 1, False),
        ("staging_batch_z [1]%", 1, True),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(labeled), "staging_id", "is_fraud", "label_source"
    ) == [(1, 1, "lookup"), (2, 0, "own")]


def test_drift_monitor_recovers_from_corrupt_files_and_reloads_model(
    spark, tiny_tables, tmp_path
):
    inbox, bundles, *outputs = folders(
        tmp_path, "inbox", "bundles", "reports", "alerts", "progress"
    )
    deployed = load_bundle(spark, f"{tiny_tables}/model_bundles.parquet")
    save_bundle(spark, deployed, bundles)
    history = f"{tiny_tables}/raw_transactions.parquet"
    query = drift.monitor_drift(
        spark, inbox, history, bundles, *outputs, every_seconds=0.2
    )
    file_ids = count(1)

    def deliver_and_process(content: bytes) -> None:
        (tmp_path / "arriving").write_bytes(content)
        (tmp_path / "arriving").rename(
            tmp_path / "inbox" / f"staging_batch_{next(file_ids)} %.parquet"
        )
        query.processAllAvailable()

    # The second batch and the stored model are deliberately corrupted for the test.
    try:
        deliver_and_process(
            valid_batch := Path(tiny_tables, "staging_batches.parquet").read_bytes()
        )
        deliver_and_process(b"this is not a Parquet file")
        next(Path(bundles).rglob("*.parquet")).write_bytes(b"nor is this")
        deliver_and_process(
            empty_batch := Path(
                write_rows(tmp_path / "empty.parquet", STAGING_BATCHES, [])
            ).read_bytes()
        )
        save_bundle(
            spark, replace(deployed, nodes=(TreeNode(0, 0, leaf=0.0),)), bundles
        )
        deliver_and_process(empty_batch)
        assert query.isActive
    finally:
        query.stop()
    reports = [
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("reports/*.json"))
    ]
    assert [report["status"] for report in reports] == [
        "no_data",
        "ok",
        "ok",
        "error",
        "ok",
    ]
    assert [Path(name).name for name in reports[2]["damaged_files"]] == [
        "staging_batch_2 %.parquet"
    ]
    assert (
        reports[2]["current_rows"]
        == reports[4]["current_rows"]
        == pq.read_metadata(BytesIO(valid_batch)).num_rows
    )
    assert (
        reports[2]["prediction_distribution"]["mean_p"]
        != reports[4]["prediction_distribution"]["mean_p"]
        == 0.5
    )
    assert (
        len(list(tmp_path.glob("alerts/*.json")))
        == sum(report["alert_triggered"] for report in reports)
        == 3
    )


def test_monitor_across_deployments_matches_daily_sql(spark, tiny_tables):
    days = run_sql(
        "SELECT DISTINCT staged_at::date AS day FROM staging_batches", tiny_tables
    )["day"].to_pylist()
    expected = [
        run_sql(build_deployment_report_sql(str(day)), tiny_tables) for day in days
    ]
    assert_same_rows(
        streams.monitor_across_deployments(spark, tiny_tables).toArrow(),
        pa.concat_tables(expected),
    )


def test_alert_state_persists_across_restarts(spark, tmp_path, deliver, monkeypatch):
    inbox, alert_log, checkpoint = folders(tmp_path, "inbox", "log", "progress")
    start_query = partial(
        decisions.watch_gauge_alerts, spark, inbox, alert_log, checkpoint
    )
    for samples in (
        [(0, 0.01), (200, 0.01)],
        [(300, 0.02)],
        [(400, 0.01), (500, 0.9), (600, 0.01)],
    ):
        deliver(
            METRIC_SAMPLES,
            [
                (at(t), "s", "one", "data_drift_score", {}, value)
                for t, value in samples
            ],
        )
        if len(samples) == 1:
            run_with_crash_before_commit(monkeypatch, decisions, start_query)
        start_query().awaitTermination()
    transitions = collect_sorted_rows(
        spark.read.parquet(alert_log), "changed_at", "change_kind", "active_since"
    )
    assert transitions == [(at(300), "firing", at(0)), (at(500), "resolved", at(0))]


def test_replayed_micro_batch_is_not_double_counted(
    spark, tiny_tables, tmp_path, deliver, monkeypatch
):
    inbox, output, checkpoint = folders(tmp_path, "inbox", "quality", "progress")
    inputs = (
        f"{tiny_tables}/{name}.parquet"
        for name in ("model_bundles", "raw_transactions")
    )
    start_query = partial(
        metrics.track_live_quality, spark, inbox, *inputs, output, checkpoint
    )
    deliver(
        TRANSACTION_EVENTS,
        [message(1, make_payload()), message(2, make_payload(), seconds=90_000)],
    )
    start_query().awaitTermination()
    deliver(
        TRANSACTION_EVENTS,
        [message(1, make_payload()), message(3, make_payload(), seconds=3599)],
    )
    run_with_crash_before_commit(monkeypatch, metrics, start_query)
    start_query().awaitTermination()
    assert collect_sorted_rows(
        metrics.quality_table(spark, output).read(), "hour_start", "scored"
    ) == [(at(0), 2), (at(90_000), 1)]


def test_recent_predictions_ignore_late_rows_outside_window(spark, tmp_path, deliver):
    inbox, output, checkpoint = folders(tmp_path, "inbox", "recent", "progress")
    for log_ids in ([5, 7, 9, 3], [1, 8]):
        deliver(
            PREDICTION_LOG,
            [(n, "s", "t", n / 10, 0, None, None, at(0)) for n in log_ids],
        )
        metrics.track_recent_predictions(
            spark, inbox, output, checkpoint, size=3
        ).awaitTermination()
    summary = metrics.recent_table(spark, output).read().first()
    assert (summary.last_log_id, summary.mean_probability, summary.tp) == (
        9,
        pytest.approx(0.8),
        None,
    )


def test_learning_loop_promotes_better_model(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "work_folder", lambda *_: str(tmp_path))
    fast_loop = partial(
        learning.run_learning_loop,
        params=BoostingParams(trees=12, depth=4, learning_rate=0.3),
    )
    monkeypatch.setattr(learning, "run_learning_loop", fast_loop)
    monkeypatch.setattr(
        streams,
        "load_bundle",
        lambda *args: replace(load_bundle(*args), metrics={"F1": -1.0}),
    )
    first, second, third = (
        streams.continuous_learning_loop(spark, small_tables)
        .orderBy("check_no")
        .collect()
    )
    assert (first.served_by, first.decision, first.should_deploy) == (
        "initial",
        "retrained",
        True,
    )
    assert second.served_by != "initial" and second.old_f1 == first.new_f1
    assert second.decision in ("cooldown", "no_alert")
    expected = run_sql(f"SELECT count(*) AS n FROM {MESSAGES}", small_tables)["n"][
        0
    ].as_py()
    assert (
        sum(cycle.scored_rows + cycle.rejected_rows for cycle in (first, second, third))
        == expected
    )

    store = VersionStore(spark, f"{tmp_path}/workspace/store")
    extended_count = store.load().select("labeled_id").distinct().count()
    assert (
        first.labeled_rows
        and extended_count == store.load("v0005").count() + first.labeled_rows
    )
    reference_df = spark.read.parquet(f"{tmp_path}/workspace/mixed/*.parquet").filter(
        "origin = 'reference'"
    )
    assert collect_sorted_rows(reference_df, "source_id") == collect_sorted_rows(
        store.load().filter("is_fraud IN (0, 1)"), "labeled_id"
    )
    assert (
        third.total_records - second.total_records
        == third.staged_rows + third.labeled_rows
    )
