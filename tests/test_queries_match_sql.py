"""Test that each query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import importlib
import inspect
import pkgutil
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql
from tillwatch import queries


def _collect_query_sql_pairs() -> dict:
    pairs = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            sql_module = importlib.import_module(f"{module.name}_sql")
            for name, query in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    query.__module__ == module.name
                    and not name.startswith("_")
                    and hasattr(sql_module, name.upper())
                ):
                    pairs[name] = (query, getattr(sql_module, name.upper()))
    return pairs


QUERY_SQL_PAIRS = _collect_query_sql_pairs()


def _assert_query_matches_sql(spark, name: str, tables_dir: str) -> None:
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, tables_dir).toArrow(), run_sql(sql, tables_dir))


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_dirty_data(spark, rough_tables, name):
    _assert_query_matches_sql(spark, name, rough_tables)


@pytest.mark.parametrize(
    "name",
    ["label_staging_batches", "label_coverage_by_batch", "label_live_predictions"],
)
def test_matches_sql_when_keys_exceed_broadcast_limit(
    spark, rough_tables, monkeypatch, name
):
    monkeypatch.setattr("tillwatch.operators.labels.MAX_BROADCAST_KEYS", 0)
    _assert_query_matches_sql(spark, name, rough_tables)


@pytest.mark.parametrize(
    "name",
    [
        "rolling_amount_stats",
        "ks_per_feature",
        "minority_neighbors",
        "retrain_decisions",
    ],
)
def test_matches_sql_across_multiple_windows_and_cells(spark, medium_tables, name):
    _assert_query_matches_sql(spark, name, medium_tables)


def test_latency_exactly_at_threshold_does_not_alert(spark, medium_tables):
    _assert_query_matches_sql(spark, "alerts_from_prediction_log", medium_tables)


def test_daily_drift_history_matches_sql_with_out_of_order_timestamps(
    spark, tiny_tables, tmp_path
):
    shutil.copytree(
        tiny_tables, tmp_path, dirs_exist_ok=True, copy_function=shutil.copyfile
    )
    staging_table = pq.read_table(tmp_path / "staging_batches.parquet")
    shuffled_timestamps = staging_table["staged_at"].take(
        np.random.default_rng(1).permutation(len(staging_table))
    )
    out_of_order_table = staging_table.set_column(
        staging_table.column_names.index("staged_at"), "staged_at", shuffled_timestamps
    )
    pq.write_table(out_of_order_table, tmp_path / "staging_batches.parquet")
    _assert_query_matches_sql(spark, "drift_history_by_day", str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "alerts_from_prediction_log",
        "amount_reference_stats",
        "backtest_from_csv_export",
        "classification_report",
        "compare_candidate_to_deployed",
        "data_drift_verdict",
        "drift_history_by_day",
        "drift_monitor_stream",
        "export_drift_gauges",
        "load_pinned_versions",
        "minority_neighbors",
        "recent_prediction_metrics",
        "route_alert_notifications",
        "scan_staging_folder",
        "score_with_serving_models",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    _assert_query_matches_sql(spark, name, empty_tables)
