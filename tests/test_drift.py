"""Tests for drift metrics against manually verified values and brute-force baselines."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    at,
    compute_ks_distance,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tillwatch.operators import cells, ks
from tillwatch.operators.drift import compare_datasets, prepare_drift_dataset
from tillwatch.operators.psi import psi_by_column, psi_by_group
from tillwatch.plans.drift import drift_gauge_table, export_gauges, report_drift
from tillwatch.queries import drift, drift_sql
from tillwatch.schemas import INPUT_COLUMNS, KEY_COLUMNS
from tillwatch.sources.models import ModelNotFoundError


def column(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


def brute_force_psi(reference: np.ndarray, current: np.ndarray) -> float:
    lo = min(reference.min(), current.min())
    hi = max(reference.max(), current.max())
    bins = [
        np.minimum(np.floor((values - lo) / (hi - lo) * 10), 9).astype(int)
        for values in (reference, current)
    ]
    reference_dist, current_dist = (
        (np.bincount(bin_ids, minlength=10) + 1) / (len(bin_ids) + 10)
        for bin_ids in bins
    )
    return float(
        ((current_dist - reference_dist) * np.log(current_dist / reference_dist)).sum()
    )


@pytest.mark.parametrize(
    ("reference", "current", "psi", "status"),
    [
        (range(11), [8, 9, 9, 10, 10, None, float("nan")], 0.255734, "high_drift"),
        (range(11), range(11), 0, "stable"),
        ([7, 7], [7], 0, "no_variation"),
        ([1, 2], [None], 0, "error"),
        ([], [], 0, "error"),
    ],
)
def test_psi_matches_known_values(spark, reference, current, psi, status):
    result = psi_by_column(
        column(spark, reference), column(spark, current), ["x"]
    ).first()
    assert (result.psi, result.status) == (pytest.approx(psi, abs=1e-6), status)


@pytest.mark.parametrize("edges_that_are_few", [cells.MAX_BORDERS, 0])
def test_grouped_psi_matches_brute_force_at_bin_edges(
    spark, monkeypatch, edges_that_are_few
):
    monkeypatch.setattr("tillwatch.operators.psi.MAX_BORDERS", edges_that_are_few)
    tenths = np.arange(-30, 31) / 10
    reference = np.concatenate(
        [tenths, np.nextafter(tenths, -9), np.nextafter(tenths, 9), [-1e-17, 1e-17]]
    )
    groups = {n: np.array([-3 - n / 10, 0.3, 3 + (n % 4) * n / 10]) for n in range(40)}
    current_df = make_df(
        spark,
        "grp int, x double",
        [(n, x) for n, values in groups.items() for x in values],
    )
    result_df = psi_by_group(
        column(spark, reference), current_df, ["x"], ["grp"], ["x"]
    )
    expected = {n: brute_force_psi(reference, values) for n, values in groups.items()}
    assert dict(collect_sorted_rows(result_df, "grp", "psi")) == pytest.approx(
        expected, rel=1e-12
    )


def test_ks_matches_known_values(spark):
    result = ks.ks_by_column(
        column(spark, range(10)), column(spark, range(3, 13)), ["x"]
    ).first()
    assert (result.ks_statistic, result.p_value) == pytest.approx(
        (0.3, 0.759098), abs=1e-6
    )


@pytest.mark.parametrize("cumulative", [False, True])
def test_ks_matches_brute_force_when_columns_are_partitioned(
    spark, monkeypatch, cumulative
):
    monkeypatch.setattr(cells, "PART_VALUES", 300)
    rng = np.random.default_rng(5)

    def generate_sample(size: int, shift: float) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "grp": rng.integers(1, 4, size),
                "same": rng.normal(size=size),
                "moved": rng.normal(shift, size=size),
                "tied": rng.integers(0, 400, size) * 1.0,
                "hot": np.where(
                    rng.random(size) < 0.3 + shift / 9, 0.5, rng.random(size)
                ),
                "zeros": rng.choice([0.0, -0.0, np.nan, np.inf], size),
            }
        )

    reference_pdf = generate_sample(5000, 0)
    current_pdf = generate_sample(3000, 0.3)
    columns = list(reference_pdf.columns[1:])
    input_dfs = [spark.createDataFrame(pdf) for pdf in (reference_pdf, current_pdf)]
    results = ks.ks_by_group(*input_dfs, columns, "grp", 3, cumulative).collect()
    assert len(results) == 3 * len(columns)
    for row in results:
        group_pdf = current_pdf[
            (
                current_pdf.grp <= row.group_no
                if cumulative
                else current_pdf.grp == row.group_no
            )
        ]
        reference, current = (
            pdf[row.column_name][np.isfinite(pdf[row.column_name])]
            for pdf in (reference_pdf, group_pdf)
        )
        assert (row.reference_n, row.current_n) == (len(reference), len(current))
        assert row.ks_statistic == compute_ks_distance(reference, current)


def test_approximate_ks_is_within_tolerance(spark, medium_tables):
    raw_pdf, staged_pdf = (
        pd.read_parquet(f"{medium_tables}/{name}.parquet")
        for name in ("raw_transactions", "staging_batches")
    )
    reference_pdf = raw_pdf[np.isfinite(raw_pdf.amount) & raw_pdf.is_fraud.notna()]
    results = drift.ks_columns_approx(spark, medium_tables).collect()
    assert sorted(row.column_name for row in results) == sorted(INPUT_COLUMNS)
    for row in results:
        reference, current = (
            pdf[row.column_name][np.isfinite(pdf[row.column_name])]
            for pdf in (reference_pdf, staged_pdf)
        )
        assert (row.reference_n, row.current_n) == (len(reference), len(current))
        assert abs(row.ks_estimate - compute_ks_distance(reference, current)) <= 0.005


def test_only_shared_columns_are_compared(spark):
    reference_df = spark.range(50).selectExpr(
        "id", "double(id) AS v1", "double(id) AS v4", "double(id) AS time_s"
    )
    current_df = spark.range(50).selectExpr(
        "id", "double(id) AS v1", "double(id) AS v2"
    )
    result = compare_datasets(
        prepare_drift_dataset(reference_df, ["id"]),
        prepare_drift_dataset(current_df, ["id"]),
    ).first()
    assert (
        result.features_compared,
        result.drift_score,
        result.max_psi_column,
        result.data_drift,
    ) == (1, 1, None, False)


def test_multi_pass_drift_history_matches_reference_sql(
    spark, tiny_tables, monkeypatch
):
    monkeypatch.setattr("tillwatch.operators.drift_history.MAX_GROUPS", 3)
    expected = run_sql(drift_sql.DRIFT_HISTORY_BY_DAY, tiny_tables)
    assert expected.num_rows > 3
    assert_same_rows(drift.drift_history_by_day(spark, tiny_tables).toArrow(), expected)


def test_report_is_nested_json_and_supports_labels(spark, tiny_tables, tmp_path):
    report = report_drift(
        spark, *drift.drift_input_paths(tiny_tables), str(tmp_path), use_labels=True
    )
    (report_path,) = tmp_path.glob("*.json")
    assert json.loads(report_path.read_text()) == report
    assert report["timestamp"] > at(0).isoformat()
    assert {
        name: set(entry) for name, entry in report["data_drift"]["psi"].items()
    } == dict.fromkeys(KEY_COLUMNS, {"psi", "status"})
    assert report["concept_drift"]["concept_drift_detected"] == (
        report["concept_drift"]["f1"] < 0.5
    )


def test_export_overwrites_gauges_and_writes_reports_only_on_alert(
    spark, tiny_tables, tmp_path
):
    reference_path, bundles_path, staging_path = drift.drift_input_paths(tiny_tables)
    output_paths = str(tmp_path / "gauges"), str(tmp_path / "reports")
    assert export_gauges(
        spark, reference_path, bundles_path, staging_path, *output_paths
    )["alert_triggered"]
    assert (
        export_gauges(
            spark,
            reference_path,
            bundles_path,
            str(tmp_path / "nothing"),
            *output_paths,
        )["status"]
        == "no_data"
    )
    gauges = collect_sorted_rows(drift_gauge_table(spark, output_paths[0]).read())
    assert gauges[:3] == [
        ("concept_drift_score", None),
        ("data_drift_score", None),
        ("drift_alert_triggered", 0),
    ]
    assert len(gauges) == 4
    assert len(list(Path(output_paths[1]).glob("*.json"))) == 1

    with pytest.raises(ModelNotFoundError):
        export_gauges(
            spark,
            reference_path,
            str(tmp_path / "nothing"),
            staging_path,
            *output_paths,
        )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        export_gauges(
            spark, str(tmp_path / "nothing"), bundles_path, staging_path, *output_paths
        )
