"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.operators.features import AmountStats
from tillwatch.operators.scoring import ModelBundle, TreeNode
from tillwatch.schemas import TABLES

STUMP_BUNDLE = ModelBundle(
    nodes=(
        TreeNode(0, 9, leaf=0.0),
        TreeNode(0, 0, "x", 1.0, 4, 9, 7),
        TreeNode(0, 4, leaf=-2.0),
        TreeNode(0, 7, leaf=3.0),
    ),
    threshold=0.5,
    features=("x",),
    reference_stats=AmountStats(1.0, 2.0, 3.0),
    metrics={"AUPRC": 0.7, "F1": 0.6},
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the standard tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(statement))


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and tuple or dict rows. Dict rows may omit columns."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and tuple or dict rows."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_rows(path: Path, schema: str, rows: Iterable[dict | tuple]) -> str:
    """Write tuple or dict rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight on a fixed base date."""
    return datetime(2025, 6, 2) + timedelta(seconds=seconds)


def make_payload(**overrides: object) -> str:
    """Build a synthetic JSON payload from valid default fields, with ``overrides`` applied."""
    return json.dumps(
        {f"V{i}": i / 10 for i in range(1, 29)}
        | {"Amount": 5.0, "Time": 7.0}
        | overrides
    )


def message(
    offset: int, value: str | None, partition: int = 0, seconds: float = 0
) -> tuple:
    """Build a row for the message table."""
    return offset, partition, "payments", at(seconds), f"txn_{offset}", value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def compute_ks_distance(sample: Sequence[float], population: Sequence[float]) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum absolute difference between the two empirical CDFs."""
    sample, population = np.sort(sample), np.sort(population)
    points = np.concatenate([sample, population])
    cdfs = [
        np.searchsorted(values, points, side="right") / len(values)
        for values in (sample, population)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())


def is_within_rank_error(
    estimate: float, values: Sequence[float], quantile: float, error: float
) -> bool:
    """Return whether ``estimate`` is within the given relative rank error of the exact quantile."""
    sorted_values, n = np.sort(values), len(values)
    low, high = (
        min(max(rank, 1), n)
        for rank in (
            math.floor((quantile - error) * n),
            math.ceil((quantile + error) * n) + 1,
        )
    )
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def compute_pr_curve(
    scores: Sequence[float], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the thresholds in descending order, with the precision and recall at each."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    thresholds = np.unique(scores)[::-1]
    predicted_positives = np.array(
        [(scores >= threshold).sum() for threshold in thresholds]
    )
    true_positives = np.array(
        [labels[scores >= threshold].sum() for threshold in thresholds]
    )
    return (
        thresholds,
        true_positives / predicted_positives,
        true_positives / max(labels.sum(), 1),
    )


def compute_average_precision(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the sum of the precision at each threshold, weighted by the increase in recall."""
    _, precision, recall = compute_pr_curve(scores, labels)
    return float((precision * np.diff(recall, prepend=0)).sum())


def compute_f1(predictions: Sequence[bool], labels: Sequence[int]) -> float:
    """Return the F1 score of binary predictions."""
    predictions = np.asarray(predictions, dtype=bool)
    labels = np.asarray(labels) == 1
    return 2 * (predictions & labels).sum() / max(predictions.sum() + labels.sum(), 1)


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so that rounding errors do not determine row order."""
    non_float_key = [
        (value is None, "" if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return [non_float_key, [value for value in row if isinstance(value, float)]]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
