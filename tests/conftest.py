"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tillwatch.operators import ordering
from tillwatch.schemas import TABLES
from tillwatch.session import get_session

# Names that are hard to round-trip through a file path.
EDGE_CASE_NAMES = ["a b+c", "50%/x=y", "Ünï*[1]", "_hidden", " V0001", "", "0007"]
NON_NULL_COLUMNS = {
    ("live_predictions", "amount"),
    ("live_predictions", "fraud_probability"),
    ("model_bundles", "threshold"),
    ("run_artifacts", "threshold"),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def fine_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the minimum slice size so that even small test tables exercise slice boundaries."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 256)


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a deliberately corrupted copy of the small tables, with shuffled rows and edge-case floats and names."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(f"{small_tables}/{name}.parquet")
        table = table.take(rng.permutation(len(table)))
        for index, field in enumerate(table.schema):
            if (
                pa.types.is_float64(field.type)
                and (name, field.name) not in NON_NULL_COLUMNS
            ):
                edge_cases = pa.array([None, np.nan, np.inf, -np.inf, -0.0, 0.0]).take(
                    rng.integers(6, size=len(table))
                )
                table = table.set_column(
                    index,
                    field,
                    pc.if_else(rng.random(len(table)) < 0.01, edge_cases, table[index]),
                )
            if (name, field.name) in {
                ("staging_batches", "batch_name"),
                ("labeled_batches", "data_version"),
            }:
                edge_cases = pa.array(EDGE_CASE_NAMES, field.type).take(
                    rng.integers(len(EDGE_CASE_NAMES), size=len(table))
                )
                table = table.set_column(
                    index,
                    field,
                    pc.if_else(rng.random(len(table)) < 0.05, edge_cases, table[index]),
                )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_tables(tiny_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty copy of every table except ``model_bundles``, which keeps its rows."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(f"{tiny_tables}/{name}.parquet")
        pq.write_table(
            table if name == "model_bundles" else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
