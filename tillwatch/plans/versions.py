"""Version store operations: save, load, roll back, list and describe dataset versions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tillwatch.schemas import require_columns
from tillwatch.sources.versions import VersionStore


def save_version(
    spark: SparkSession, rows_path: str, store_dir: str, version: str | None = None
) -> bool:
    """Save a Parquet table as a version (default: next). Return False if the version name is invalid.

    Training requires a unique labeled_id. Export rows lack this column, so their row_id is used instead.
    """
    df = spark.read.parquet(rows_path)
    if "labeled_id" not in df.columns:
        df = df.withColumnRenamed("row_id", "labeled_id")
    require_columns(df, ["labeled_id", "is_fraud"])
    return (
        VersionStore(spark, store_dir).save(df, version, {"origin": rows_path})
        is not None
    )


def load_version(
    spark: SparkSession, store_dir: str, version: str | None = None
) -> DataFrame:
    """Load the rows of a version (default: current)."""
    return VersionStore(spark, store_dir).load(version)


def rollback_version(spark: SparkSession, store_dir: str, version: str) -> bool:
    """Roll back to an earlier version. Return False if the request is rejected."""
    return VersionStore(spark, store_dir).rollback(version)


def list_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the stored versions, sorted by name, with their class balance and files."""
    return VersionStore(spark, store_dir).listing().orderBy("data_version")


def describe_version(
    spark: SparkSession, store_dir: str, version: str | None = None
) -> DataFrame:
    """Return summary statistics for each numeric column of a version (default: current)."""
    return VersionStore(spark, store_dir).statistics(version)


def apply_requests(
    store: VersionStore, requests: Iterable[Row], labeled: DataFrame
) -> None:
    """Apply requests in order. A save writes the rows of ``labeled`` whose data_version matches the target version."""
    for request in requests:
        kind = request.request_kind
        version = request.data_version
        if kind == "save":
            rows = labeled.filter(
                col("data_version")
                == (store.next_version if version is None else version)
            )
            store.save(rows, version, request.notes, request.request_id)
        elif kind == "rollback":
            store.rollback(version, request.request_id)
        else:
            store.refuse(kind, version, request.request_id)
