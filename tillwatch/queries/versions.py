"""Version store queries over the labeled batches and users' save and rollback requests."""

from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.labels import to_version_rows
from tillwatch.operators.profiles import profile_columns
from tillwatch.operators.retraining import check_data_sufficiency
from tillwatch.plans.labeling import resolve_labels
from tillwatch.plans.versions import apply_requests
from tillwatch.schemas import PAYLOAD_COLUMNS
from tillwatch.session import work_folder
from tillwatch.sources.files import find_missing_columns
from tillwatch.sources.tables import read_table, table_path
from tillwatch.sources.versions import VersionStore, compute_pointer, version_name


def iter_version_requests(spark: SparkSession, data_dir: str) -> Iterator[Row]:
    """Iterate over the version requests in ``request_id`` order, since each depends on the previous state."""
    return (
        read_table(spark, data_dir, "version_requests")
        .orderBy("request_id")
        .toLocalIterator()
    )


def resolve_version_pointer(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime.max
) -> int:
    """Return the version pointer after the requests made at or before ``as_of`` (all requests by default)."""
    requests = (
        request
        for request in iter_version_requests(spark, data_dir)
        if request.requested_at <= as_of
    )
    return compute_pointer(
        (request.request_kind, request.data_version) for request in requests
    )


def read_version_rows(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """Read one version's rows directly from the ``labeled_batches`` table."""
    return read_table(spark, data_dir, "labeled_batches").filter(
        col("data_version") == version
    )


def build_full_store(
    spark: SparkSession, data_dir: str, follow_requests: bool = True
) -> VersionStore:
    """Create a store with all labeled batches. If ``follow_requests``, set its pointer from the request history."""
    store = VersionStore(spark, work_folder(spark, "store"))
    store.adopt(
        _read_labeled_batches(spark, data_dir),
        resolve_version_pointer(spark, data_dir) if follow_requests else None,
    )
    return store


def build_store_with_versions(
    spark: SparkSession,
    data_dir: str,
    versions: Iterable[str],
    pointer: int | None = None,
) -> VersionStore:
    """Create a store with only the given versions, for jobs that do not read any others."""
    store = VersionStore(spark, work_folder(spark, "store"))
    store.adopt(
        _read_labeled_batches(spark, data_dir).filter(
            col("data_version").isin(list(versions))
        ),
        pointer,
    )
    return store


def build_current_version_store(spark: SparkSession, data_dir: str) -> VersionStore:
    """Create a store with only the current version, as resolved from the request history."""
    pointer = resolve_version_pointer(spark, data_dir)
    return build_store_with_versions(spark, data_dir, [version_name(pointer)], pointer)


def replay_version_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each save and rollback, replayed on an initially empty store reopened for each request."""
    store_dir = work_folder(spark, "store")
    labeled_df = read_table(spark, data_dir, "labeled_batches")
    for request in iter_version_requests(spark, data_dir):
        apply_requests(VersionStore(spark, store_dir), [request], labeled_df)
    history_df = VersionStore(spark, store_dir).history()
    return history_df.select(
        "request_id", "accepted", "target_version", "saved_rows", "current_version"
    )


def version_store_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored version with its class balance, file metadata, and latest and current flags."""
    count_columns = ("total_records", "normal", "fraud", "fraud_ratio")
    file_columns = ("file_path", "size_bytes", "modified_at")
    return (
        build_full_store(spark, data_dir)
        .listing()
        .select(
            "data_version", *count_columns, "is_latest", "is_current", *file_columns
        )
    )


def load_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current version, which differs from the latest version after a rollback."""
    current_df = nullify_non_finite(build_current_version_store(spark, data_dir).load())
    return current_df.selectExpr(
        "labeled_id", "data_version", *PAYLOAD_COLUMNS, "is_fraud"
    )


def load_pinned_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of three requested versions: v0001, v0099 (which may not exist) and the latest."""
    store = build_full_store(spark, data_dir, follow_requests=False)
    requests = {"v0001": "v0001", "v0099": "v0099", "latest": store.latest_version}
    columns = ("labeled_id", "data_version", "time_s", "amount", "is_fraud")
    version_dfs = (
        store.load(version).select(lit(requested).alias("requested"), *columns)
        for requested, version in requests.items()
    )
    return nullify_non_finite(union_by_name(version_dfs))


def save_labeled_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the newly labeled staging rows as the next version and list the store's versions."""
    store = build_full_store(spark, data_dir)
    staging_path = table_path(data_dir, "staging_batches")
    export_path = table_path(data_dir, "raw_transactions")
    store.save(
        to_version_rows(resolve_labels(spark, staging_path, export_path)),
        notes={"origin": staging_path},
    )
    return store.listing().selectExpr(
        "data_version",
        "total_records AS records",
        "normal AS class_0",
        "fraud AS class_1",
        "is_current",
    )


def version_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column per version."""
    return profile_columns(
        read_table(spark, data_dir, "labeled_batches"),
        [*PAYLOAD_COLUMNS, "is_fraud"],
        "data_version",
    )


def current_version_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column statistics for the current version, computed by the store from that version's files."""
    return build_current_version_store(spark, data_dir).statistics()


def retrain_data_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether staging and the current version together have enough rows to retrain."""
    version = version_name(resolve_version_pointer(spark, data_dir))
    sufficiency_df = check_data_sufficiency(
        read_table(spark, data_dir, "staging_batches"),
        read_version_rows(spark, data_dir, version),
    )
    return sufficiency_df.select(lit(version).alias("data_version"), "*")


def _read_labeled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled_df = read_table(spark, data_dir, "labeled_batches")
    return labeled_df.drop(
        *find_missing_columns(
            spark, table_path(data_dir, "labeled_batches"), PAYLOAD_COLUMNS
        )
    )
