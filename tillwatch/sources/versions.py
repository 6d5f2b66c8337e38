"""Versioned storage for labeled training data: one Parquet partition per version and a current-version pointer.

::

    <root>/data/version=labeled_<name>/   the data for each version
    <root>/metadata/<name>.json           the notes saved with each version
    <root>/history/                       one record per request; the latest holds the pointer
"""

import logging
import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.types import NumericType

from tillwatch.functions.times import from_micros, utc_now
from tillwatch.operators.frames import aggregate
from tillwatch.operators.profiles import profile_columns
from tillwatch.schemas import LABELED_BATCHES
from tillwatch.sources.files import (
    Document,
    Journal,
    exists,
    list_names,
    create_empty_df,
    read_json,
    write_json,
)

log = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    "request_id bigint, request_kind string, requested_version string, accepted boolean, target_version string, "
    "saved_rows bigint, current_version string, pointer bigint, handled_at timestamp_ntz"
)

_NUMBERED_NAME = re.compile(r"v([0-9]{4,9})")
# The prefix stops partition type inference from parsing a version name as a number, a date or null.
_VALUE_PREFIX = "labeled_"
_FOLDER_PREFIX = f"version={_VALUE_PREFIX}"


class Ruling(NamedTuple):
    """A request's target version (None if rejected) and the resulting pointer."""

    target: str | None
    pointer: int


def version_name(number: int) -> str:
    """Format a version number as a name, such as v0007."""
    return f"v{number:04d}"


def evaluate_request(pointer: int, kind: str, version: str | None) -> Ruling:
    """Return a request's outcome, rejecting invalid ones. Saves never lower the pointer; rollbacks never raise it."""
    if kind == "save" and version is None:
        return Ruling(version_name(pointer + 1), pointer + 1)
    if match := _NUMBERED_NAME.fullmatch(version or ""):
        number = int(match[1])
        if kind == "save":
            return Ruling(version, max(pointer, number))
        if kind == "rollback" and number <= pointer:
            return Ruling(version, number)
    return Ruling(None, pointer)


def compute_pointer(requests: Iterable[tuple[str, str | None]]) -> int:
    """Return the pointer after replaying (kind, version) requests against an empty store."""
    pointer = 0
    for kind, version in requests:
        pointer = evaluate_request(pointer, kind, version).pointer
    return pointer


class VersionStore:
    """A versioned dataset store. All state is persisted under ``root``, so it can be reopened at any time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._data = f"{root}/data"
        self._history = Journal(spark, f"{root}/history")

    @property
    def pointer(self) -> int:
        """The current version number, or 0 for a new store."""
        record = self._history.last()
        return record["pointer"] if record else 0

    @property
    def current_version(self) -> str:
        """The name of the current version."""
        return version_name(self.pointer)

    @property
    def next_version(self) -> str:
        """The default version name for the next save."""
        return version_name(self.pointer + 1)

    @property
    def latest_version(self) -> str | None:
        """The last non-empty version in lexicographic order, regardless of the pointer."""
        return next(
            filter(self._folder_with_rows, sorted(self._folders(), reverse=True)), None
        )

    def save(
        self,
        rows: DataFrame,
        version: str | None = None,
        notes: Mapping[str, object] | None = None,
        request_id: int | None = None,
    ) -> str | None:
        """Create or overwrite a version (the next one by default). Return its name, or None if the name is invalid.

        The pointer is updated last, so a failed write leaves it unchanged.
        """
        outcome = evaluate_request(self.pointer, "save", version)
        saved_rows = None
        if outcome.target:
            saved_rows = self.write(rows, outcome.target)
            write_json(
                self.spark, self._metadata_path(outcome.target), dict(notes or {})
            )
        self._record("save", version, outcome, request_id, saved_rows)
        return outcome.target

    def rollback(self, version: str | None, request_id: int | None = None) -> bool:
        """Roll the pointer back to a version without deleting data. Return False if the request is rejected."""
        outcome = evaluate_request(self.pointer, "rollback", version)
        self._record("rollback", version, outcome, request_id)
        return outcome.target is not None

    def refuse(
        self, kind: str, version: str | None, request_id: int | None = None
    ) -> None:
        """Record a request of an unsupported kind as rejected."""
        self._record(kind, version, Ruling(None, self.pointer), request_id)

    def write(self, rows: DataFrame, version: str) -> int:
        """Overwrite a version without validating its name or moving the pointer. Return the new row count.

        Existing data is removed only after the new data is fully written, so ``rows`` may be derived from it.
        """
        row_count = rows.count()
        if row_count:
            self._write_versions(rows.withColumn("data_version", lit(version)))
        elif folder := self._folders().get(version):
            # A partitioned write of an empty DataFrame produces no data files, not even an empty one.
            create_empty_df(self.spark, LABELED_BATCHES).write.mode(
                "overwrite"
            ).partitionBy("data_version").parquet(folder)
        return row_count

    def adopt(self, labeled_df: DataFrame, pointer: int | None = None) -> None:
        """Import multiple versions, keyed by data_version, in a single write. Optionally set the pointer."""
        self._write_versions(labeled_df)
        if pointer is not None:
            self.point_to(pointer)

    def point_to(self, pointer: int) -> None:
        """Set the pointer directly to reflect requests processed outside this store."""
        self._record("adopt", None, Ruling(version_name(pointer), pointer))

    def load(self, version: str | None = None) -> DataFrame:
        """Load a version (the current one by default), reading only its partition.

        If the version does not exist, log a warning and return an empty DataFrame.
        """
        version = self.current_version if version is None else version
        folder = self._folder_with_rows(version)
        if folder is None:
            log.warning("Version %s was not found in %s", version, self.root)
            return create_empty_df(self.spark, LABELED_BATCHES)
        return self.spark.read.parquet(folder).withColumn("data_version", lit(version))

    def metadata(self, version: str) -> Document:
        """Return the notes from a version's most recent save."""
        path = self._metadata_path(version)
        return read_json(self.spark, path) if exists(self.spark, path) else {}

    def statistics(self, version: str | None = None) -> DataFrame:
        """Compute summary statistics for each numeric column of a version."""
        df = self.load(version).drop("labeled_id")
        numeric_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        return profile_columns(df, numeric_columns, "data_version").drop("data_version")

    def history(self) -> DataFrame:
        """Return all recorded requests and their outcomes."""
        return self._history.table(HISTORY_SCHEMA)

    def listing(self) -> DataFrame:
        """Return one row per non-empty version with its class counts, path, size and modification time."""
        paths = [self._data] if self._folders() else []
        df = self.spark.read.schema("is_fraud double, version string").parquet(*paths)
        file_stats_df = aggregate(
            df.selectExpr(
                "*",
                "_metadata.file_path",
                "_metadata.file_size",
                "_metadata.file_modification_time",
            ),
            ["version", "file_path", "file_size", "file_modification_time"],
            "count(*) AS records",
            "count_if(is_fraud = 0) AS normal",
            "count_if(is_fraud = 1) AS fraud",
        )
        versions_df = aggregate(
            file_stats_df.withColumn(
                "data_version", expr(f"substr(version, {len(_VALUE_PREFIX) + 1})")
            ),
            ["data_version"],
            "sum(records) AS total_records",
            "sum(normal) AS normal",
            "sum(fraud) AS fraud",
            "sum(fraud) / sum(records) AS fraud_ratio",
            "regexp_replace(min(file_path), '/[^/]*$', '') AS file_path",
            "sum(file_size) AS size_bytes",
            f"{from_micros('unix_micros(max(file_modification_time))')} AS modified_at",
        )
        flags = {"is_latest": self.latest_version, "is_current": self.current_version}
        return versions_df.withColumns(
            {flag: col("data_version") == version for flag, version in flags.items()}
        )

    def _write_versions(self, labeled_df: DataFrame) -> None:
        df = labeled_df.withColumn(
            "version", concat(lit(_VALUE_PREFIX), "data_version")
        ).drop("data_version")
        if "is_fraud" in df.columns:
            df = df.withColumn("is_fraud", col("is_fraud").cast("double"))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("version").parquet(self._data)

    def _folders(self) -> dict[str, str]:
        names = (
            name
            for name in list_names(self.spark, self._data)
            if name.startswith(_FOLDER_PREFIX)
        )
        return {
            unquote(name.removeprefix(_FOLDER_PREFIX)): f"{self._data}/{name}"
            for name in names
        }

    def _folder_with_rows(self, version: str) -> str | None:
        folder = self._folders().get(version)
        return folder if folder and list_names(self.spark, folder) else None

    def _metadata_path(self, version: str) -> str:
        return f"{self.root}/metadata/{version}.json"

    def _record(
        self,
        kind: str,
        version: str | None,
        outcome: Ruling,
        request_id: int | None = None,
        saved_rows: int | None = None,
    ) -> None:
        if outcome.target is None:
            log.warning(
                "Refused to %s %s; the current version stays %s",
                kind,
                version,
                version_name(outcome.pointer),
            )
        record = {
            "request_id": request_id,
            "request_kind": kind,
            "requested_version": version,
            "accepted": outcome.target is not None,
            "target_version": outcome.target,
            "saved_rows": saved_rows,
            "current_version": version_name(outcome.pointer),
            "pointer": outcome.pointer,
            "handled_at": utc_now().isoformat(),
        }
        self._history.append(record)
