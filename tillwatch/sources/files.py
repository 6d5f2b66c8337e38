"""File system helpers for directories, Parquet tables and small JSON files, using the session's Hadoop configuration.

Exactly-once outputs are written to a hidden temporary path and then renamed, which is atomic on HDFS and on
local disks. Each directory is assumed to have a single writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Document = dict[str, Any]

# Raise maxFileAge: by default, the file stream source ignores files over a week older than the latest file.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
# Limits the micro-batch size when processing a backlog of files.
MAX_FILES_PER_LOAD = 10_000

_KEY_FIELD = "journal_key"


def url_decode_sql(url: str) -> str:
    """Return a SQL expression that percent-decodes a file URL, preserving plus signs."""
    return f"url_decode(replace({url}, '+', '%2B'))"


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def to_qualified_url(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URL for use outside Spark."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _temp_sibling_path(path: str) -> str:
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.pending-{uuid.uuid4().hex}"


def _commit_path(spark: SparkSession, hidden: str, path: str) -> None:
    fs, source_path = locate(spark, hidden)
    if not fs.rename(source_path, locate(spark, path)[1]):
        raise OSError(f"Could not move {hidden} to {path}")


def write_parquet_if_absent(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> None:
    """Atomically write Parquet to ``path``, skipping the write if the path already exists."""
    if not exists(spark, path):
        temp_path = _temp_sibling_path(path)
        writer.parquet(temp_path)
        _commit_path(spark, temp_path, path)


def append_load_if_absent(df: DataFrame, table: str, load: str) -> None:
    """Idempotently append rows to a table as the partition for ``load``."""
    write_parquet_if_absent(df.sparkSession, df.write, f"{table}/load={load}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    Spark's overwrite mode clears the directory regardless of its contents. To keep a mistyped path from deleting
    job input or unrelated data, reject paths that contain anything but Parquet files with the same columns.
    """
    if exists(df.sparkSession, path) and not _contains_only_table(
        df.sparkSession, path, df.columns
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier edition of this table"
        )
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def _contains_only_table(spark: SparkSession, path: str, columns: list[str]) -> bool:
    """Check that the path holds only this table. Leftovers from a failed write are allowed so it can be retried."""
    fs, hadoop_path = locate(spark, path)

    def count_matches(pattern: str) -> int:
        return len(
            fs.globStatus(locate(spark, f"{literal_path(path)}/{pattern}")[1]) or ()
        )

    num_part_files = count_matches("part-*.parquet")
    if len(fs.listStatus(hadoop_path)) > num_part_files + count_matches(
        "_{SUCCESS,temporary}"
    ):
        return False
    return (
        not num_part_files or spark.read.parquet(literal_path(path)).columns == columns
    )


def read_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read all Parquet files in a directory.

    Columns are resolved by name and are null for files that lack them. A missing directory yields an empty DataFrame.
    """
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        folder, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )


def find_missing_columns(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> list[str]:
    """Return the columns missing from every file ``read_folder`` reads, or an empty list if there are no files.

    One file's schema is usually enough. Schema merging, which reads every footer, runs only if it lacks a column.
    """
    for merge in (False, True):
        try:
            df = spark.read.parquet(
                folder,
                recursiveFileLookup=True,
                pathGlobFilter="*.parquet",
                mergeSchema=merge,
            )
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return []
            raise
        stored_columns = {name.lower() for name in df.columns}
        if not (
            missing_columns := [name for name in columns if name not in stored_columns]
        ):
            break
    return missing_columns


def require_stored_columns(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> None:
    """Raise ValueError listing any missing columns, which an explicit schema would silently fill with nulls."""
    if missing_columns := find_missing_columns(spark, folder, columns):
        raise ValueError(f"Missing columns in {folder}: {', '.join(missing_columns)}")


def get_folder_fingerprint(spark: SparkSession, folder: str) -> int | None:
    """Return a hash of the recursive file listing that changes when a file is added, removed or rewritten."""
    if not exists(spark, folder):
        return None
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. The always-false filter lets the optimizer prune it from the query plan."""
    return spark.createDataFrame([], schema).filter("false")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file. New files are created atomically; existing files are overwritten in place."""
    write_path = path if exists(spark, path) else _temp_sibling_path(path)
    fs, hadoop_path = locate(spark, write_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, default=str).encode() + b"\n")
    finally:
        stream.close()
    if write_path != path:
        _commit_path(spark, write_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Journal:
    """An append-only log stored as a directory of JSON records, numbered consecutively from 1.

    Records are looked up by file name rather than by listing the directory, so access stays fast as the log grows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._known_length = 0

    def __len__(self) -> int:
        """Return the record count, using exponential search from the last known record."""
        step = 1
        while not self._is_free(self._known_length + step):
            self._known_length += step
            step *= 2
        search_range = range(self._known_length + 1, self._known_length + step)
        self._known_length += bisect_left(search_range, True, key=self._is_free)
        return self._known_length

    def append(self, record: Document, key: str | None = None) -> None:
        """Append a record unless one with the same idempotency ``key`` already exists."""
        if key and self.get(key) is not None:
            return
        seq_num = len(self) + 1
        if key:
            write_json(self.spark, self._key_path(key), seq_num)
            record = record | {_KEY_FIELD: key}
        write_json(self.spark, self._path(seq_num), record)

    def get(self, key: str) -> Document | None:
        """Return the record appended with this key, or None if there is none."""
        if not exists(self.spark, self._key_path(key)):
            return None
        # The key is indexed before its record is written, so after a crash it may point to a missing or wrong record.
        seq_num = read_json(self.spark, self._key_path(key))
        record = (
            {} if self._is_free(seq_num) else read_json(self.spark, self._path(seq_num))
        )
        return record if record.pop(_KEY_FIELD, None) == key else None

    def last(self) -> Document | None:
        """Return the latest record, or None if the journal is empty."""
        if not (seq_num := len(self)):
            return None
        record = read_json(self.spark, self._path(seq_num))
        record.pop(_KEY_FIELD, None)
        return record

    def table(self, schema: str, only_last: bool = False) -> DataFrame:
        """Return all records, or only the latest, as a DataFrame."""
        if not (seq_num := len(self)):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).json(
            self._path(seq_num) if only_last else self.folder, mode="FAILFAST"
        )

    def _is_free(self, seq_num: int) -> bool:
        return not exists(self.spark, self._path(seq_num))

    def _path(self, seq_num: int) -> str:
        return f"{self.folder}/{seq_num:010d}.json"

    def _key_path(self, key: str) -> str:
        return f"{self.folder}/_keys/{key}"


def reserve_ids(
    spark: SparkSession, table: str, id_column: str, count: int, load: str
) -> int:
    """Reserve the table's next ``count`` IDs for a load and return the ID preceding the reserved range.

    Retrying a load returns the same range. The table is scanned only for the first reservation.
    """
    reservations = Journal(spark, f"{table}/_ids")
    if existing := reservations.get(load):
        return existing["after"]
    if latest := reservations.last():
        offset = latest["after"] + latest["count"]
    else:
        offset = (
            read_folder(spark, table, f"{id_column} bigint")
            .selectExpr(f"coalesce(max({id_column}), 0)")
            .first()[0]
        )
    reservations.append({"after": offset, "count": count}, load)
    return offset
