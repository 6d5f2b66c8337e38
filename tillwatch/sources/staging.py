"""Read and write staged batches of transactions awaiting labels.

A batch is a Parquet file named ``<name>.parquet``, or a directory of Parquet files named the same way. Partitioned
writes of multiple batches create directories named ``staging_batch=<name>.parquet``.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, regexp_replace

from tillwatch.functions.times import from_micros
from tillwatch.operators.frames import aggregate
from tillwatch.operators.joins import lookup_join
from tillwatch.schemas import STAGING_BATCHES
from tillwatch.session import stored
from tillwatch.sources import files
from tillwatch.sources.files import (
    WATCH_OPTIONS,
    exists,
    literal_path,
    make_folder,
    read_folder,
    url_decode_sql,
)

WATCHED_PATTERN = "staging_batch*.parquet"
OPTIONAL_COLUMNS = ("is_fraud", "source_meta")

_ISO_TIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
_SCHEME = "^[^/]*/+"
# Match the file path in Spark read errors, and the Spark and Parquet messages that indicate corruption.
_FAILED_FILE = re.compile(r"Encountered error while reading file (\S+)\.\s")
_CORRUPTION_PATTERN = re.compile(
    "is not a Parquet file|corrupted file|ParquetDecodingException|TProtocolException|FAILED_TO_UNCOMPRESS"
    "|PARQUET_COLUMN_DATA_TYPE_MISMATCH"
)


def write_batches(staged: DataFrame, folder: str) -> None:
    """Append one partition per batch_name. Only very large batches are split across multiple files."""
    batches_df = staged.withColumn(
        "staging_batch", concat("batch_name", lit(".parquet"))
    ).drop("batch_name")
    batches_df.hint("rebalance", "staging_batch").write.mode("append").partitionBy(
        "staging_batch"
    ).parquet(folder)


def write_compact_batches(staged: DataFrame, folder: str) -> None:
    """Like ``write_batches``, but drop each batch's all-null optional columns."""
    null_columns_sql = ", ".join(
        f"IF(count({name}) = 0, '{name}', NULL)" for name in OPTIONAL_COLUMNS
    )
    null_columns_df = stored(
        aggregate(
            staged, ["batch_name"], f"concat_ws(' ', {null_columns_sql}) AS _empty"
        )
    )
    joined_df = lookup_join(staged, null_columns_df, ["batch_name"], ["staging_id"])
    for (null_columns,) in null_columns_df.select("_empty").distinct().collect():
        write_batches(
            joined_df.filter(col("_empty") == null_columns).drop(
                "_empty", *null_columns.split()
            ),
            folder,
        )


def read_staging(
    spark: SparkSession, path: str, excluded_paths: Sequence[str] = ()
) -> DataFrame:
    """Read all staged rows from a directory of batches or a single table with a batch_name column.

    Non-Parquet files are ignored, missing columns are null, and a missing directory yields an empty DataFrame.
    Files in ``excluded_paths``, given in the format returned by ``get_corrupt_file_path``, are never opened.
    """
    df = read_folder(spark, path, STAGING_BATCHES)
    if not exists(spark, path):
        return df
    source_path = regexp_replace(
        expr(url_decode_sql("_metadata.file_path")), _SCHEME, ""
    )
    return _with_batch_name(
        df.filter(~source_path.isin(*excluded_paths)) if excluded_paths else df
    )


def read_batches(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read staged rows from the given batch files or directories, without glob expansion."""
    reader = spark.read.schema(STAGING_BATCHES).option("recursiveFileLookup", True)
    return _with_batch_name(reader.parquet(*map(literal_path, paths)))


def watch_staging(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream the batch path and batch_name for each new file in a batch matching WATCHED_PATTERN.

    Each file is emitted once without reading its contents, so batches must arrive atomically and be immutable.
    """
    make_folder(spark, folder)
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(file_schema)
        .options(**WATCH_OPTIONS, **options)
    )
    batch_path = regexp_replace("path", r"(?<=\.parquet)/part-[^/]*\z", "").alias(
        "path"
    )
    return reader.load(f"{folder}/{WATCHED_PATTERN}").select(
        batch_path, _batch_name_from_path().alias("batch_name")
    )


def watch_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``watch_staging``, but rate-limited and deduplicated so each batch is emitted once, on its first file."""
    return watch_staging(
        spark, folder, maxFilesPerTrigger=files.MAX_FILES_PER_LOAD
    ).dropDuplicates(["path"])


def get_corrupt_file_path(error: Exception) -> str | None:
    """Return the path, without its scheme, of the corrupt file that caused the error.

    Return None for any other failure, such as a lost executor or a transient storage error.
    """
    match = _FAILED_FILE.search(str(error))
    return (
        strip_scheme(unquote(match[1]))
        if match and _CORRUPTION_PATTERN.search(str(error))
        else None
    )


def strip_scheme(url: str) -> str:
    """Strip the URL scheme and the slashes after it, which Spark and Hadoop format differently."""
    return re.sub(_SCHEME, "", url)


def with_source_columns(staged: DataFrame) -> DataFrame:
    """Flatten source_meta into msg_partition, msg_offset, sent_at and received_at. Invalid values become null."""
    sent_ms = "source_meta.sent_ms"
    received_at = "source_meta.received_at"
    return staged.selectExpr(
        "*",
        "source_meta.msg_partition",
        "source_meta.msg_offset",
        f"{from_micros(f'try_multiply({sent_ms}, 1000)')} AS sent_at",
        f"IF({received_at} RLIKE r'{_ISO_TIME}', try_cast({received_at} AS timestamp_ntz), NULL) AS received_at",
    )


def _with_batch_name(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "batch_name", coalesce("batch_name", _batch_name_from_path())
    )


def _batch_name_from_path() -> Column:
    file = "_metadata.file_name"
    folder = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    # Spark escapes partition values on top of the URL encoding, so they must be decoded twice.
    name_sql = f"""CASE WHEN startswith({folder}, 'staging_batch=') THEN {url_decode_sql(f"substring_index({folder}, '=', -1)")}
        WHEN endswith({folder}, '.parquet') AND startswith({file}, 'part-') THEN {folder} ELSE {file} END"""
    return expr(url_decode_sql(f"replace({name_sql} || '/', '.parquet/', '')"))
