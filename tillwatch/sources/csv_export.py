"""Read and write the transaction export as CSV files with a header."""

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillwatch.functions.numbers import parse_number_strict
from tillwatch.operators.frames import aggregate, union_by_name
from tillwatch.operators.ordering import with_rank
from tillwatch.schemas import EXPORT_COLUMNS, PAYLOAD_COLUMNS
from tillwatch.session import stored
from tillwatch.sources.files import literal_path, url_decode_sql

# Header matching is case-insensitive. These two aliases are common in credit card datasets.
HEADER_ALIASES = {"time": "time_s", "class": "is_fraud"}

# This substring appears in both of Spark's error messages for a header that does not match the schema.
_HEADER_MISMATCH_MARKER = "CSV header"


def write_csv_export(transactions_df: DataFrame, output_dir: str) -> None:
    """Write transactions as CSV to a new directory. Nulls become empty fields, and numbers round-trip exactly."""
    transactions_df.write.csv(output_dir, header=True)


def read_csv_export(
    spark: SparkSession, path: str, assign_row_ids: bool = False
) -> DataFrame:
    """Parse all CSV files once into a materialized table, matching columns by name regardless of their order.

    Empty fields, NaN and infinities become null. A missing column or any other non-decimal value raises an error.
    With ``assign_row_ids``, the files do not need a ``row_id`` column: it is generated from file and line order.

    Files nearly always share the same header. Grouping them by header costs an extra scan, so it is done only
    after a header mismatch.
    """
    required_columns = [
        name for name in EXPORT_COLUMNS if not (assign_row_ids and name == "row_id")
    ]
    first_line = _read_first_block_lines(spark, path).first()
    if first_line is None:
        raise ValueError(f"No CSV file with a header at {path}")
    try:
        df = stored(
            _read_files_with_header(spark, first_line.value, [path], required_columns)
        )
    except Exception as error:
        if _HEADER_MISMATCH_MARKER not in str(error):
            raise
        paths_by_header = _group_files_by_header(spark, path)
        df = stored(
            union_by_name(
                _read_files_with_header(spark, header, paths, required_columns)
                for header, paths in paths_by_header.items()
            )
        )
    if assign_row_ids:
        df = with_rank(df, ["_file", "_block", "_line"], "row_id")
    return df.selectExpr("row_id", *PAYLOAD_COLUMNS, "int(rint(is_fraud)) AS is_fraud")


def _read_first_block_lines(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0")
        .filter("trim(value) != ''")
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header line. Like Spark's own file listing, this keeps one entry per file on the driver."""
    # A valid header must contain "amount", so all other lines collapse into one group per file.
    lines_df = _read_first_block_lines(spark, path).selectExpr(
        "_metadata.file_path AS file",
        "IF(contains(lower(value), 'amount'), value, '') AS header",
        "monotonically_increasing_id() AS line",
    )
    candidates_df = aggregate(lines_df, ["file", "header"], "min(line) AS line")
    paths_by_header = defaultdict(list)
    for file_path, header in (
        candidates_df.groupBy(expr(url_decode_sql("file")))
        .agg(min_by("header", "line"))
        .collect()
    ):
        if not header:
            raise ValueError(f"Missing columns in {file_path}: amount")
        paths_by_header[header].append(literal_path(file_path))
    return paths_by_header


def _read_files_with_header(
    spark: SparkSession, header: str, paths: list[str], required_columns: list[str]
) -> DataFrame:
    raw_names = next(csv.reader([header]))
    names = [
        HEADER_ALIASES.get(raw_name.strip().lower(), raw_name.strip().lower())
        for raw_name in raw_names
    ]
    missing_columns = [name for name in required_columns if name not in names]
    if missing_columns:
        raise ValueError(f"Missing columns in {paths[0]}: {', '.join(missing_columns)}")
    # Spark can validate file headers only if their fields are usable as column names (non-empty and unique).
    can_validate_header = all(raw_names) and len(set(names)) == len(names)
    if (
        not can_validate_header
        and len(paths) == 1
        and len(_group_files_by_header(spark, paths[0])) > 1
    ):
        raise ValueError(f"Not all files have the same {_HEADER_MISMATCH_MARKER}")
    fields = [
        StructField(
            raw_name if can_validate_header else f"field_{index}",
            LongType() if name == "row_id" else StringType(),
        )
        for index, (raw_name, name) in enumerate(zip(raw_names, names))
    ]
    df = spark.read.schema(StructType(fields)).csv(
        paths, header=True, enforceSchema=not can_validate_header, mode="FAILFAST"
    )
    source_columns = {
        name: f"`{fields[names.index(name)].name}`" for name in required_columns
    }
    numeric_exprs = [
        f"{column if name == 'row_id' else parse_number_strict(column, name)} AS {name}"
        for name, column in source_columns.items()
    ]
    if "row_id" in required_columns:
        return df.selectExpr(*numeric_exprs)
    metadata_exprs = (
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
    )
    return df.selectExpr(
        *numeric_exprs, *metadata_exprs, "monotonically_increasing_id() AS _line"
    )
