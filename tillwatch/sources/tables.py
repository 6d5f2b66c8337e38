"""Read the standard Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.schemas import RAW_TRANSACTIONS, TABLES


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table without transforming it."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw export of labeled transactions."""
    return spark.read.schema(RAW_TRANSACTIONS).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the export and drop invalid rows. The path may also point to an already cleaned table."""
    return filter_valid_rows(read_export(spark, path))
