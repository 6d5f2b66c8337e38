"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tillwatch.functions.numbers import finite, literal_array
from tillwatch.functions.vectors import to_double_array
from tillwatch.session import parallelism

_MAX_SALTS = 256


def aggregate(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``group_cols`` and apply SQL aggregate expressions."""
    return df.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def bounded_window(index_col: str, group_cols: Sequence[str] = ()) -> WindowSpec:
    """Return a window for a summary with one row per group and ``index_col`` value, from 0 to a fixed limit.

    The comparison is always true. It only suppresses Spark's unpartitioned window warning for ungrouped summaries.
    """
    return Window.partitionBy(*group_cols, col(index_col) >= 0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``passthrough_cols``, column_no (the index in ``columns``) and x (null if non-finite)."""
    long_df = df.selectExpr(
        *passthrough_cols, f"posexplode({to_double_array(columns)}) AS (column_no, x)"
    )
    return long_df.withColumn("x", expr(finite("x")))


def restore_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the column_no index from ``unpivot_columns`` with column_name."""
    named_df = df.withColumn(
        "column_no", literal_array(columns, "string")[col("column_no")]
    )
    return named_df.withColumnRenamed("column_no", "column_name")


def fill_missing_keys(
    df: DataFrame, key_col: str, expected_keys: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each of ``expected_keys`` missing from ``df``, with 0 in the ``zero`` columns and null elsewhere.

    ``df`` must have at most one row per key, which bounds the broadcast size.
    """
    keys_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(literal_array(expected_keys, "string")).alias(key_col)
    )
    return keys_df.join(broadcast(df), key_col, "left").fillna(0, list(zero))


def last_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group by ``order_col``, which must be unique.

    A first pass over salted groups keeps a skewed group from being shuffled to a single task.
    """
    salt = pmod(xxhash64(order_col), lit(min(parallelism(df.sparkSession), _MAX_SALTS)))
    for partition_cols in ([*group_cols, salt], group_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        )
        df = df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")
    return df
