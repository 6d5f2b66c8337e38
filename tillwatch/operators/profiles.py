"""Descriptive statistics of columns and classes."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tillwatch.functions.classification import class_counts
from tillwatch.functions.numbers import literal_array
from tillwatch.operators.cells import MAX_GROUPS, CellCounts
from tillwatch.operators.frames import (
    aggregate,
    restore_column_names,
    union_by_name,
    unpivot_columns,
    fill_missing_keys,
)
from tillwatch.operators.quantiles import QUARTILES, grouped_quantiles, sketched_profile
from tillwatch.session import materialize, run_concurrently

_MOMENTS = (
    "count(x) AS n",
    "avg(x) AS mean_value",
    "stddev_samp(x) AS std_value",
    "min(x) AS min_value",
    "max(x) AS max_value",
)
_PROFILE = (
    "column_name",
    "n",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)


def profile_columns(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles per group.

    Only finite values are included. ``by`` must be a string column without nulls.
    """
    unpivoted = unpivot_columns(df, columns, [by])
    keys = [by, "column_no"]

    def compute_quartiles() -> DataFrame:
        group_sizes = dict(df.groupBy(by).count().take(MAX_GROUPS + 1))
        if 0 < len(group_sizes) <= MAX_GROUPS:
            return _quartiles_of_few_groups(df, columns, by, group_sizes)
        return grouped_quantiles(unpivoted, "x", keys, QUARTILES)

    moments, quartiles = run_concurrently(
        df.sparkSession,
        lambda: materialize(aggregate(unpivoted, keys, *_MOMENTS)),
        compute_quartiles,
    )
    return restore_column_names(moments.join(quartiles, keys, "left"), columns).select(
        by, *_PROFILE
    )


def _quartiles_of_few_groups(
    df: DataFrame, columns: Sequence[str], by: str, group_sizes: Mapping[str, int]
) -> DataFrame:
    indexed = df.withColumn(
        "group_no", array_position(literal_array(group_sizes, "string"), col(by)) - 1
    )
    values = CellCounts(
        indexed, columns, len(group_sizes), sum(group_sizes.values())
    ).quantiles(list(QUARTILES.values()))
    group_idx, column_idx = np.indices(values.shape[:2], dtype=np.int32).reshape(2, -1)
    quartiles = {
        name: pa.array(values[:, :, index].ravel(), from_pandas=True)
        for index, name in enumerate(QUARTILES)
    }
    keys = {by: pa.array(list(group_sizes)).take(group_idx), "column_no": column_idx}
    return df.sparkSession.createDataFrame(pa.table(keys | quartiles))


def sketch_columns(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute ungrouped ``profile_columns`` statistics in one pass, with quartile ranks accurate to ``rank_error``."""
    profile = sketched_profile(
        unpivot_columns(df, columns), "column_no", QUARTILES, rank_error
    )
    return fill_missing_keys(
        restore_column_names(profile, columns).select(*_PROFILE),
        "column_name",
        columns,
        zero=["n"],
    )


def class_balance(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count, class counts, fraud ratio and the fraud weight that balances the classes.

    A dataset without a label column gets only a row count.
    """
    count_dfs = []
    for name, df in datasets.items():
        count_exprs = (
            class_counts()
            if "is_fraud" in df.columns
            else ["bigint(NULL) AS class_0", "bigint(NULL) AS class_1"]
        )
        count_dfs.append(
            df.selectExpr("count(*) AS total_rows", *count_exprs).select(
                lit(name).alias("dataset"), "*"
            )
        )
    return union_by_name(count_dfs).selectExpr(
        "*",
        "try_divide(class_1, total_rows) AS fraud_ratio",
        "try_divide(class_0, class_1) AS fraud_weight",
    )
