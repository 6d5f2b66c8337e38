"""Per-column empirical distributions of two datasets, either exact or approximated with sketches for a quick check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwatch.operators.frames import (
    aggregate,
    restore_column_names,
    union_by_name,
    unpivot_columns,
    fill_missing_keys,
)
from tillwatch.operators.ordering import running_counts
from tillwatch.operators.quantiles import sketch_points

DATASET_FILTERS = {"reference": "NOT is_current", "current": "is_current"}


def unpivot_datasets(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the finite values of both datasets into rows of ``by``, is_current, column_no and x."""
    combined = union_by_name(
        df.selectExpr(*by, *columns, f"{is_current} AS is_current")
        for df, is_current in [(reference, False), (current, True)]
    )
    return unpivot_columns(combined, columns, [*by, "is_current"]).filter(
        "x IS NOT NULL"
    )


def ecdf(reference: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each dataset's count and empirical CDF (fraction of values <= x) per column and distinct value x."""
    counts = running_counts(
        unpivot_datasets(reference, current, columns),
        "x",
        DATASET_FILTERS,
        ["column_no"],
    )
    return restore_column_names(counts, columns).selectExpr(
        "column_name",
        "x",
        *[f"{dataset} AS {dataset}_count" for dataset in DATASET_FILTERS],
        *[
            f"try_divide({dataset}_upto, {dataset}_total) AS {dataset}_cdf"
            for dataset in DATASET_FILTERS
        ],
    )


def sketch_ks(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic to within ``tolerance`` in one pass that shuffles only sketches.

    Each dataset is reduced to weighted points, with a CDF error of at most 0.4 * ``tolerance``.
    """
    points = sketch_points(
        unpivot_datasets(reference, current, columns),
        ["column_no", "is_current"],
        0.4 * tolerance,
    )
    window = Window.partitionBy("column_no")
    sizes = {
        f"{dataset}_n": expr(f"IF(point_no = 0 AND {condition}, n, 0)")
        for dataset, condition in DATASET_FILTERS.items()
    }
    points = points.withColumns(
        {name: F.sum(size).over(window) for name, size in sizes.items()}
    )
    cdf_diff = F.sum(expr("weight / IF(is_current, current_n, -reference_n)")).over(
        window.orderBy("x")
    )
    distances = aggregate(
        points.withColumn("lead", cdf_diff),
        ["column_no", *sizes],
        "IF(least(reference_n, current_n) > 0, least(max(abs(lead)), 1D), NULL) AS ks_estimate",
    )
    return fill_missing_keys(
        restore_column_names(distances, columns),
        "column_name",
        columns,
        zero=["reference_n", "current_n"],
    )
