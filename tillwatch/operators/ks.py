"""Exact two-sample Kolmogorov-Smirnov test over multiple columns.

Per-cell counts (see ``cells``) give the ECDF distance at each cell boundary and an upper bound on it within
each interval. Only intervals whose bound exceeds the maximum boundary distance are scanned, so the more a
column has drifted, the less of it is shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.drift import ks_p_value
from tillwatch.operators.cells import CellCounts, CellPartition
from tillwatch.operators.distributions import DATASET_FILTERS
from tillwatch.operators.frames import aggregate, restore_column_names
from tillwatch.operators.ordering import running_counts


def ks_by_column(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    rows: int | None = None,
) -> DataFrame:
    """Return each column's finite value counts in both datasets, KS statistic and p-value.

    The statistic and p-value are null if either dataset has no finite values.
    ``rows`` is the combined row count of both datasets, if known.
    """
    return ks_by_group(reference_df, current_df, columns, "1", 1, rows=rows).drop(
        "group_no"
    )


def ks_by_group(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_expr: str,
    num_groups: int,
    cumulative: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Test a small number of groups in ``current_df``, numbered from 1 by ``group_expr``, against one reference.

    With ``cumulative``, each group also includes all lower-numbered groups.
    """
    combined_df = reference_df.selectExpr("0 AS group_no", *columns).union(
        current_df.selectExpr(group_expr, *columns)
    )
    cells = CellCounts(combined_df, columns, num_groups + 1, rows)
    cumulative_counts = _accumulate_group_counts(cells.counts, cumulative).cumsum(
        axis=2
    )
    totals = cumulative_counts[:, :, -1]
    ecdf_end = cumulative_counts / np.maximum(totals, 1)[:, :, None]
    ecdf_start = np.pad(ecdf_end, [(0, 0), (0, 0), (1, 0)])[:, :, :-1]
    max_boundary_distances = np.abs(ecdf_end[1:] - ecdf_end[0]).max(axis=2)
    upper_bounds = np.maximum(
        ecdf_end[1:] - ecdf_start[0], ecdf_end[0] - ecdf_start[1:]
    )
    needs_scan = (upper_bounds > max_boundary_distances[:, :, None]).any(axis=0)
    needs_scan[:, 1::2] = False

    group_idx, column_idx = np.indices(
        max_boundary_distances.shape, dtype=np.int32
    ).reshape(2, -1)
    boundary_results = {
        "group_no": group_idx + 1,
        "column_no": column_idx,
        "distance": max_boundary_distances.ravel(),
    }
    sample_sizes = {
        "reference_n": totals[0, column_idx],
        "current_n": totals[group_idx + 1, column_idx],
    }
    distances_df = reference_df.sparkSession.createDataFrame(
        pa.table(boundary_results | sample_sizes)
    ).coalesce(1)
    if needs_scan.any():
        schema = "group_no int, column_no int, distance double"
        interval_distances_df = cells.inspect(
            needs_scan,
            lambda partition: _max_ecdf_distances(partition, cumulative),
            schema,
        )
        distances_df = distances_df.unionByName(
            interval_distances_df, allowMissingColumns=True
        )
    statistic_expr = "IF(least(max(reference_n), max(current_n)) > 0, max(distance), NULL) AS ks_statistic"
    results_df = aggregate(
        distances_df,
        ["group_no", "column_no"],
        *[f"max({name}) AS {name}" for name in sample_sizes],
        statistic_expr,
    )
    return restore_column_names(results_df, columns).withColumn(
        "p_value", expr(ks_p_value("ks_statistic", *sample_sizes))
    )


def ks_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run the KS test per group on pre-aggregated rows of is_current, x (non-null) and copies (its frequency)."""
    distance_expr = "abs(try_divide(current_upto, current_total) - try_divide(reference_upto, reference_total))"
    results_df = aggregate(
        running_counts(counts_df, "x", DATASET_FILTERS, group_cols, weight="copies"),
        group_cols,
        *[f"max({dataset}_total) AS {dataset}_n" for dataset in DATASET_FILTERS],
        f"max({distance_expr}) AS ks_statistic",
    )
    return results_df.withColumn(
        "p_value", expr(ks_p_value("ks_statistic", "reference_n", "current_n"))
    )


def _max_ecdf_distances(partition: CellPartition, cumulative: bool) -> pa.Table:
    """Return each group's maximum ECDF distance from the reference within a partition.

    A value's cumulative count is the count through the end of its cell minus the count of larger values in that cell.
    """
    run_ends = np.flatnonzero(
        np.append(partition.values[1:] != partition.values[:-1], True)
    )
    cell_ends = (
        np.searchsorted(partition.cells, partition.cells[run_ends], side="right") - 1
    )
    group_cumsums = (
        np.cumsum(partition.groups == group) for group in range(len(partition.upto))
    )
    cumulative_counts = partition.upto[:, partition.cells[run_ends]] - np.array(
        [cumsum[cell_ends] - cumsum[run_ends] for cumsum in group_cumsums]
    )
    ecdf = _accumulate_group_counts(cumulative_counts, cumulative) / np.maximum(
        _accumulate_group_counts(partition.upto[:, -1:], cumulative), 1
    )
    group_no = np.arange(1, len(ecdf), dtype=np.int32)
    distance = np.abs(ecdf[1:] - ecdf[0]).max(axis=1)
    return pa.table(
        {
            "group_no": group_no,
            "column_no": np.full_like(group_no, partition.column),
            "distance": distance,
        }
    )


def _accumulate_group_counts(counts: np.ndarray, cumulative: bool) -> np.ndarray:
    return (
        np.concatenate([counts[:1], counts[1:].cumsum(axis=0)])
        if cumulative
        else counts
    )
