"""Population stability index (PSI) over equal-width bins (ten by default) spanning both samples' combined range."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from tillwatch.functions.drift import (
    PSI_BINS,
    bin_counts,
    bin_number,
    smoothed_bin_proportion,
    bin_lower_bound,
    psi_contribution,
    psi_status,
)
from tillwatch.functions.numbers import finite, literal, literal_array
from tillwatch.operators.cells import MAX_BORDERS, CellCounts
from tillwatch.operators.distributions import DATASET_FILTERS, unpivot_datasets
from tillwatch.operators.frames import (
    aggregate,
    restore_column_names,
    union_by_name,
    unpivot_columns,
    fill_missing_keys,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import running_counts
from tillwatch.session import materialize, run_concurrently, stored

_COMPARABLE = "reference_n > 0 AND current_n > 0 AND lo < hi"


def psi_by_column(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    num_bins: int = PSI_BINS,
) -> DataFrame:
    """Return both sample sizes, the PSI and its status per column, in two scans and without shuffling raw values."""
    histograms = restore_column_names(
        _histograms(reference, current, columns, num_bins), columns
    )
    all_histograms = fill_missing_keys(
        histograms, "column_name", columns, zero=["reference_n", "current_n"]
    )
    return _with_psi(all_histograms, num_bins).select(
        "column_name", "reference_n", "current_n", "psi", "status"
    )


def psi_bins(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return per-bin counts, proportions and PSI contributions for each column whose PSI is defined."""
    histograms = restore_column_names(
        _histograms(reference, current, columns), columns
    ).filter(_COMPARABLE)
    bins = histograms.withColumn(
        "bin_no", expr(f"explode(sequence(0, {PSI_BINS - 1}))")
    ).selectExpr(
        "column_name",
        "bin_no",
        "lo",
        "hi",
        *[f"{dataset}_bins[bin_no] AS {dataset}_count" for dataset in DATASET_FILTERS],
        *[
            f"{smoothed_bin_proportion(f'{dataset}_bins[bin_no]', f'{dataset}_n')} AS {dataset}_share"
            for dataset in DATASET_FILTERS
        ],
    )
    return bins.withColumn(
        "contribution", expr(psi_contribution("reference_share", "current_share"))
    )


def psi_by_group(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    row_id: Sequence[str],
) -> DataFrame:
    """Compute the per-column PSI of each group in ``current`` against the same reference.

    Each group has its own bin edges. Cross joining the groups with the reference would multiply their sizes, so
    the reference is instead counted once against the distinct edges of all groups.
    ``is_max`` flags the column with the group's highest PSI, if that PSI is positive.
    """
    reference_stats = _column_ranges(reference, columns)
    ranges_sql = ", ".join(
        f"struct(least(min({x}), {literal(stats.lo)}) AS lo, greatest(max({x}), {literal(stats.hi)}) AS hi)"
        for x, stats in zip(map(finite, columns), reference_stats)
    )
    ranges = stored(aggregate(current, by, f"array({ranges_sql}) AS ranges"))

    def count_current_bins() -> DataFrame:
        values = unpivot_columns(
            lookup_join(current, ranges, by, row_id), columns, [*by, "ranges"]
        )
        values = values.selectExpr(
            *by,
            "column_no",
            "x",
            "ranges[column_no].lo AS lo",
            "ranges[column_no].hi AS hi",
        )
        binned = values.withColumn("bin_no", expr(bin_number("x")))
        count_exprs = ("count(x) AS current_n", f"{bin_counts()} AS current_bins")
        return materialize(
            aggregate(binned, [*by, "column_no", "lo", "hi"], *count_exprs)
        )

    current_bins, reference_bins = run_concurrently(
        current.sparkSession,
        count_current_bins,
        lambda: _count_reference_bins(reference, columns, ranges),
    )
    histograms = lookup_join(
        current_bins, reference_bins, ["column_no", "lo", "hi"], by
    )
    reference_n = literal_array([stats.n for stats in reference_stats], "bigint")[
        col("column_no")
    ]
    rank_window = Window.partitionBy(*by).orderBy(desc("psi"), "column_no")
    psi_df = _with_psi(histograms.withColumn("reference_n", reference_n))
    flagged = psi_df.withColumn(
        "is_max", (row_number().over(rank_window) == 1) & (col("psi") > 0)
    )
    return restore_column_names(flagged, columns).select(
        *by, "column_name", "current_n", "psi", "status", "is_max"
    )


def _count_reference_bins(
    reference: DataFrame, columns: Sequence[str], ranges: DataFrame
) -> DataFrame:
    """Compute the reference bin counts for each distinct (column_no, lo, hi) across all groups."""
    column_ranges = ranges.selectExpr("posexplode(ranges) AS (column_no, span)").select(
        "column_no", "span.*"
    )
    edges = (
        column_ranges.filter("lo < hi")
        .distinct()
        .withColumn("bin_no", expr(f"explode(sequence(1, {PSI_BINS - 1}))"))
    )
    edges = materialize(edges.withColumn("x", expr(bin_lower_bound("bin_no"))))
    rank_edges = (
        _rank_edges_by_broadcast
        if edges.count() <= MAX_BORDERS
        else _rank_edges_by_merge
    )
    cumulative_counts = aggregate(
        rank_edges(reference, columns, edges),
        ["column_no", "lo", "hi"],
        "concat(array(0L), sort_array(collect_list(n_below)), array(max(n_total))) AS below",
    )
    bin_counts_sql = f"transform(sequence(0, {PSI_BINS - 1}), bin_no -> below[bin_no + 1] - below[bin_no])"
    return cumulative_counts.selectExpr(
        "column_no", "lo", "hi", f"{bin_counts_sql} AS reference_bins"
    )


def _rank_edges_by_broadcast(
    reference: DataFrame, columns: Sequence[str], edges: DataFrame
) -> DataFrame:
    """Count the column's reference values below each edge (n_below) and overall (n_total) by broadcasting the edges."""
    table = edges.toArrow()
    column_no = table["column_no"].to_numpy()
    edge_values = table["x"].to_numpy()
    bounds = [
        np.unique(edge_values[column_no == column]) for column in range(len(columns))
    ]
    cumulative_counts = (
        CellCounts(reference.withColumn("group_no", lit(0)), columns, 1, borders=bounds)
        .counts[0]
        .cumsum(axis=1)
    )
    preceding_cell_idx = 2 * np.array(
        [
            bounds[column].searchsorted(edge)
            for column, edge in zip(column_no, edge_values)
        ],
        dtype=int,
    )
    table = table.append_column(
        "n_below", pa.array(cumulative_counts[column_no, preceding_cell_idx])
    )
    table = table.append_column("n_total", pa.array(cumulative_counts[column_no, -1]))
    return reference.sparkSession.createDataFrame(table).coalesce(1)


def _rank_edges_by_merge(
    reference: DataFrame, columns: Sequence[str], edges: DataFrame
) -> DataFrame:
    """Add n_below and n_total by merging the edges into the sorted reference values. Scales to any number of edges."""
    values = unpivot_columns(reference, columns).filter("x IS NOT NULL")
    merged = union_by_name(
        [
            values.selectExpr("*", "false AS is_edge"),
            edges.selectExpr("column_no", "x", "true AS is_edge"),
        ]
    )
    has_edge = expr("edges > 0")
    counts = running_counts(
        merged,
        "x",
        {"n": "NOT is_edge", "edges": "is_edge"},
        ["column_no"],
        lambda _: has_edge,
    )
    return edges.join(counts.filter(has_edge), ["column_no", "x"]).withColumn(
        "n_below", expr("n_upto - n")
    )


def _column_ranges(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Return the count (n), minimum (lo) and maximum (hi) of each column's finite values."""
    stats = aggregate(
        unpivot_columns(df, columns),
        ["column_no"],
        "count(x) AS n",
        "min(x) AS lo",
        "max(x) AS hi",
    ).collect()
    return sorted(stats) or [Row(n=0, lo=None, hi=None)] * len(columns)


def _histograms(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    num_bins: int = PSI_BINS,
) -> DataFrame:
    ranges = _column_ranges(
        union_by_name(df.selectExpr(*columns) for df in (reference, current)), columns
    )
    bounds = {
        name: literal_array([row[name] for row in ranges], "double")[col("column_no")]
        for name in ("lo", "hi")
    }
    values = unpivot_datasets(reference, current, columns).withColumns(bounds)
    binned = values.withColumn("bin_no", expr(bin_number("x", num_bins)))
    return aggregate(
        aggregate(binned, ["column_no", "is_current", "bin_no"], "count(*) AS n"),
        ["column_no"],
        *[
            f"sum(IF({condition}, n, 0)) AS {dataset}_n"
            for dataset, condition in DATASET_FILTERS.items()
        ],
        *[
            f"{bin_counts(f'IF({condition}, n, 0)', num_bins)} AS {dataset}_bins"
            for dataset, condition in DATASET_FILTERS.items()
        ],
    ).withColumns(bounds)


def _with_psi(histograms: DataFrame, num_bins: int = PSI_BINS) -> DataFrame:
    """Add psi and status. PSI is 0 when either sample is empty ('error') or all values are equal ('no_variation')."""
    contribution_sql = psi_contribution(
        smoothed_bin_proportion("r", "reference_n", num_bins),
        smoothed_bin_proportion("c", "current_n", num_bins),
    )
    psi_sql = f"aggregate(zip_with(reference_bins, current_bins, (r, c) -> {contribution_sql}), 0D, (a, b) -> a + b)"
    status_sql = f"""CASE WHEN reference_n = 0 OR current_n = 0 THEN 'error' WHEN lo = hi THEN 'no_variation'
        ELSE {psi_status("psi")} END"""
    return histograms.withColumn(
        "psi", expr(f"IF({_COMPARABLE}, {psi_sql}, 0D)")
    ).withColumn("status", expr(status_sql))
