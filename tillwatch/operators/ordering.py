"""Distributed ranks, lags and running totals over ordered data that is too large for one task.

A plain window sends a whole group, or the whole table if ungrouped, to a single task. This module
range-partitions the rows on (group, order) into *slices*, with bounds taken from a sample. Windows run
within each slice, and state from preceding slices comes from a table of at most two rows per slice.
A large group simply spans many slices.

The bounds are sampled once and embedded in the plan as literals, so a row's slice depends only on its
values and is stable across task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    when,
)

from tillwatch.functions.numbers import literal_array
from tillwatch.functions.search import with_count_below
from tillwatch.operators.frames import aggregate, bounded_window
from tillwatch.operators.joins import null_safe_join
from tillwatch.session import parallelism, stored

SLICE = "_slice"

MAX_SLICES = 32_768
MAX_SLICE_ROWS = 2_000_000
MIN_SLICE_ROWS = 2048
SAMPLES_PER_SLICE = 24
MIN_SAMPLE = 4096


class RangePartitionedOrder:
    """A range partitioning of ``df`` in ascending ``order`` (SQL expressions, nulls first) within the groups ``by``.

    ``carry`` lists additional columns that may be passed to ``previous``. ``rows`` is an optional exact or
    estimated row count, which saves a scan. If ``df`` is expensive to compute, pass a cheaper DataFrame with the
    same rows' keys as ``keys_from``; it is sampled and counted instead.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
        rows: int | None = None,
        keys_from: DataFrame | None = None,
    ):
        keys_df = keys_from or df
        rows = keys_df.count() if rows is None else rows
        num_tasks = max(parallelism(df.sparkSession), ceil(rows / MAX_SLICE_ROWS))
        target_slices = max(2, min(num_tasks, rows // MIN_SLICE_ROWS, MAX_SLICES))
        self.by = list(by)
        self._fields = {
            field: f"f{index}"
            for index, field in enumerate(dict.fromkeys([*by, *order, *carry]))
        }
        key_exprs = [f"{field} AS {name}" for field, name in self._fields.items()]
        num_bounds, self._borders = _sample_range_bounds(
            keys_df.selectExpr(*key_exprs), rows, target_slices
        )
        self._slices = num_bounds + 1
        search_args = (
            SLICE,
            F.expr(f"struct({', '.join(key_exprs)})"),
            self._borders,
            num_bounds,
        )
        self.tagged = with_count_below(df, *search_args)
        self._tagged_keys = (
            with_count_below(keys_from, *search_args) if keys_from else self.tagged
        )
        self.window = Window.partitionBy(SLICE, *by).orderBy(*map(F.expr, order))

    def distribute(self, df: DataFrame | None = None) -> DataFrame:
        """Repartition the tagged rows, or a ``df`` derived from them, so that slice ``i`` is in partition ``i``."""
        return (df or self.tagged).repartitionById(self._slices, SLICE)

    def ranked(self, name: str) -> DataFrame:
        """Repartition the rows by slice and add a 1-based row number within each group."""
        slice_counts = self._tagged_keys.groupBy(*self.by, SLICE).count()
        df = self.attach(
            self.distribute(),
            slice_counts,
            {"_before": F.sum("count").over(self.earlier_slices())},
        )
        return df.withColumn(
            name, coalesce("_before", lit(0)) + row_number().over(self.window)
        ).drop("_before")

    def previous(self, column: str) -> Column:
        """Return the value of ``column`` in the group's preceding row. The order must have no ties.

        Each range bound is the actual last row of its slice, so it supplies the lag for the next slice's first row.
        """
        previous_bound = get(self._borders, col(SLICE) - 1)
        bound_value = previous_bound[self._fields[column]]
        for name in self.by:
            bound_value = when(
                col(name).eqNullSafe(previous_bound[self._fields[name]]), bound_value
            )
        return when(
            row_number().over(self.window) > 1, lag(column).over(self.window)
        ).otherwise(bound_value)

    def across_slices(self) -> WindowSpec:
        """Return a window over each group's rows in a per-slice summary, at most MAX_SLICES per group."""
        return bounded_window(SLICE, self.by)

    def earlier_slices(self) -> WindowSpec:
        """Return the ``across_slices`` window restricted to the slices before the current one."""
        return (
            self.across_slices()
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def attach(
        self, df: DataFrame, summary: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Compute ``columns`` on a summary with one row per group and slice, and join them to ``df``.

        They are null for groups contained in one slice. Only a slice's first and last groups can span
        other slices, so at most 2 * MAX_SLICES rows are broadcast regardless of the number of groups.
        """
        join_keys = [*self.by, SLICE]
        spanning_groups = summary.select(
            *join_keys,
            *[column.alias(name) for name, column in columns.items()],
            count("*").over(self.across_slices()).alias("_spanned"),
        )
        spanning_groups = spanning_groups.filter("_spanned > 1").drop("_spanned")
        return null_safe_join(df, broadcast(spanning_groups), join_keys, "left")

    def with_earlier_max(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the maximum of ``column`` over the group's preceding rows. ``df`` must derive from ``distribute``."""
        slice_maxima = aggregate(df, [*self.by, SLICE], f"max({column}) AS _peak")
        df = self.attach(
            df, slice_maxima, {"_peak": F.max("_peak").over(self.earlier_slices())}
        )
        local_max = F.max(column).over(
            self.window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumn(name, greatest("_peak", local_max)).drop("_peak")


def _sample_range_bounds(
    keys_df: DataFrame, rows: int, num_slices: int
) -> tuple[int, Column]:
    """Pick evenly spaced bounds from a size-limited sample, returning their count and a literal array of structs."""
    sample_size = max(SAMPLES_PER_SLICE * num_slices, min(MIN_SAMPLE, rows // 8))
    sample = keys_df.sample(min(1.0, sample_size / max(rows, 1)), seed=0).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in keys_df.columns], null_placement="at_start"
    )
    indices = np.unique(np.arange(1, num_slices) * len(sample) // num_slices)
    bounds = sample.take(indices[indices < len(sample)]).to_pylist()
    return len(bounds), sort_array(literal_array(bounds, keys_df.schema.simpleString()))


def with_rank(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    by: Sequence[str] = (),
    rows: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. The result is sorted both across and within partitions."""
    return (
        RangePartitionedOrder(df, order, by, rows=rows, keys_from=keys_from)
        .ranked(name)
        .drop(SLICE)
    )


def with_previous(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    name: str,
    by: Sequence[str] = (),
    rows: int | None = None,
    rank: str | None = None,
) -> DataFrame:
    """Add the value of ``column`` in each group's preceding row. The order must have no ties.

    If ``rank`` is given, also add a row number column with that name, reusing the same shuffle.
    """
    ordering = RangePartitionedOrder(df, order, by, carry=[column], rows=rows)
    partitioned = ordering.ranked(rank) if rank else ordering.distribute()
    return partitioned.withColumn(name, ordering.previous(column)).drop(SLICE)


def with_running_sums(
    df: DataFrame, order: Sequence[str], sums: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Add a running sum within each group for each named non-null expression. The order must have no ties.

    Each slice's offset is exactly the previous slice's final sum, so rounding cannot make a running sum decrease.
    """
    ordering = RangePartitionedOrder(df, order, by)
    running_window = ordering.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = {
        name: F.sum(F.expr(expr)).over(running_window) for name, expr in sums.items()
    }
    local_df = stored(
        ordering.distribute().withColumns(
            local_sums | {"_place": row_number().over(ordering.window)}
        )
    )
    slice_totals = aggregate(
        local_df, [*by, SLICE], *[f"max_by({name}, _place) AS {name}" for name in sums]
    )
    offsets = {
        f"_{name}_before": F.sum(name).over(ordering.earlier_slices()) for name in sums
    }
    global_sums = {
        name: F.expr(f"coalesce(_{name}_before, 0) + {name}") for name in sums
    }
    return (
        ordering.attach(local_df, slice_totals, offsets)
        .withColumns(global_sums)
        .drop(SLICE, "_place", *offsets)
    )


def running_counts(
    df: DataFrame,
    value_column: str,
    counts: Mapping[str, str],
    by: Sequence[str] = (),
    keep: Callable[[WindowSpec], Column] | None = None,
    rows: int | None = None,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group and distinct ``value_column``, with three columns per named condition in ``counts``.

    ``<name>`` counts the rows at the value that meet the condition, ``<name>_upto`` those at or below it,
    and ``<name>_total`` those in the whole group. Equal values are aggregated before the shuffle.
    Each row contributes ``weight`` to the counts.

    ``keep`` is a predicate that prunes slices when only a few values are needed. It is evaluated on a per-slice
    summary with the same three columns, and receives a window over the group's slices. Rows in pruned slices
    are counted but neither shuffled nor returned.
    """
    ordering = RangePartitionedOrder(df, [value_column], by, rows=rows)
    count_exprs = [
        f"sum(IF({condition}, {weight}, 0)) AS {name}"
        for name, condition in counts.items()
    ]
    window = ordering.across_slices()
    summary = _with_window_sums(
        aggregate(ordering.tagged, [*by, SLICE], *count_exprs),
        counts,
        window.orderBy(SLICE),
    )
    slice_stats = {
        f"_{name}_before": F.expr(f"{name}_upto - {name}") for name in counts
    }
    slice_stats |= {f"_{name}_total": col(f"{name}_total") for name in counts}
    flagged = ordering.attach(
        ordering.tagged,
        summary,
        slice_stats | {"_keep": keep(window) if keep else lit(True)},
    )
    value_counts = aggregate(
        flagged.filter("_keep IS NOT false"),
        [SLICE, *by, value_column, *slice_stats],
        *count_exprs,
    )
    return _with_window_sums(
        ordering.distribute(value_counts), counts, ordering.window
    ).selectExpr(
        *by,
        value_column,
        *counts,
        *[
            f"{name}_upto + coalesce(_{name}_before, 0) AS {name}_upto"
            for name in counts
        ],
        *[f"coalesce(_{name}_total, {name}_total) AS {name}_total" for name in counts],
    )


def _with_window_sums(
    df: DataFrame, names: Sequence[str], window: WindowSpec
) -> DataFrame:
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for name in names
            for suffix, frame in frames.items()
        }
    )
