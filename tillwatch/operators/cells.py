"""Exact order statistics for many columns at once, without a global sort.

Sampled boundaries bucket each column into *cells*: one per boundary value and one per interval between boundaries.
The first pass counts the values per cell, which answers most queries and identifies the few intervals whose
individual values are needed. A second pass shuffles only those values, packed into arrays. Frequent values become
boundaries, so they are never shuffled.

Tasks process the table's columns directly with NumPy, which is far cheaper than unpivoting to one Spark row per value.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from math import ceil, isqrt, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.functions.vectors import to_matrix, to_double_array
from tillwatch.session import parallelism

# Together these limit the collected and broadcast data to at most 18 MB per group for 34 columns.
MAX_BORDERS = 32_768
MAX_GROUPS = 16

PART_VALUES = 500_000
_SAMPLES_PER_BORDER = 6
_BATCHES_PER_CHUNK = 16

# The numbers of tasks and cells both grow with the table, so shuffle counts in blocks rather than one row per cell.
_BLOCK_CELLS = 256
_BLOCKS = "block bigint, counts array<bigint>"


class CellPartition(NamedTuple):
    """All values from a range of selected cells in one column, sorted ascending, with their groups and cells.

    ``upto`` holds the inclusive cumulative count for each group and each cell of the column.
    """

    column: int
    values: np.ndarray
    groups: np.ndarray
    cells: np.ndarray
    upto: np.ndarray


class CellCounts:
    """Histogram of finite values, with ``counts`` per group, column and cell. Odd cells are boundaries, even ones intervals.

    ``df`` must contain ``columns`` and a zero-based group_no. ``rows`` is its row count, if known. ``borders`` holds
    the sorted, distinct boundaries of each column and is sampled from the data if omitted.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        num_groups: int,
        rows: int | None = None,
        borders: Sequence[np.ndarray] | None = None,
    ):
        if num_groups > MAX_GROUPS:
            raise ValueError(
                f"Count at most {MAX_GROUPS} groups at a time, not {num_groups}"
            )
        numeric_df = df.selectExpr(
            "int(group_no) AS group_no",
            *[f"double({name}) AS {name}" for name in columns],
        )
        self.borders = borders or _sample_boundaries(
            numeric_df, df.count() if rows is None else rows
        )
        # Spark transfers one array per row to Python in about half the time it takes for separate columns.
        self._table = numeric_df.selectExpr(
            "group_no", f"CAST({to_double_array(columns)} AS array<double>) AS vector"
        )
        self._shared_borders = borders_bc = df.sparkSession.sparkContext.broadcast(
            self.borders
        )
        shape = (
            num_groups,
            len(columns),
            2 * max(map(len, self.borders), default=0) + 1,
        )
        blocks_shape = (ceil(prod(shape) / _BLOCK_CELLS), _BLOCK_CELLS)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_counts = np.zeros(blocks_shape, dtype=np.int64)
            counts = _reshape_to_cells(block_counts, shape)
            for group, column, _, cells in _iter_bucketed_values(
                batches, borders_bc.value
            ):
                counts[group, column] += np.bincount(cells, minlength=shape[2])
            yield _encode_nonempty_blocks(block_counts)

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _encode_nonempty_blocks(_sum_blocks(batches, blocks_shape))

        totals = (
            self._table.mapInArrow(count_partition, _BLOCKS)
            .repartition("block")
            .mapInArrow(merge_counts, _BLOCKS)
            .toArrow()
        )
        self.counts = _reshape_to_cells(
            _sum_blocks(totals.to_batches(), blocks_shape), shape
        )

    def inspect(
        self,
        cell_mask: np.ndarray,
        func: Callable[[CellPartition], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Partition the intervals selected by ``cell_mask`` (per column and cell) and apply ``func`` to each partition."""
        spark = self._table.sparkSession
        borders_bc = self._shared_borders
        selected_counts = self.counts.sum(axis=0) * cell_mask
        partition_by_cell = np.where(
            cell_mask, selected_counts.cumsum(axis=1) // PART_VALUES, -1
        ).astype(np.int32)
        partitions_bc, cum_counts_bc = map(
            spark.sparkContext.broadcast,
            (partition_by_cell, self.counts.cumsum(axis=2)),
        )

        def pack_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group, column, values, cells in _iter_bucketed_values(
                batches, borders_bc.value
            ):
                partition_ids = partitions_bc.value[column, cells]
                values = values[partition_ids >= 0]
                partition_ids = partition_ids[partition_ids >= 0]
                unique_ids, offsets = np.unique(partition_ids, return_index=True)
                packed = pa.ListArray.from_arrays(
                    np.append(offsets, len(partition_ids)).astype(np.int32), values
                )
                keys = {
                    "column_no": np.full_like(unique_ids, column),
                    "group_no": np.full_like(unique_ids, group),
                }
                yield pa.record_batch(keys | {"part": unique_ids, "values": packed})

        def process_partition(table: pa.Table) -> pa.Table:
            column = table["column_no"][0].as_py()
            packed = table["values"].combine_chunks()
            values = packed.flatten().to_numpy()
            groups = np.repeat(
                table["group_no"].to_numpy(), packed.value_lengths().to_numpy()
            )
            order = np.argsort(values)
            cells = _assign_cells(values[order], borders_bc.value[column])
            return func(
                CellPartition(
                    column,
                    values[order],
                    groups[order],
                    cells,
                    cum_counts_bc.value[:, column],
                )
            )

        full_partitions = int(selected_counts.sum()) // PART_VALUES
        num_tasks = max(
            min(full_partitions + 2, parallelism(spark)), full_partitions // 100
        )
        packed_df = self._table.mapInArrow(
            pack_values, "column_no int, group_no int, part int, values array<double>"
        )
        return (
            packed_df.repartition(num_tasks, "column_no", "part")
            .groupBy("column_no", "part")
            .applyInArrow(process_partition, schema)
        )

    def quantiles(self, levels: Sequence[float]) -> np.ndarray:
        """Return linearly interpolated quantiles per group, column and level, or NaN where there are no values."""
        cum_counts = self.counts.cumsum(axis=2)
        positions = (cum_counts[:, :, -1:] - 1) * np.array(levels)
        ranks = np.concatenate(
            [np.floor(positions), np.ceil(positions)], axis=2
        ).astype(np.int64)
        order_stats = np.full(ranks.shape, np.nan)
        cell_mask = np.zeros(cum_counts.shape[1:], dtype=bool)
        for group, column in zip(*np.nonzero(cum_counts[:, :, -1])):
            for rank_index, cell in enumerate(
                np.searchsorted(
                    cum_counts[group, column], ranks[group, column], side="right"
                )
            ):
                if cell % 2:
                    order_stats[group, column, rank_index] = self.borders[column][
                        cell // 2
                    ]
                else:
                    cell_mask[column, cell] = True

        def select_by_rank(partition: CellPartition) -> pa.Table:
            flat_indices, selected_values = [], []
            for group, target_ranks in enumerate(ranks[:, partition.column]):
                values = partition.values[partition.groups == group]
                cells = partition.cells[partition.groups == group]
                value_ranks = (
                    partition.upto[group, cells]
                    - np.searchsorted(cells, cells, side="right")
                    + np.arange(len(cells))
                )
                matches = np.flatnonzero(np.isin(target_ranks, value_ranks))
                flat_indices.append(
                    np.ravel_multi_index((group, partition.column, 0), ranks.shape)
                    + matches
                )
                selected_values.append(
                    values[np.searchsorted(value_ranks, target_ranks[matches])]
                )
            return pa.table(
                {
                    "slot": np.concatenate(flat_indices),
                    "x": np.concatenate(selected_values),
                }
            )

        if cell_mask.any():
            interval_stats = self.inspect(
                cell_mask, select_by_rank, "slot bigint, x double"
            ).toArrow()
            order_stats.flat[interval_stats["slot"].to_numpy()] = interval_stats[
                "x"
            ].to_numpy()
        low, high = np.split(order_stats, 2, axis=2)
        return low + (high - low) * (positions - np.floor(positions))


def _sample_boundaries(df: DataFrame, rows: int) -> list[np.ndarray]:
    target_count = min(isqrt(rows) + 1, MAX_BORDERS)
    sample = df.sample(
        min(1.0, _SAMPLES_PER_BORDER * target_count / max(rows, 1)), seed=0
    ).toArrow()
    sorted_columns = [
        _sorted_finite(column.to_numpy()) for column in sample.columns[1:]
    ]
    return [
        np.unique(values[:: len(values) // target_count + 1])
        for values in sorted_columns
    ]


def _reshape_to_cells(block_counts: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Return a view of the block counts indexed by group, column and cell."""
    return block_counts.ravel()[: prod(shape)].reshape(shape)


def _encode_nonempty_blocks(block_counts: np.ndarray) -> pa.RecordBatch:
    block_ids = np.flatnonzero(block_counts.any(axis=1))
    offsets = np.arange(len(block_ids) + 1, dtype=np.int32) * block_counts.shape[1]
    return pa.record_batch(
        {
            "block": block_ids,
            "counts": pa.ListArray.from_arrays(
                offsets, block_counts[block_ids].ravel()
            ),
        }
    )


def _sum_blocks(
    batches: Iterable[pa.RecordBatch], blocks_shape: tuple[int, int]
) -> np.ndarray:
    block_counts = np.zeros(blocks_shape, dtype=np.int64)
    for batch in batches:
        np.add.at(
            block_counts,
            batch["block"].to_numpy(),
            to_matrix(batch["counts"], blocks_shape[1]),
        )
    return block_counts


def _iter_bucketed_values(
    batches: Iterator[pa.RecordBatch], borders: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield (group, column index, sorted finite values, cell indices) for each chunk of rows, group and column."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        groups = np.concatenate(
            [batch["group_no"].to_numpy(zero_copy_only=False) for batch in chunk]
        )
        columns = np.empty((len(borders), len(groups)))
        np.concatenate(
            [to_matrix(batch["vector"], len(borders)).T for batch in chunk],
            axis=1,
            out=columns,
        )
        for group in np.unique(groups):
            group_mask = groups == group
            for column_index, column in enumerate(columns):
                values = _sorted_finite(column[group_mask])
                yield group, column_index, values, _assign_cells(
                    values, borders[column_index]
                )


def _sorted_finite(values: np.ndarray) -> np.ndarray:
    return np.sort(values[np.isfinite(values)])


def _assign_cells(sorted_values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    offsets = np.column_stack(
        [np.searchsorted(sorted_values, borders, side) for side in ("left", "right")]
    ).ravel()
    return np.repeat(
        np.arange(len(offsets) + 1),
        np.diff(offsets, prepend=0, append=len(sorted_values)),
    )
