"""Helpers for splitting and coalescing a task's Arrow batches into bounded-size chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[list[np.ndarray]]:
    """Buffer numeric batches until they reach ``rows`` rows or the input ends, then yield them as NumPy columns."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield [
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ]
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Group non-null texts into slices of about ``target_bytes`` bytes without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n non-null string or binary values, and their n + 1 boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array by splitting a flat array at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def explode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item ``i`` into ``counts[i]`` elements and return each one's parent index and position in that parent."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(counts)[parent_indices],
    )
