"""Feature vector conversions between Spark columns, Arrow and NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_double_array(columns: Sequence[str]) -> str:
    """Return SQL that combines the columns into an array of doubles."""
    return f"array({', '.join(f'double({name})' for name in columns)})"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to a binary value, which Spark transfers much faster than an array."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, dtype=np.float64).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, buffer]
    ).cast("binary")


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Deserialize the output of ``pack_vectors`` into a matrix."""
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    if len(combined) == 0:
        return np.empty((0, dim))
    fixed_binary = combined.cast(pa.binary(8 * dim))
    values = np.frombuffer(
        fixed_binary.buffers()[1],
        np.float64,
        len(fixed_binary) * dim,
        fixed_binary.offset * 8 * dim,
    )
    return values.reshape(-1, dim)
