"""Executor-side conversions between Arrow vector batches and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_ROWS = 512


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View non-null, equal-length vectors as a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    elements = vectors.flatten().to_numpy()
    return elements.reshape(len(vectors), len(elements) // max(len(vectors), 1))


def to_list_array(
    elements: np.ndarray | pa.Array,
    lengths: np.ndarray,
    nulls: np.ndarray | None = None,
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, elements, mask=None if nulls is None else pa.array(nulls)
    )


def from_matrix(matrix: np.ndarray, present: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to vectors. Given a ``present`` mask, rows fill its true positions and the rest are null."""
    num_rows, dim = matrix.shape
    if present is None:
        return to_list_array(matrix.ravel(), np.full(num_rows, dim))
    return to_list_array(matrix.ravel(), present * dim, nulls=~present)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.sqrt(np.vecdot(matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1)[:, None]
    return matrix


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct_values, starts = np.unique(values[order], return_index=True)
    return zip(distinct_values.tolist(), np.split(order, starts)[1:], strict=True)


def iter_tile_slices(
    num_rows: int, num_columns: int, max_elements: int = 1 << 22
) -> Iterator[slice]:
    """Yield row slices that bound the size of an intermediate matrix with ``num_columns`` columns."""
    step = max(max_elements // max(num_columns, 1), 1)
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def chunk_indices(indices: np.ndarray) -> Iterator[np.ndarray]:
    """Split row indices into chunks to bound the memory used by vector copies, regardless of batch size."""
    return (
        indices[start : start + CHUNK_ROWS]
        for start in range(0, len(indices), CHUNK_ROWS)
    )
