"""Utilities for ragged arrays: many short sequences stored flat, with sequence ``i`` at ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)``."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values."""
    run_offsets = find_run_offsets(*columns)
    return np.repeat(run_offsets[:-1], np.diff(run_offsets))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the zero-based dense rank of each signed 64-bit hash, and the number of distinct hashes.

    ``np.sort`` is much faster than ``np.argsort``, so each index is packed into the low bits of its hash. A second
    sort, over nearly sorted data, resolves the few hashes that collide in the remaining bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_new = sorted_hashes[1:] != sorted_hashes[:-1]
    codes = np.zeros(len(hashes), np.int64)
    codes[order[1:]] = np.cumsum(is_new)
    return codes, np.count_nonzero(is_new) + (len(hashes) > 0)


def interval_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TimeMajorLayout:
    """Time-major layout for vectorising a recurrence across sequences: all first elements, then all second ones, etc.

    ``order`` is the permutation into this layout and ``inverse`` undoes it. ``steps`` holds a pair of slices into the
    layout for each time step after the first: the predecessors of that step's elements, and the elements themselves.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        positions = offsets_to_segment_ids(step_offsets)
        indices = np.arange(step_offsets[-1])
        self.order = (
            offsets[np.argsort(-lengths, kind="stable")][
                indices - step_offsets[positions]
            ]
            + positions
        )
        self.inverse = np.empty_like(indices)
        self.inverse[self.order] = indices
        bounds = step_offsets.tolist()
        self.steps = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for prev_start, start, stop in zip(bounds, bounds[1:], bounds[2:])
        ]
