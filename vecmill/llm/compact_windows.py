"""Compact windows: all subsequences of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each token is the minimum of the range that its subtree covers. Every
subsequence of that range that contains the token has the same min-hash, so one window represents all of them. A text
of ``n`` tokens has only about ``2 n / width`` windows that are at least ``width`` tokens wide.
"""

from typing import NamedTuple

import numpy as np

from vecmill.llm.arrays import concat_ranges, find_run_offsets
from vecmill.llm.words import mix64

_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Small enough for a batch of hashes to stay in the CPU cache across all passes.
_TOKENS_PER_BATCH = 1 << 14


class Windows(NamedTuple):
    """Compact windows. Every subsequence of ``[left, right)`` that contains ``centre`` has the min-hash ``hash``."""

    hash: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of start positions for each window's subsequences of ``width`` tokens."""
        return (
            np.maximum(self.left, self.centre - width + 1),
            np.minimum(self.centre, self.right - width) + 1,
        )


def compact_windows(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, functions: int
) -> Windows:
    """Return the windows of at least ``width`` tokens for each hash function, ordered by position.

    Text ``i`` consists of the unsigned 64-bit ``tokens[starts[i]:ends[i]]``. Ties between equal tokens are broken by
    position: the earlier token is the smaller.
    """
    is_long_enough = ends - starts >= width
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]
    is_start = np.zeros(len(tokens), bool)
    is_start[concat_ranges(starts, ends - width + 1)] = True
    windows = []
    for seed in mix64(np.arange(1, functions + 1, dtype=np.uint64)):
        roots = _find_wide_subtree_roots(tokens, seed, is_start, width)
        centres = (roots & _POSITION_MASK).astype(np.int64)
        text_indices = np.searchsorted(starts, centres, "right") - 1
        prev_smaller, next_smaller = _bounding_ancestors(
            roots, reach=int(np.bincount(text_indices).max(initial=0))
        )
        left = np.maximum(
            np.append(centres, -1)[prev_smaller] + 1, starts[text_indices]
        )
        right = np.minimum(
            np.append(centres, len(tokens))[next_smaller], ends[text_indices]
        )
        windows.append((mix64(tokens[centres] ^ seed), left, centres, right))
    return Windows(*map(np.concatenate, zip(*windows)))


def _find_wide_subtree_roots(
    tokens: np.ndarray, seed: np.uint64, is_start: np.ndarray, width: int
) -> np.ndarray:
    """Return the roots of subtrees at least ``width`` wide, each packed as its upper 32 hash bits and its position.

    These subtrees form the top of the tree, and each root is the minimum of some sliding window of ``width`` tokens.
    """
    root_batches = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(tokens) - width + 1, _TOKENS_PER_BATCH):
        hashes = mix64(
            tokens[batch_start : batch_start + _TOKENS_PER_BATCH + width - 1] ^ seed
        )
        positions = np.arange(batch_start, batch_start + len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(hashes & ~_POSITION_MASK | positions, width)
        minima = minima[is_start[batch_start : batch_start + len(minima)]]
        root_batches.append(minima[find_run_offsets(minima)[:-1]])
    roots = np.concatenate(root_batches)
    return roots[find_run_offsets(roots)[:-1]]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _bounding_ancestors(
    values: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ancestors left and right of each subtree in the Cartesian tree of different values.

    They are the nearest smaller values. Where there is none within ``reach`` nodes, the place given is farther away
    than that, or just outside ``values``.
    """
    return (
        _find_previous_smaller(values, reach),
        len(values) - 1 - _find_previous_smaller(values[::-1], reach)[::-1],
    )


def _find_previous_smaller(values: np.ndarray, reach: int) -> np.ndarray:
    """Find the index of each previous smaller value by vectorised binary lifting. A leading zero acts as a sentinel."""
    sparse_table = [np.insert(values, 0, 0)]
    for level in range(reach.bit_length() - 1):
        prev_level, step = sparse_table[-1], 1 << level
        sparse_table.append(
            np.concatenate(
                (prev_level[:step], np.minimum(prev_level[:-step], prev_level[step:]))
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        indices -= (sparse_table[level][indices] > values) * (1 << level)
    return indices - 1
