"""A word-level suffix array over one shard of training text, queried with all test suffixes in a single batch."""

import numpy as np

from vecmill.llm.arrays import run_start_indices, find_run_offsets

# Never matches any symbol, including itself. Terminates each text and replaces words that cannot match.
SENTINEL = -1


class SuffixOrder:
    """Ranks all suffixes of ``symbols`` by prefix doubling. The last symbol must be ``SENTINEL``.

    The ranks from every round are retained, so comparing two suffixes takes only a logarithmic number of steps.
    """

    def __init__(self, symbols: np.ndarray):
        tied = np.flatnonzero(symbols != SENTINEL)
        keys = symbols[tied].astype(np.int64)
        rank = np.zeros(len(symbols), np.int32)
        rank[symbols == SENTINEL] = np.arange(len(tied), len(symbols))
        self._ranks = []
        while True:
            order = np.argsort(keys)
            tied, run_lengths = tied[order], np.diff(
                runs := find_run_offsets(keys[order])
            )
            rank[tied] += np.repeat(runs[:-1], run_lengths) - run_start_indices(
                rank[tied]
            )
            self._ranks.append(rank.copy())
            tied = tied[np.repeat(run_lengths > 1, run_lengths)]
            if not len(tied):
                break
            keys = (
                rank[tied].astype(np.int64) << 32
                | rank[tied + (1 << len(self._ranks) - 1)]
            )
        self.rank = rank

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffixes."""
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        return length


class SuffixArray:
    """A sorted subset of suffixes, stored as ``positions`` and queried with other suffixes from the same ``order``."""

    def __init__(self, order: SuffixOrder, positions: np.ndarray):
        self._order = order
        positions_by_rank = np.full(len(order.rank), -1)
        positions_by_rank[order.rank[positions]] = positions
        self._ranks = np.flatnonzero(positions_by_rank >= 0)
        self.positions = positions_by_rank[self._ranks]

    def longest_matches(self, queries: np.ndarray) -> np.ndarray:
        """Return each query suffix's longest matching prefix length by checking both sides of its insertion point."""
        if not len(self.positions):
            return np.zeros(len(queries), np.int64)
        insert_at = self._places(queries)
        before, after = (
            self.positions.take(indices, mode="clip")
            for indices in (insert_at - 1, insert_at)
        )
        return np.maximum(
            self._order.common_length(before, queries),
            self._order.common_length(after, queries),
        )

    def occurrences(
        self, queries: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ``positions`` matching the first ``lengths`` symbols of each query suffix."""
        insert_at = self._places(queries)
        return (
            self._bisect(
                queries, lengths, np.zeros_like(insert_at), insert_at, matching=True
            ),
            self._bisect(
                queries,
                lengths,
                insert_at,
                np.full_like(insert_at, len(self.positions)),
                matching=False,
            ),
        )

    def _places(self, queries: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._ranks, self._order.rank[queries])

    def _bisect(
        self,
        queries: np.ndarray,
        lengths: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        matching: bool,
    ) -> np.ndarray:
        """Binary search ``[low, high)`` for the first suffix whose prefix match result equals ``matching``."""
        while (active := low < high).any():
            middle = (low + high) // 2
            lcp_lengths = self._order.common_length(
                self.positions.take(middle, mode="clip"), queries
            )
            found = (lcp_lengths >= lengths) == matching
            low = np.where(active & ~found, middle + 1, low)
            high = np.where(found, middle, high)
        return low
