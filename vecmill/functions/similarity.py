"""Executor-side nearest-neighbour search within a single batch."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecmill.functions.matrices import chunk_indices, group_indices_by_value, unit_rows

# Round cosine similarities so that the ranking of tied hits does not depend on floating-point summation order.
COSINE_DECIMALS = 9
MAX_HITS_PER_BATCH = 1 << 16

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class QueryBatch:
    """A batch of query vectors, each with a ``query_id`` and the ``groups`` to search."""

    def __init__(self, queries: pa.Table, matrix: np.ndarray):
        groups = queries["groups"].combine_chunks()
        query_idx = pc.list_parent_indices(groups).to_numpy()
        self._askers = {
            group: query_idx[indices]
            for group, indices in group_indices_by_value(groups.flatten().to_numpy())
        }
        self._ids = queries["query_id"]
        self._matrix = matrix

    def best_hits(
        self,
        candidates: pa.Table,
        matrix: np.ndarray,
        key_columns: Sequence[str],
        k: int,
    ) -> pa.Table:
        """Return ``key_columns``, ``query_id`` and ``cosine`` for each query's ``k`` nearest candidates in its groups.

        Candidates are deduplicated by ``group`` and key. Ties are broken by ascending key.
        """
        indexed = candidates.select([*key_columns, "group"]).append_column(
            "_row", pa.array(np.arange(len(candidates)))
        )
        deduplicated = indexed.group_by(
            [*key_columns, "group"], use_threads=False
        ).aggregate([("_row", "min")])
        deduplicated = deduplicated.sort_by(
            [(name, "ascending") for name in key_columns]
        )

        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        merged_count = 0
        pending_count = 0
        for part in self._compare(
            deduplicated["group"].to_numpy(),
            matrix,
            deduplicated["_row_min"].to_numpy(),
            k,
        ):
            parts.append(part)
            pending_count += len(part[0])
            if pending_count > max(merged_count, MAX_HITS_PER_BATCH):
                parts = [_merge_top_k(parts, k)]
                merged_count, pending_count = len(parts[0][0]), 0
        query_idx, candidate_idx, cosines = _merge_top_k(parts, k)
        hits = deduplicated.select(key_columns).take(candidate_idx)
        return hits.append_column("query_id", self._ids.take(query_idx)).append_column(
            "cosine", pa.array(cosines)
        )

    def _compare(
        self, groups: np.ndarray, matrix: np.ndarray, row_idx: np.ndarray, k: int
    ) -> Iterator[ScoredPairs]:
        """Yield top-k hits per pair of query and candidate chunks in a group. Only these chunks are cast to float64."""
        for group, member_idx in group_indices_by_value(groups):
            if group not in self._askers:
                continue
            for candidate_chunk in chunk_indices(member_idx):
                unit_vectors = unit_rows(matrix[row_idx[candidate_chunk]])
                for query_chunk in chunk_indices(self._askers[group]):
                    query_idx, candidate_idx, cosines = _find_nearest_neighbours(
                        unit_rows(self._matrix[query_chunk]), unit_vectors, k
                    )
                    yield query_chunk[query_idx], candidate_chunk[
                        candidate_idx
                    ], cosines


def _find_nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> ScoredPairs:
    """Return the row indices and cosines of each query's ``k`` nearest candidates. Inputs must be L2-normalized."""
    cosines = queries @ candidates.T
    kth_idx = -min(k, len(candidates))
    kth_best = np.partition(cosines, kth_idx, axis=1)[:, [kth_idx]]
    query_idx, candidate_idx = np.nonzero(cosines >= kth_best - 10.0**-COSINE_DECIMALS)
    return _top_k_per_query(
        query_idx,
        candidate_idx,
        cosines[query_idx, candidate_idx].round(COSINE_DECIMALS),
        k,
    )


def _merge_top_k(parts: Sequence[ScoredPairs], k: int) -> ScoredPairs:
    return _top_k_per_query(*map(np.concatenate, zip(*parts, strict=True)), k)


def _top_k_per_query(
    query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray, k: int
) -> ScoredPairs:
    """Keep each query's top ``k`` hits by cosine similarity, breaking ties by lowest candidate index."""
    order = np.lexsort((candidate_idx, -cosines, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k_idx = order[ranks < k]
    return query_idx[top_k_idx], candidate_idx[top_k_idx], cosines[top_k_idx]
