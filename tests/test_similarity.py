"""Tests for scoring a batch of queries against candidates within a single task."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import measure_peak_memory
from vecmill.functions.matrices import unit_rows
from vecmill.functions.similarity import QueryBatch


@pytest.mark.parametrize("groups", [1, 40])
def test_top_k_search_uses_bounded_memory(groups):
    query_vectors, candidate_vectors = (
        np.random.default_rng(0).normal(size=(2, 2000, 16)).astype(np.float32)
    )
    queries = pa.table(
        {"query_id": np.arange(2000), "groups": [list(range(groups))] * 2000}
    )
    candidates = pa.table({"id": np.arange(2000), "group": np.arange(2000) % groups})
    hits, peak_bytes = measure_peak_memory(
        lambda: QueryBatch(queries, query_vectors).best_hits(
            candidates, candidate_vectors, ["id"], 10
        )
    )
    cosines = (unit_rows(query_vectors) @ unit_rows(candidate_vectors).T).round(9)
    assert (
        hits["id"].to_pylist()
        == np.argsort(-cosines, kind="stable")[:, :10].ravel().tolist()
    )
    assert peak_bytes < 20 << 20
