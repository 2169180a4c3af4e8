"""Averaging vectors inside a task."""

import numpy as np
import pyarrow as pa

from tests.helpers import measure_peak_memory
from vecmill.functions.matrices import from_matrix, to_matrix
from vecmill.operators.vector_sums import _average_batches


def test_averaging_never_copies_a_whole_batch():
    matrix = np.random.default_rng(0).random((10_000, 768), np.float32)
    labels = np.arange(10_000) // 4000
    sizes = np.arange(10_000) % 3 + 1
    batch = pa.record_batch(
        {"label": labels, "size": sizes, "vector": from_matrix(matrix)}
    )
    batches = iter([batch[:7000], batch[7000:]])
    [means], peak = measure_peak_memory(
        lambda: list(_average_batches(batches, ["label"], np.asarray))
    )
    expected = [
        np.average(matrix[labels == label], 0, sizes[labels == label])
        for label in range(3)
    ]
    np.testing.assert_allclose(to_matrix(means["mean"]), expected, rtol=1e-12)
    assert means["size"].to_pylist() == np.bincount(labels, sizes).tolist()
    assert peak < matrix.nbytes / 2
