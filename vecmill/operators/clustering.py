"""K-means clustering over a DataFrame with ``id`` and ``vector`` columns.

Centres are initialised from the full dataset with k-means||. Each iteration runs on the executors as matrix
multiplications and shuffles only a sum and a count per centre.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from vecmill.functions.matrices import (
    from_matrix,
    group_indices_by_value,
    iter_tile_slices,
    to_matrix,
)
from vecmill.functions.vectors import DIM
from vecmill.operators.vector_sums import sum_summaries

_SAMPLES_PER_CENTRE = 8
_SAMPLING_ROUNDS = 2
_INIT_RESTARTS = 5
_INIT_ITERATIONS = 8


def lot(seed: int = 0) -> Column:
    """Return a pseudo-random number in [0, 1] derived from ``id`` and ``seed``, independent of partitioning."""
    return xxhash64("id", lit(seed)) / 2.0**64 + 0.5


def squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each row to each centre."""
    return np.maximum(
        np.vecdot(matrix, matrix)[:, None]
        - 2 * (matrix @ centres.T)
        + np.vecdot(centres, centres),
        0,
    )


def nearest_centres(
    matrix: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it, computed in the centres' dtype."""
    labels = np.empty(len(matrix), np.int32)
    distances = np.empty(len(matrix))
    for tile in iter_tile_slices(len(matrix), len(centres)):
        tile_distances = squared_distances(
            matrix[tile].astype(centres.dtype, copy=False), centres
        )
        labels[tile], distances[tile] = tile_distances.argmin(
            axis=1
        ), tile_distances.min(axis=1)
    return labels, distances


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Vectors are assigned to the nearest of ``centres``; ``means`` and ``sizes`` are per cluster."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    @property
    def gain(self) -> float:
        """The reduction in cost (sum of squared distances) from moving the centres to the cluster means."""
        return float(self.sizes @ np.square(self.means - self.centres).sum(axis=1))

    def assign(self, vectors_df: DataFrame) -> DataFrame:
        """Return ``id``, ``cluster_id`` and the ``squared_distance`` to the cluster mean."""

        @arrow_udf("cluster_id int, squared_distance double")
        def assign_batch(batch: pa.Array) -> pa.Array:
            matrix = to_matrix(batch)
            labels, _ = nearest_centres(matrix, self.centres)
            distances = np.square(matrix - self.means[labels]).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels, distances], ["cluster_id", "squared_distance"]
            )

        return vectors_df.select("id", assign_batch("vector").alias("place")).select(
            "id", "place.*"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``cluster_id``, ``size`` and the mean as ``centre`` for each cluster."""
        cluster_ids = np.arange(len(self.means), dtype=np.int32)
        clusters = pa.table(
            {
                "cluster_id": cluster_ids,
                "size": self.sizes,
                "centre": from_matrix(self.means),
            }
        )
        return spark.createDataFrame(clusters)


def fit_clusters(
    vectors_df: DataFrame,
    k: int,
    dim: int = DIM,
    max_iterations: int = 20,
    tolerance: float = 0.005,
) -> Clustering:
    """Fit ``k`` clusters, capped at the number of distinct vectors. ``vectors_df`` is scanned multiple times.

    Lloyd's algorithm converges when updating the centres would give a relative cost reduction of at most ``tolerance``.
    """
    candidates = _run_lloyd_iteration(vectors_df, np.zeros((1, dim)))
    if not candidates.sizes.any():
        return candidates
    for seed in range(_SAMPLING_ROUNDS):
        candidates = _run_lloyd_iteration(
            vectors_df,
            _sample_candidate_centres(
                vectors_df, candidates, k * _SAMPLES_PER_CENTRE, seed
            ),
        )
    non_empty = candidates.sizes > 0
    centres = _select_initial_centres(
        candidates.means[non_empty], candidates.sizes[non_empty], k
    )
    for _ in range(max_iterations):
        clustering = _run_lloyd_iteration(vectors_df, centres)
        if clustering.gain <= tolerance * clustering.cost:
            break
        centres = clustering.means
    return clustering


def _run_lloyd_iteration(vectors_df: DataFrame, centres: np.ndarray) -> Clustering:
    def summarize_batch(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _cluster_totals(matrix, np.ones(len(matrix)), centres)

    return _clustering_from_totals(
        centres,
        sum_summaries(
            vectors_df, summarize_batch, (len(centres), centres.shape[1] + 2)
        ),
    )


def _cluster_totals(
    matrix: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cluster IDs and their weighted totals: vector sum, count and sum of squared distances."""
    labels, distances = nearest_centres(matrix, centres)
    cluster_ids, totals = [], []
    for cluster_id, indices in group_indices_by_value(labels):
        row_weights = weights[indices]
        cluster_ids.append(cluster_id)
        totals.append(
            np.append(
                row_weights @ matrix[indices],
                [row_weights.sum(), row_weights @ distances[indices]],
            )
        )
    return np.array(cluster_ids), np.array(totals)


def _clustering_from_totals(centres: np.ndarray, totals: np.ndarray) -> Clustering:
    sums, sizes = totals[:, :-2], totals[:, [-2]]
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(
        centres.dtype
    )
    return Clustering(
        centres, means, sizes.ravel().astype(np.int64), float(totals[:, -1].sum())
    )


def _sample_candidate_centres(
    vectors_df: DataFrame, clustering: Clustering, sample_size: int, seed: int
) -> np.ndarray:
    """Return the current cluster means plus roughly ``sample_size`` sampled vectors (Bahmani et al., 2012).

    Each row is sampled with probability proportional to its squared distance from the nearest mean, so rare
    outliers are not missed. The probabilities sum to at most ``sample_size``.
    """
    means = clustering.means[clustering.sizes > 0]
    rounding_error = 1e-12 * (
        clustering.sizes @ np.vecdot(clustering.means, clustering.means)
    )
    inertia = max(
        clustering.cost - clustering.gain, rounding_error, np.finfo(float).tiny
    )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, distances = nearest_centres(to_matrix(batch["vector"]), means)
            yield batch.filter(
                batch["lot"].to_numpy() * inertia < sample_size * distances
            )

    with_random_df = vectors_df.select("vector", lot(seed).alias("lot"))
    sample = to_matrix(
        with_random_df.mapInArrow(sample_batches, with_random_df.schema).toArrow()[
            "vector"
        ]
    )
    return np.unique(np.vstack((means, sample.reshape(-1, means.shape[1]))), axis=0)


def _select_initial_centres(
    sample: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Cluster the weighted candidates with several k-means++ restarts and return the lowest-cost centres."""
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(_INIT_RESTARTS):
        centres = _init_kmeans_plus_plus(sample, weights, k, rng)
        for _ in range(_INIT_ITERATIONS):
            cluster_ids, totals = _cluster_totals(sample, weights, centres)
            clustering = _clustering_from_totals(centres[cluster_ids], totals)
            centres = clustering.means
        runs.append(clustering)
    return min(runs, key=lambda run: run.cost).means


def _init_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` distinct centres, favouring rows far from earlier centres (Arthur and Vassilvitskii, 2007)."""
    centres = []
    sampling_weights = weights
    distances = np.inf
    while len(centres) < k and sampling_weights.any():
        centres.append(
            sample[rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())]
        )
        distances = np.minimum(distances, np.square(sample - centres[-1]).sum(axis=1))
        sampling_weights = weights * distances
    return np.array(centres)
