"""Dimensionality reduction with principal component analysis (PCA)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from vecmill.functions.matrices import from_matrix, to_matrix
from vecmill.functions.vectors import DIM, VECTOR
from vecmill.operators.vector_sums import sum_summaries

# Variances below this fraction of the vectors' mean squared norm are floating-point noise.
_NOISE_THRESHOLD = 1e-14


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: the mean, and orthonormal components with their variances, in descending variance order."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def reduce(self, vector: Column) -> Column:
        """Mean-centre a valid vector and project it onto the principal components. Zero-variance components yield 0."""
        mean = self.mean
        components = self.directions.T * (self.variances > 0)

        @arrow_udf(VECTOR)
        def project(batch: pa.Array) -> pa.Array:
            return from_matrix(
                ((to_matrix(batch) - mean) @ components).astype(np.float32)
            )

        return project(vector)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row for the mean and one per component. ``from_frame`` restores it."""
        columns = {
            "place": np.arange(len(self.directions) + 1, dtype=np.int32),
            "role": ["mean"] + ["direction"] * len(self.directions),
            "variance": [None, *self.variances],
            "vector": from_matrix(np.vstack([self.mean, self.directions])),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Projection":
        table = df.toArrow().sort_by("place")
        vectors = to_matrix(table["vector"])
        return cls(vectors[0], vectors[1:], table["variance"][1:].to_numpy())


def fit_projection(vectors_df: DataFrame, size: int, dim: int = DIM) -> Projection:
    """Fit the top ``size`` principal components of the ``vector`` column.

    A single pass over all rows accumulates the Gram matrix, from which the exact covariance matrix is derived.
    """
    if not 0 < size <= dim:
        raise ValueError(f"cannot reduce {dim} dimensions to {size}")

    def compute_gram_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Append a column of ones so the last row of the Gram matrix holds the vector sum and count.
        augmented = np.column_stack([matrix, np.ones(len(matrix))])
        return np.arange(dim + 1), augmented.T @ augmented

    gram_matrix = sum_summaries(vectors_df, compute_gram_matrix, (dim + 1, dim + 1))
    moments = gram_matrix / max(gram_matrix[dim, dim], 1)
    mean = moments[dim, :dim]
    second_moments = moments[:dim, :dim]
    variances, components = np.linalg.eigh(second_moments - np.outer(mean, mean))
    variances[variances <= _NOISE_THRESHOLD * second_moments.trace()] = 0
    return Projection(mean, components.T[::-1][:size], variances[::-1][:size])
