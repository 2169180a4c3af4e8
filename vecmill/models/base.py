"""The text embedding model interface, and a base class for batch inference on executors."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from vecmill.functions.matrices import from_matrix, chunk_indices
from vecmill.functions.names import quoted
from vecmill.functions.vectors import DIM

Encoder = Callable[[pa.Array], np.ndarray]


class TextModel(ABC):
    """Embeds texts as ``dim``-dimensional vectors."""

    dim: int = DIM

    @property
    def identity(self) -> str:
        """An identifier that distinguishes models with incompatible embeddings. Override to add a model revision."""
        return f"{type(self).__qualname__} {self.dim}"

    @abstractmethod
    def embed(
        self, rows: DataFrame, texts: Mapping[str, Column], max_rows: int | None = None
    ) -> DataFrame:
        """Add an embedding column for each entry in ``texts``, named after its key. Null text gives a null vector.

        Batched models receive the texts of at most ``max_rows`` rows per call.
        """


class BatchModel(TextModel):
    """A model that is loaded once per task and called with up to ``batch_size`` texts at a time.

    Rows are not shuffled, and only the texts are serialised to Python. Nulls are never passed to the model. Rows are
    processed in windows of ``window_rows``, and each window's texts are deduplicated across columns before embedding.
    """

    batch_size: int = 4096
    window_rows: int = 512

    @abstractmethod
    def load(self) -> Encoder:
        """Return an encoder that maps non-null texts to a matrix with one row per text. Called on the executor."""

    def embed(
        self, rows: DataFrame, texts: Mapping[str, Column], max_rows: int | None = None
    ) -> DataFrame:
        names = list(texts)
        window_rows = min(self.window_rows, max_rows or self.window_rows)

        @arrow_udf(
            StructType(
                [
                    StructField(name, ArrayType(FloatType(), containsNull=False))
                    for name in names
                ]
            )
        )
        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.load()
            for batch in batches:
                for start in range(0, len(batch), window_rows):
                    columns = batch.slice(start, window_rows).flatten()
                    for chunk in self._embed_window(encode, columns):
                        yield pa.StructArray.from_arrays(chunk, names)

        # The optimizer may evaluate a deterministic UDF twice, which would double the inference cost.
        vectors = embed_texts.asNondeterministic()(
            struct(*(text.alias(name) for name, text in texts.items()))
        )
        vector_columns = {name: col(f"_vectors.{quoted(name)}") for name in names}
        return (
            rows.withColumn("_vectors", vectors)
            .withColumns(vector_columns)
            .drop("_vectors")
        )

    def _embed_window(
        self, encode: Encoder, columns: list[pa.Array]
    ) -> Iterator[list[pa.Array]]:
        """Yield the embeddings of all columns in row chunks, to avoid holding a second copy of the window in memory."""
        encoded = pa.concat_arrays(columns).dictionary_encode()
        matrix = np.empty((len(encoded.dictionary), self.dim), np.float32)
        for start in range(0, len(matrix), self.batch_size):
            texts = encoded.dictionary.slice(start, self.batch_size)
            vectors = np.asarray(encode(texts))
            if vectors.shape != (len(texts), self.dim):
                raise ValueError(
                    f"expected {len(texts)} vectors of {self.dim} elements, got shape {vectors.shape}"
                )
            matrix[start : start + len(texts)] = vectors
        indices_by_column = (
            encoded.indices.fill_null(-1).to_numpy().reshape(len(columns), -1)
        )
        for chunk in chunk_indices(indices_by_column.T):
            yield [
                from_matrix(matrix[indices[indices >= 0]], present=indices >= 0)
                for indices in chunk.T
            ]
