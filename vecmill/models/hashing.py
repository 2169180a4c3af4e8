"""The default model: feature hashing (Weinberger et al., ICML 2009), which needs no weights or network access."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vecmill.functions.vectors import DIM
from vecmill.models.base import BatchModel, Encoder
from vecmill.models.tokens import split_tokens


@dataclass(frozen=True)
class HashingModel(BatchModel):
    """Counts tokens in hash buckets, given by the first 32 bits of each token's MD5 modulo ``dim``.

    A text without tokens is treated as one empty token, so no vector is zero. With ``normalize``, the
    counts are L2-normalised. The vectors capture lexical overlap, not semantic similarity.
    """

    dim: int = DIM
    normalize: bool = True

    def load(self) -> Encoder:
        return self._encode

    def _positions(self, tokens: list[bytes]) -> np.ndarray:
        digests = b"".join(
            [hashlib.md5(token, usedforsecurity=False).digest() for token in tokens]
        )
        return np.frombuffer(digests, ">u4")[::4].astype(np.int64) % self.dim

    def _encode(self, texts: pa.Array) -> np.ndarray:
        text_ids, tokens = split_tokens(texts)
        encoded = tokens.dictionary_encode()
        buckets = self._positions(encoded.dictionary.cast(pa.binary()).to_pylist())[
            encoded.indices.to_numpy()
        ]
        flat_indices, counts = np.unique(
            text_ids * self.dim + buckets, return_counts=True
        )
        rows, columns = np.divmod(flat_indices, self.dim)
        norms = np.sqrt(
            np.bincount(rows, weights=counts * counts, minlength=len(texts))
        )

        matrix = np.zeros((len(texts), self.dim), np.float32)
        matrix[rows, columns] = counts / norms[rows] if self.normalize else counts
        matrix[norms == 0, self._positions([b""])[0]] = 1
        return matrix
