"""An embedding model served from an HTTP endpoint."""

import base64
import json
import os
import random
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError

import numpy as np
import pyarrow as pa

from vecmill.functions.matrices import unit_rows
from vecmill.functions.vectors import DIM
from vecmill.models.base import BatchModel, Encoder

Transport = Callable[[str, bytes, Mapping[str, str]], bytes]

# HTTP statuses for transient failures: timeouts, rate limiting and server errors.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
_TIMEOUT_SECONDS = 120


def post(url: str, body: bytes, headers: Mapping[str, str]) -> bytes:
    """Send a single POST request and return the response body."""
    with urllib.request.urlopen(
        urllib.request.Request(url, body, dict(headers)), timeout=_TIMEOUT_SECONDS
    ) as response:
        return response.read()


def bearer_token_from_env(env_var: str) -> Callable[[], Mapping[str, str]]:
    """Return a ``headers`` callable that reads a bearer token from an environment variable on the executor."""
    return lambda: {"Authorization": f"Bearer {os.environ[env_var]}"}


@dataclass(frozen=True)
class HostedModel(BatchModel):
    """Posts ``{"model": name, "input": [text, ...]}`` and expects ``{"data": [{"index": i, "embedding": vector}]}``.

    Vectors are requested as base64-encoded float32, a quarter of the size of a JSON array, but both are accepted.

    Each task sends up to ``parallel_requests`` concurrent requests. Rate limits and transient errors are retried with
    exponential backoff and jitter; any other error fails the task. ``headers`` is called on the executor before each
    attempt, which keeps credentials out of the query plan and allows them to be refreshed.

    Texts are sent whole by default. If the service truncates or rejects long inputs, set ``max_text_chars`` to split
    them into chunks. A text's vector then has the mean direction and mean norm of its chunks, weighted by chunk length.
    """

    url: str
    name: str
    dim: int = DIM
    headers: Callable[[], Mapping[str, str]] = dict
    max_text_chars: int | None = None
    max_request_texts: int = 128
    max_request_chars: int = 60_000
    parallel_requests: int = 4
    max_attempts: int = 8
    first_pause_seconds: float = 0.5
    window_rows: int = 8192
    transport: Transport = post

    @property
    def identity(self) -> str:
        return f"{super().identity} {self.url} {self.name} {self.max_text_chars}"

    def load(self) -> Encoder:
        # Reuse one thread pool for the whole task, since allocators retain memory for every thread that has used them.
        return partial(self._encode, ThreadPoolExecutor(self.parallel_requests))

    def _encode(self, pool: ThreadPoolExecutor, texts: pa.Array) -> np.ndarray:
        chunks_by_text = [self._pieces(text) for text in texts.to_pylist()]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        vectors = np.empty((len(chunks), self.dim), np.float32)
        offset = 0
        for batch_vectors in pool.map(self._ask, self._requests(chunks)):
            vectors[offset : offset + len(batch_vectors)] = batch_vectors
            offset += len(batch_vectors)
        if len(chunks) == len(texts):
            return vectors
        vectors = vectors.astype(np.float64)
        starts = np.cumsum([0, *map(len, chunks_by_text)])[:-1]
        weights = np.array([[max(len(chunk), 1)] for chunk in chunks])
        norm_sums = np.add.reduceat(
            np.linalg.norm(vectors, axis=1, keepdims=True) * weights, starts
        )
        return (
            unit_rows(np.add.reduceat(vectors * weights, starts))
            * norm_sums
            / np.add.reduceat(weights, starts)
        )

    def _pieces(self, text: str) -> list[str]:
        """Split a text into chunks of at most ``max_text_chars``, breaking after a space where possible."""
        chunks, start = [], 0
        while self.max_text_chars and len(text) - start > self.max_text_chars:
            limit = start + self.max_text_chars
            end = text.rfind(" ", start, limit) + 1 or limit
            chunks.append(text[start:end])
            start = end
        return [*chunks, text[start:]]

    def _requests(self, chunks: list[str]) -> Iterator[list[str]]:
        batch, num_chars = [], 0
        for chunk in chunks:
            if batch and (
                len(batch) == self.max_request_texts
                or num_chars + len(chunk) > self.max_request_chars
            ):
                yield batch
                batch, num_chars = [], 0
            batch.append(chunk)
            num_chars += len(chunk)
        yield batch

    def _ask(self, chunks: list[str]) -> np.ndarray:
        payload = {"model": self.name, "input": chunks, "encoding_format": "base64"}
        response = json.loads(self._send(json.dumps(payload).encode()))
        vectors = {
            entry["index"]: _decode_vector(entry["embedding"])
            for entry in response["data"]
        }
        if sorted(vectors) != list(range(len(chunks))) or any(
            len(vector) != self.dim for vector in vectors.values()
        ):
            raise ValueError(
                f"the service did not answer {len(chunks)} texts with one {self.dim}-element vector each"
            )
        return np.array([vectors[index] for index in range(len(chunks))], np.float32)

    def _send(self, body: bytes) -> bytes:
        attempt = 1
        while True:
            try:
                return self.transport(
                    self.url,
                    body,
                    {"Content-Type": "application/json", **self.headers()},
                )
            except (OSError, HTTPException) as error:
                is_permanent = (
                    isinstance(error, HTTPError)
                    and error.code not in _RETRYABLE_STATUSES
                )
                if is_permanent or attempt >= self.max_attempts:
                    raise
                backoff_seconds = max(
                    self.first_pause_seconds * 2 ** (attempt - 1),
                    _parse_retry_after(error),
                )
            time.sleep(backoff_seconds * random.uniform(1, 2))
            attempt += 1


def _parse_retry_after(error: Exception) -> int:
    """Return the Retry-After header in seconds, or 0 if it is missing or not a non-negative integer."""
    seconds = (
        error.headers.get("Retry-After", "") if isinstance(error, HTTPError) else ""
    )
    return int(seconds) if seconds.isdecimal() else 0


def _decode_vector(vector: str | list[float]) -> np.ndarray:
    return (
        np.frombuffer(base64.b64decode(vector), "<f4")
        if isinstance(vector, str)
        else np.array(vector, np.float32)
    )
