"""Tests for embedding models and their execution."""

import base64
import json
import pickle
from dataclasses import dataclass
from types import SimpleNamespace
from urllib.error import HTTPError

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.errors import PythonException

from tests.helpers import (
    DIM,
    RecordingModel,
    row_multiset,
    create_df,
    hashed,
    tokens,
    measure_peak_memory,
)
from vecmill.models import BatchModel, HashingModel, HostedModel, WordWeightsModel
from vecmill.models.hosted import bearer_token_from_env
from vecmill.operators.embedding import (
    EmbeddingConfig,
    mask_missing,
    with_model_outputs,
    with_vectors,
)

TEXTS = st.lists(st.text("ab \t\r\n\x0b\x00 é\U0001f600", min_size=1), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_batch_hashing_matches_per_text_hashing(texts):
    assert list(map(tuple, HashingModel(DIM).load()(pa.array(texts)).tolist())) == list(
        map(hashed, texts)
    )


@pytest.mark.parametrize(
    ("text", "positions"),
    [(" ", [217]), ("none", [76]), ("café", [484]), ("red widget", [469, 570])],
)
def test_hash_positions_are_stable(text, positions):
    assert np.flatnonzero(HashingModel().load()(pa.array([text]))).tolist() == positions


def test_model_inputs_exclude_missing_and_duplicate_texts(spark, tmp_path):
    model = RecordingModel(tmp_path)
    df = create_df(
        spark, "a string, b string", [("x", "x"), (None, "y"), ("None", ""), ("y", " ")]
    ).coalesce(1)
    embedded_df = with_vectors(df, EmbeddingConfig(["a", "b"], model))
    assert (
        len(
            embedded_df.filter(
                "size(a_embedding_vector) > 0 OR b_embedding_vector IS NOT NULL"
            ).collect()
        )
        == 3
    )
    assert model.sent() == [" ", "x", "y"]


def test_skipping_missing_texts_equals_masking_their_vectors(spark):
    embedding = EmbeddingConfig(["a.b"], HashingModel(DIM), missing=["", "N/A"])
    df = create_df(spark, "`a.b` string", [("x",), (None,), ("",), ("N/A",), ("None",)])
    embedded_rows = row_multiset(with_vectors(df, embedding))
    assert embedded_rows == row_multiset(
        mask_missing(with_model_outputs(df, embedding), embedding)
    )
    assert {text for text, vector in embedded_rows if vector} == {"x", "None"}


def test_wrong_model_output_shape_fails_job(spark):
    @dataclass(frozen=True)
    class WrongDimensionModel(BatchModel):
        def load(self):
            return lambda texts: np.ones((len(texts), 1))

    with pytest.raises(PythonException, match="768 elements"):
        with_vectors(
            create_df(spark, "a string", [("x",)]),
            EmbeddingConfig(["a"], WrongDimensionModel()),
        ).collect()


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1 << 20], ids=["joined", "broadcast"]
)
def test_word_weights_are_averaged_over_known_tokens(spark, max_broadcast_bytes):
    entries = [
        ("a", [1.0, 0.0]),
        ("b", [0.0, 4.0]),
        ("short", [1.0]),
        ("nan", [1.0, float("nan")]),
        ("", [9.0, 9.0]),
    ]
    model = WordWeightsModel(
        create_df(spark, "token string, weights array<float>", entries),
        2,
        max_broadcast_bytes,
    )
    texts = [
        ("a a\tb a", "A short nan"),
        ("a a\tb a", "A short nan"),
        (" ", None),
        ("None", "b unknown"),
    ]
    embedded_df = with_vectors(
        create_df(spark, "x string, y string", texts),
        EmbeddingConfig(["x", "y"], model),
    )
    assert row_multiset(embedded_df.drop("x", "y")) == {
        ((0.75, 1.0), (0.0, 0.0)): 2,
        ((0.0, 0.0), None): 1,
        (None, (0.0, 4.0)): 1,
    }


def test_word_weights_model_rejects_wrong_dimension(spark):
    with pytest.raises(ValueError, match="768 elements"):
        WordWeightsModel(
            create_df(spark, "token string, weights array<float>", [("a", [1.0, 0.0])])
        )


class FakeEmbeddingService:
    """Fake transport that raises the given errors, then returns [length, token count] per text in reverse order."""

    def __init__(self, *errors, packed=False):
        self.errors = list(errors)
        self.packed = packed
        self.requests = []

    def __call__(self, url, body, headers):
        self.headers = headers
        if self.errors:
            raise self.errors.pop(0)
        texts = json.loads(body)["input"]
        self.requests.append(texts)
        vectors = [[len(text), len(tokens(text))] for text in texts]
        if self.packed:
            vectors = [
                base64.b64encode(np.array(vector, "<f4")).decode() for vector in vectors
            ]
        return json.dumps(
            {
                "data": [
                    {"index": i, "embedding": vector}
                    for i, vector in enumerate(vectors)
                ][::-1]
            }
        ).encode()


def embed_texts(service, texts, **overrides):
    defaults = {"dim": 2, "parallel_requests": 1, "first_pause_seconds": 0}
    model = HostedModel(
        "https://models.invalid",
        "some-model",
        transport=service,
        **(defaults | overrides),
    )
    return model.load()(pa.array(texts)).tolist()


def http_error(status, headers=None):
    return HTTPError("https://models.invalid", status, "trouble", headers or {}, None)


@pytest.mark.parametrize("packed", [False, True])
def test_hosted_requests_respect_size_limits(packed):
    service = FakeEmbeddingService(packed=packed)
    texts = ["a", "b b", "c", "dddddd", "e"]
    assert embed_texts(service, texts, max_request_texts=2, max_request_chars=6) == [
        [1, 1],
        [3, 2],
        [1, 1],
        [6, 1],
        [1, 1],
    ]
    assert service.requests == [["a", "b b"], ["c"], ["dddddd"], ["e"]]


def test_hosted_model_keeps_one_copy_of_window_vectors_in_memory():
    def fake_transport(_url, body, _headers):
        vectors = [
            base64.b64encode(np.full(768, int(text), "<f4")).decode()
            for text in json.loads(body)["input"]
        ]
        return json.dumps(
            {
                "data": [
                    {"index": i, "embedding": vector}
                    for i, vector in enumerate(vectors)
                ]
            }
        ).encode()

    def embed_and_get_first_elements():
        batches = model._embed_window(
            model.load(), [pa.array(column.astype(str)) for column in numbers]
        )
        return np.hstack(
            [
                np.array([column.values.to_numpy()[::768] for column in batch])
                for batch in batches
            ]
        )

    model = HostedModel(
        "https://models.invalid", "some-model", transport=fake_transport
    )
    numbers = np.arange(2 * model.window_rows).reshape(2, -1)
    actual, peak_bytes = measure_peak_memory(embed_and_get_first_elements)
    assert np.array_equal(actual, numbers) and peak_bytes < 1.8 * numbers.size * 768 * 4


def test_long_text_is_not_chunked_by_default():
    service = FakeEmbeddingService()
    assert embed_texts(service, ["a", "b " * 50_000]) == [[1, 1], [100_000, 50_000]]


def test_long_text_is_chunked_when_max_text_chars_is_set():
    service = FakeEmbeddingService()
    [vector] = embed_texts(service, ["aa bbbbbbb"], max_text_chars=5)
    assert service.requests == [["aa ", "bbbbb", "bb"]]
    assert vector[0] / vector[1] == pytest.approx((3 * 3 + 5 * 5 + 2 * 2) / 10)
    assert np.hypot(*vector) == pytest.approx(
        sum(size * np.hypot(size, 1) for size in (3, 5, 2)) / 10
    )


def test_only_transient_errors_are_retried():
    assert embed_texts(
        FakeEmbeddingService(http_error(429), TimeoutError(), http_error(503)), ["a"]
    ) == [[1, 1]]
    with pytest.raises(HTTPError):
        embed_texts(FakeEmbeddingService(http_error(401)), ["a"])
    with pytest.raises(HTTPError):
        embed_texts(
            FakeEmbeddingService(http_error(429), http_error(429)),
            ["a"],
            max_attempts=2,
        )


def test_retries_back_off_exponentially_and_respect_retry_after(monkeypatch):
    delays = []
    monkeypatch.setattr(
        "vecmill.models.hosted.time", SimpleNamespace(sleep=delays.append)
    )
    service = FakeEmbeddingService(
        http_error(503), http_error(503), http_error(429, {"Retry-After": "60"})
    )
    embed_texts(service, ["a"], first_pause_seconds=1)
    assert 1 <= delays[0] <= 2 <= delays[1] <= 4 and 60 <= delays[2] <= 120


def test_hosted_model_rejects_wrong_dimension():
    with pytest.raises(ValueError, match="3-element"):
        embed_texts(FakeEmbeddingService(), ["a"], dim=3)


def test_bearer_token_is_resolved_lazily_and_not_serialized(monkeypatch):
    # Dummy token, not a real credential.
    monkeypatch.setenv("MODEL_TOKEN", "made-up-token")
    serialized = cloudpickle.dumps(bearer_token_from_env("MODEL_TOKEN"))
    service = FakeEmbeddingService()
    embed_texts(service, ["a"], headers=pickle.loads(serialized))
    assert service.headers["Authorization"] == "Bearer made-up-token"
    assert b"made-up-token" not in serialized
