"""Tests for column expressions. Malformed JSON and vector strings are synthetic."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import row_multiset, create_df
from vecmill.functions.json_text import is_json_object
from vecmill.functions.text import blank_safe, has_text, is_blank, text_key
from vecmill.functions.vectors import (
    from_text,
    is_usable,
    is_valid,
    to_text,
    vector_key,
)
from vecmill.operators.json_columns import extract_json_text, normalize_json_column
from vecmill.operators.rows import count_skipped, flatten_rows, stringify


def evaluate(spark, type_name, values, column_fn):
    df = create_df(spark, f"place int, value {type_name}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def test_only_null_empty_and_none_string_count_as_missing(spark):
    texts = [None, "", "None", " ", "none", "None ", "\t\n", " \na"]
    assert evaluate(spark, "string", texts, has_text) == [False] * 3 + [True] * 5
    assert evaluate(spark, "string", texts, blank_safe) == [" ", " ", *texts[2:]]
    assert evaluate(spark, "string", texts, is_blank) == [
        None,
        False,
        False,
        True,
        False,
        False,
        True,
        False,
    ]


def test_distinct_texts_have_distinct_keys(spark):
    texts = [
        "",
        "a",
        "a\x00",
        "a" * 31,
        "a" * 32,
        "a" * 33,
        "é" * 16,
        "a" * 9999 + "b",
        "a" * 9999 + "c",
    ]
    keys = evaluate(spark, "string", texts, text_key)
    assert len(set(map(bytes, keys))) == len(texts)
    assert max(map(len, keys)) == 32


def test_stringify_matches_python_str(spark):
    schema = "a string, b long, c decimal(14,2), d boolean, e date, f timestamp_ntz"
    rows = [
        (
            "",
            -(2**63),
            Decimal("-0.10"),
            True,
            date(999, 1, 2),
            datetime(2025, 3, 9, 2, 30, 0, 120000),
        ),
        (
            "x",
            0,
            Decimal("100000000000.00"),
            False,
            date(2024, 2, 29),
            datetime(1913, 1, 1),
        ),
        (None,) * 6,
    ]
    assert set(row_multiset(stringify(create_df(spark, schema, rows), "abcdef"))) == {
        tuple(map(str, row)) for row in rows
    }


def test_null_elements_are_skipped_and_counted_when_flattening(spark):
    rows = [((1,), [(2,), None, (None,)]), (None, [None]), (None, []), (None, None)]
    nested_df = create_df(spark, "one struct<id:int>, many array<struct<id:int>>", rows)
    assert row_multiset(flatten_rows(nested_df, "one", "many")) == {
        (0, 1): 1,
        (1, 2): 1,
        (3, None): 1,
    }
    assert count_skipped(nested_df, "one", "many") == (1, 2)


def test_valid_and_usable_vectors(spark):
    usable_vectors = [[1.0, -2.0], [-3e38, 0.0], [0.0, 1e-45]]
    zero_vectors = [[0.0, 0.0], [-0.0, 0.0]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, None],
        *([1.0, value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    vectors = usable_vectors + zero_vectors + invalid_vectors
    assert (
        evaluate(spark, "array<float>", vectors, lambda col: is_valid(col, 2))
        == [True] * 5 + [False] * 9
    )
    assert (
        evaluate(spark, "array<float>", vectors, lambda col: is_usable(col, 2))
        == [True] * 3 + [False] * 11
    )


def test_vector_keys_follow_numeric_equality(spark):
    keys = evaluate(
        spark, "array<float>", [[0.0, 1.0], [-0.0, 1.0], [1.0, 0.0]], vector_key
    )
    assert keys[0] == keys[1] != keys[2]


def test_finite_floats_round_trip_through_text(spark):
    floats = (
        np.random.default_rng(0)
        .integers(2**32, size=200_000, dtype=np.uint32)
        .view(np.float32)
    )
    vectors = [
        vector[np.isfinite(vector)].tolist() for vector in floats.reshape(-1, 1000)
    ]
    assert (
        evaluate(spark, "array<float>", vectors, lambda col: from_text(to_text(col)))
        == vectors
    )


def test_is_json_object_matches_python_parser(spark):
    def parses_as_dict(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    valid_json = ' {"a": [1, -2.5e3, NaN, -Infinity, {"b": null}], "c": "q\\"\\u00e9]", "d": true}\n'
    texts = [
        "",
        "null",
        "null,{}",
        "{},null",
        "{},{}",
        "{}]",
        "[{}]",
        '{},{"__marker__":0}]',
    ]
    texts += [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:start]
            + rng.choice([*"{}[],:\"'\\ 0x\t", ""])
            + valid_json[start + rng.randrange(3) :]
        )
    results = evaluate(spark, "string", texts, is_json_object)
    assert [
        text
        for text, is_object in zip(texts, results, strict=True)
        if is_object != parses_as_dict(text)
    ] == []


def test_json_normalization_is_canonical_and_idempotent(spark):
    raw_json = ' {"b":1, "a":"é\\/\\u0009\x7f\U0001f600", "b":[1.10,1e2,0.00002,2E16,-0,12345678901234567890,NaN]}'
    expected = '{"b": [1.1, 100.0, 2e-05, 2e+16, 0, 12345678901234567890, NaN], '
    expected += '"a": "\\u00e9/\\t\\u007f\\ud83d\\ude00"}'
    df = normalize_json_column(
        create_df(spark, "text string", [(raw_json,), (expected,)]), "text", strict=True
    )
    assert row_multiset(df, "normalized") == {(expected,): 2}


def test_strict_normalization_fails_on_malformed_json_but_allows_null(spark):
    assert (
        normalize_json_column(
            create_df(spark, "text string", [(None,)]), "text", strict=True
        )
        .first()
        .is_valid
        is None
    )
    with pytest.raises(SparkRuntimeException, match="malformed JSON"):
        normalize_json_column(
            create_df(spark, "text string", [("{} x",)]), "text", strict=True
        ).collect()


def test_unpaired_surrogate_does_not_fail_job(spark):
    df = extract_json_text(
        create_df(spark, "text string", [('{"a": "x\\ud800"}',)]), "text", "a"
    )
    assert df.first().a == "x?"


def test_json_parsing_preserves_large_integers(spark):
    digits = "7" * 4301
    df = create_df(spark, "text string", [('{"a":"x","b":-' + digits + "}",)])
    assert (
        normalize_json_column(df, "text").first().normalized
        == '{"a": "x", "b": -' + digits + "}"
    )
    assert extract_json_text(df, "text", "a").first().a == "x"


def test_vector_parsing_accepts_long_numeric_literals(spark):
    literal = "0.5" + "0" * 1200
    texts = [
        f" [ {literal} ,\n-2E0]\n",
        f"[{literal},]",
        f"[{literal}, 01]",
        f"[{literal}, .5]",
        f"[{literal} 1]",
    ]
    assert evaluate(spark, "string", texts, from_text) == [
        [0.5, -2.0],
        None,
        None,
        None,
        None,
    ]
