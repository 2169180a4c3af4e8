"""Strict parsing and validation of JSON string columns.

Spark's JSON functions ignore trailing text, lose number formatting and key order, and coerce any value to a string
on request. Validation and typed parsing still use them, but input they may misparse, and logic that depends on a
value's exact type or formatting, goes through ``decode`` one Arrow batch at a time.
Both paths therefore accept the same grammar: standard JSON plus unquoted NaN, Infinity and -Infinity.
"""

import json
import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

# JSON writer options that preserve null fields and microsecond timestamp precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# If the schema has a string field with this name, it is populated when any field has a type mismatch.
CORRUPT_RECORD_COLUMN = "_misfit"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def is_json_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object, allowing unquoted NaN and Infinity. Never returns null."""
    # The text is a single complete value iff an appended sentinel parses as the second array element. The sentinel
    # is the text's own hash, so the input cannot spoof it. The object's fields are validated but not decoded.
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"__marker__":'), sentinel.cast("string"), lit("}]")
    )
    elements = from_json(
        wrapped_json, "array<struct<__marker__:long>>", _STRICT_JSON_OPTIONS
    )
    starts_with_brace = text.rlike(r"\A[ \t\r\n]*+\{")
    return starts_with_brace & get(elements, 1)["__marker__"].eqNullSafe(sentinel)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse text that is exactly one JSON object using ``schema``. Missing or mismatched fields are null."""
    return from_json(when(is_json_object(text), text), schema, _STRICT_JSON_OPTIONS)


def may_parse_differently(text: Column, keys: Sequence[str]) -> Column:
    """Flag text that Spark accepts but may parse differently from ``decode``. False positives are possible.

    Detects Spark-specific infinity literals, duplicates of any of ``keys``, and escapes that could encode such a key.
    """
    pattern = '"(?:' + "|".join(map(re.escape, keys)) + r')"(?=[ \t\r\n]*+:)'
    matched_keys = regexp_extract_all(text, lit(pattern), 0)
    has_duplicate_keys = exists(
        array(matched_keys), lambda names: size(names) > size(array_distinct(names))
    )
    has_escapes = text.contains("\\u") & text.rlike(
        r"\\u00[2-7]" if all(map(str.isascii, keys)) else r"\\u"
    )
    return (
        text.contains("INF")
        | text.contains("+Infinity")
        | has_escapes
        | has_duplicate_keys
    )


@contextmanager
def integers_of_any_length() -> Iterator[None]:
    """Temporarily disable Python's digit limit for conversions between integers and strings."""
    original_limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        yield
    finally:
        sys.set_int_max_str_digits(original_limit)


def decode(text: str | None, **options) -> tuple[bool, object]:
    """Parse a single JSON value and return ``(is_valid, value)``. ``options`` are passed to ``json.loads``."""
    if text is None:
        return False, None
    try:
        with integers_of_any_length():
            return True, json.loads(text, **options)
    except (ValueError, RecursionError):
        return False, None


def replace_unpaired_surrogates(text: str) -> str:
    """Replace unpaired surrogates with '?', as Spark does. JSON escapes allow them, but UTF-8 cannot encode them."""
    return text.encode("utf-8", "replace").decode("utf-8")


def normalize_json(text: Column) -> Column:
    """Reserialize JSON in a consistent ASCII format, preserving key order. Malformed input yields null."""

    @arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        decoded = map(decode, texts.to_pylist())
        with integers_of_any_length():
            return pa.array(
                [
                    json.dumps(value) if is_valid else None
                    for is_valid, value in decoded
                ],
                pa.string(),
            )

    return normalize_batch(text)


def extract_string_field(text: Column, key: str) -> Column:
    """Return a struct of ``whole`` (whether the text is valid JSON) and ``value`` (the top-level string at ``key``)."""
    result_type = pa.struct([("whole", pa.bool_()), ("value", pa.string())])

    def extract_value(is_valid: bool, document: object) -> tuple[bool, str | None]:
        value = document.get(key) if isinstance(document, dict) else None
        return is_valid, (
            replace_unpaired_surrogates(value) if isinstance(value, str) else None
        )

    @arrow_udf("whole boolean, value string")
    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_value(*decode(raw_json)) for raw_json in texts.to_pylist()],
            result_type,
        )

    return extract_batch(text)
