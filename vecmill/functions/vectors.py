"""Vectors as ``array<float>`` columns: their schema, validity, identity and text form."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    btrim,
    coalesce,
    concat_ws,
    expr,
    forall,
    from_json,
    greatest,
    lit,
    size,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType, StructField

DIM = 768
VECTOR = ArrayType(FloatType())

_NUMBER_ARRAY_PATTERN = r"\A[ \t\r\n]*+\[[-+0-9.eE, \t\r\n]*+\][ \t\r\n]*+\z"
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][-+]?[0-9]++)?\z"


def vector_field(name: str, dim: int = DIM) -> StructField:
    """Build a nullable vector field. Spark arrays have no fixed length, so ``dim`` is stored as metadata."""
    return StructField(name, VECTOR, nullable=True, metadata={"dim": dim})


def is_valid(vector: Column, dim: int = DIM) -> Column:
    """Check that the vector has exactly ``dim`` elements, all finite and non-null. Never returns null."""
    # Unlike forall(), these compile to plain loops. NaN sorts above infinity, and a search for
    # an absent value yields null instead of false when the array contains a null.
    return (
        size(vector).eqNullSafe(dim)
        & array_contains(vector, expr("float('-inf')")).eqNullSafe(False)
        & (array_max(vector) < math.inf)
    )


def max_abs_element(vector: Column) -> Column:
    """Return the maximum absolute value in the vector."""
    return greatest(array_max(vector), -array_min(vector))


def is_usable(vector: Column, dim: int = DIM) -> Column:
    """Check that the vector is valid and non-zero, as cosine similarity requires. Never returns null."""
    return is_valid(vector, dim) & (max_abs_element(vector) > 0)


def vector_key(vector: Column) -> Column:
    """Return a 128-bit hash to shuffle and compare instead of the vector. Numerically equal vectors share a hash."""
    return concat_ws(":", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector)))


def to_text(vector: Column) -> Column:
    """Serialize to the ``[x, y, ...]`` format accepted by database vector columns. Floats round-trip exactly."""
    return vector.cast("string")


def from_trusted_text(text: Column) -> Column:
    """Deserialize the output of ``to_text``, including null and non-finite elements."""
    return from_json(text, VECTOR)


def from_text(text: Column) -> Column:
    """Parse text that is exactly one JSON array of numbers. Any other input yields null."""
    # The JSON parser alone would accept trailing text, nulls and quoted strings such as "NaN".
    return when(
        text.rlike(_NUMBER_ARRAY_PATTERN),
        coalesce(from_trusted_text(text), _parse_elementwise(text)),
    )


def _parse_elementwise(text: Column) -> Column:
    """Parse each element separately. Slow fallback for when the JSON parser fails, e.g. beyond 1,000 digits."""
    numbers = split(btrim(text, lit("[] \t\r\n")), r"[ \t\r\n]*+,[ \t\r\n]*+")
    return when(
        forall(numbers, lambda number: number.rlike(_NUMBER_PATTERN)),
        numbers.try_cast(VECTOR),
    )
