"""Serialize and parse vectors in the database text format ``[x, y, ...]``.

Conversion runs in batches, in the task that holds the connection. Spark's cast and JSON parser allocate several
objects per element, which costs more than the database's own work.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from vecmill.functions.matrices import to_list_array
from vecmill.functions.vectors import VECTOR, from_trusted_text

PARSED_VECTOR_TYPE = StructType().add("numbers", VECTOR).add("text", "string")

_VECTOR_BATCH_SIZE = 128
_JSON_FLOAT_LITERALS = {
    "nan": "NaN",
    "inf": "Infinity",
    "-inf": "-Infinity",
    "-0": "-0.0",
}
_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_NUMBER_LIST_PATTERN = rf"\A\[{_NUMBER_PATTERN}(, ?{_NUMBER_PATTERN})*\]\z"


def serialize_vectors(vectors: pa.ChunkedArray) -> list[str | None]:
    """Serialize each vector to text. All elements round-trip losslessly, including null and non-finite values."""
    batches = (
        vectors.slice(start, _VECTOR_BATCH_SIZE)
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
    )
    texts = (
        text
        for batch in batches
        for text in _join_elements(batch.combine_chunks()).to_pylist()
    )
    return [None if text is None else f"[{text}]" for text in texts]


def parse_vectors(texts: pa.Array) -> pa.StructArray:
    """Parse plain numeric lists into ``numbers``. Other input is left in ``text`` for ``parsed_to_vector``."""
    texts = texts.cast(pa.string())
    is_numeric = pc.match_substring_regex(texts, _NUMBER_LIST_PATTERN)
    trimmed = pc.ascii_trim(pc.if_else(is_numeric, texts, None), "[]")
    batches = (
        trimmed.slice(start, _VECTOR_BATCH_SIZE)
        for start in range(0, len(trimmed), _VECTOR_BATCH_SIZE)
    )
    try:
        parsed, unparsed = pa.concat_arrays(
            [_parse_number_lists(batch) for batch in batches]
        ), pc.if_else(is_numeric, None, texts)
    except pa.ArrowInvalid:
        parsed, unparsed = pa.nulls(len(texts), pa.list_(pa.float32())), texts
    return pa.StructArray.from_arrays([parsed, unparsed], PARSED_VECTOR_TYPE.names)


def parsed_to_vector(parsed: Column) -> Column:
    """Convert a ``parse_vectors`` result to a vector column, falling back to Spark for any unparsed text."""
    return coalesce(parsed["numbers"], from_trusted_text(parsed["text"]))


def _join_elements(vectors: pa.ListArray) -> pa.Array:
    # Dictionary-encode the bit patterns so that 0.0 and -0.0 remain distinct.
    encoded = (
        vectors.flatten().view(pa.int32()).dictionary_encode(null_encoding="encode")
    )
    formatted = encoded.dictionary.view(pa.float32()).cast(pa.string())
    special_literals = pa.array(list(_JSON_FLOAT_LITERALS.values())).take(
        pc.index_in(formatted, pa.array(list(_JSON_FLOAT_LITERALS)))
    )
    elements = pc.coalesce(special_literals, formatted, "null").take(encoded.indices)
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    return pc.binary_join(
        to_list_array(elements, lengths, np.asarray(vectors.is_null())), ", "
    )


def _parse_number_lists(texts: pa.Array) -> pa.ListArray:
    tokens = pc.split_pattern(texts, ",")
    elements = pc.ascii_ltrim(tokens.flatten(), " ").cast(pa.float32())
    return to_list_array(
        elements,
        tokens.value_lengths().fill_null(0).to_numpy(),
        np.asarray(tokens.is_null()),
    )
