"""Serialize and parse vectors as ``[x, y, ...]`` text for database export and import."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, when

from vecmill.functions.names import model_column, named
from vecmill.functions.vectors import DIM, from_text, to_text
from vecmill.operators.rows import unpivot_columns, with_column_evaluated_once
from vecmill.operators.rules import (
    DATA_EXCEPTION,
    REJECTION_COLUMN,
    invalid_vector_rejection,
    refusal,
    screen,
)


def export_vectors(
    model_outputs: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return ``vector_text`` and ``element_count`` for each model output, without masking or validation."""

    def serialize_vector(name: str) -> dict[str, Column]:
        vector = named(model_column(name))
        return {"vector_text": to_text(vector), "element_count": array_size(vector)}

    return unpivot_columns(model_outputs, columns, serialize_vector, keep)


def import_vectors(
    df: DataFrame, text_column: str, vector_name: str, dim: int = DIM
) -> DataFrame:
    """Parse a text column into a vector column and validate that each vector has ``dim`` finite elements.

    Null text parses to a null vector and passes. Accepted rows keep only the vector, and rejected rows only the text.
    """
    text = named(text_column)
    vector = named(vector_name)
    malformed_rejection = refusal(
        text.isNotNull() & vector.isNull(),
        DATA_EXCEPTION,
        f"{text_column} is not one whole list of numbers",
    )
    parsed = with_column_evaluated_once(df, vector_name, from_text(text))
    validated = screen(
        parsed,
        [malformed_rejection, invalid_vector_rejection(vector, text_column, dim)],
    )
    is_accepted = col(REJECTION_COLUMN).isNull()
    return validated.withColumns(
        {vector_name: when(is_accepted, vector), text_column: when(~is_accepted, text)}
    )
