"""Normalise JSON string columns and extract text fields from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from vecmill.functions.json_text import normalize_json, extract_string_field
from vecmill.functions.names import named
from vecmill.operators.rules import DATA_EXCEPTION, refusal, screen


def normalize_json_column(
    df: DataFrame, column: str, strict: bool = False
) -> DataFrame:
    """Add ``is_valid`` and ``normalized``, the column's JSON in canonical form. Both are null for null input.

    Malformed JSON yields a null ``normalized``, or fails the job if ``strict`` is set.
    """
    text = named(column)
    normalized = col("_normalized")
    is_valid = when(text.isNotNull(), normalized.isNotNull())
    output_columns = {"is_valid": is_valid, "normalized": normalized}
    if strict:
        error = raise_error(concat(lit(f"malformed JSON in column {column}: "), text))
        output_columns = {
            name: when(~is_valid, error).otherwise(value)
            for name, value in output_columns.items()
        }
    return (
        df.withColumn("_normalized", normalize_json(text))
        .withColumns(output_columns)
        .drop("_normalized")
    )


def extract_json_text(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add the string under the top-level ``key`` as a column of that name, and refuse rows with malformed JSON."""
    is_malformed = named(column).isNotNull() & ~col("_member.whole")
    rejection = refusal(
        is_malformed, DATA_EXCEPTION, f"{column} is not one whole JSON value"
    )
    validated_df = screen(
        df.withColumn("_member", extract_string_field(named(column), key)), [rejection]
    )
    return validated_df.withColumn(key, col("_member.value")).drop("_member")
