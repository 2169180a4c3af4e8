"""Int8 scalar quantisation for 4x smaller vectors: one byte per element, plus a step size per vector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, transform, when

from vecmill.functions.names import named, vector_column
from vecmill.functions.vectors import is_valid, max_abs_element
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.keys import deduplicate_by_key
from vecmill.operators.rows import unpivot_columns, with_column_evaluated_once

_MAX_CODE = 127


def quantize(target_df: DataFrame, config: EmbeddingConfig, key: str) -> DataFrame:
    """Return ``step_size`` and ``codes`` for each key and ``source_column`` with a valid vector.

    The reconstruction error is at most half a step per element. Rows are deduplicated after quantisation,
    so the shuffle carries only the codes.
    """
    vector = col("vector")
    step_size = col("step_size")
    vectors_df = unpivot_columns(
        target_df,
        config.columns,
        lambda name: {"vector": named(vector_column(name))},
        keep=[key],
    )
    valid_df = vectors_df.filter(is_valid(vector, config.dim))
    with_step_df = with_column_evaluated_once(
        valid_df, "step_size", F.abs(max_abs_element(vector).cast("double")) / _MAX_CODE
    )
    divisor = when(step_size > 0, step_size).otherwise(1.0)
    codes = transform(vector, lambda element: rint(element / divisor)).cast(
        "array<tinyint>"
    )
    return deduplicate_by_key(
        with_step_df.withColumn("codes", codes).drop("vector"), key, "source_column"
    )


def dequantize(codes: Column, step_size: Column) -> Column:
    """Reconstruct an approximate float vector from quantised ``codes``."""
    return transform(codes, lambda code: (code * step_size).cast("float"))
