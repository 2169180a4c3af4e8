"""Data quality checks for a target table's vectors. Rows that share a key are assumed duplicates and count once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    when,
    zip_with,
)

from vecmill.functions.names import model_column, named, quoted, vector_column
from vecmill.functions.text import text_key
from vecmill.functions.vectors import is_usable, is_valid, vector_key
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.keys import latest_per_key, deduplicate_by_key
from vecmill.operators.rows import unpivot_columns

_COVERAGE_STATES = ("ok", "absent", "invalid", "masked", "stray")


def vector_coverage(
    target: DataFrame, embedding: EmbeddingConfig, key: str, group: str
) -> DataFrame:
    """Count rows by vector state for each group and text column.

    If the row has text, its vector is ``ok``, ``absent`` or ``invalid``. Otherwise it is ``masked`` (null, as expected)
    or ``stray`` (unexpectedly present). The states are shuffled instead of the vectors.
    """

    def classify_vector(name: str) -> dict[str, Column]:
        vector = named(vector_column(name))
        with_text = (
            when(vector.isNull(), "absent")
            .when(is_valid(vector, embedding.dim), "ok")
            .otherwise("invalid")
        )
        without_text = when(vector.isNull(), "masked").otherwise("stray")
        return {
            "state": when(embedding.has_text(name), with_text).otherwise(without_text)
        }

    counts = [
        count_if(col("state") == state).alias(f"{state}_count")
        for state in _COVERAGE_STATES
    ]
    states = unpivot_columns(
        target, embedding.columns, classify_vector, keep=[key, group]
    ).distinct()
    return states.groupBy(quoted(group), "source_column").agg(
        count("*").alias("row_count"), *counts
    )


def find_inconsistent_texts(
    target: DataFrame, embedding: EmbeddingConfig, key: str
) -> DataFrame:
    """Find texts stored with more than one distinct valid vector, which indicates mixed model revisions.

    ``minority_uses`` counts occurrences without the text's most frequent vector. Vectors are shuffled as fingerprints.
    """

    def get_text_and_fingerprint(name: str) -> dict[str, Column]:
        vector = named(vector_column(name))
        fingerprint = when(is_valid(vector, embedding.dim), vector_key(vector))
        return {"text_value": embedding.text(name), "vector_key": fingerprint}

    return (
        unpivot_columns(target, embedding.columns, get_text_and_fingerprint, keep=[key])
        .filter("text_value IS NOT NULL AND vector_key IS NOT NULL")
        .distinct()
        .groupBy("text_value", "vector_key")
        .count()
        .groupBy("text_value")
        .agg(
            F.sum("count").alias("uses"),
            count("*").alias("distinct_vectors"),
            (F.sum("count") - F.max("count")).alias("minority_uses"),
        )
        .filter("distinct_vectors > 1")
    )


def measure_drift(
    target: DataFrame,
    model_outputs: DataFrame,
    embedding: EmbeddingConfig,
    key: str,
    order: str,
) -> DataFrame:
    """Compare each stored vector with the latest usable model output, by ``order``, for the same text.

    Return their ``cosine`` and ``max_difference``. Both sides are first deduplicated by key, column and text,
    which leaves them co-partitioned, so the join needs no further shuffle and has no hot keys.
    """
    join_keys = [key, "source_column", "text_key"]
    is_comparable = col("text_key").isNotNull() & is_usable(
        col("vector"), embedding.dim
    )
    text_keys = {name: text_key(embedding.text(name)) for name in embedding.columns}

    def unpivot_vectors(df: DataFrame, vector_name_fn, keep: list[str]) -> DataFrame:
        def get_text_key_and_vector(name: str) -> dict[str, Column]:
            return {"text_key": text_keys[name], "vector": named(vector_name_fn(name))}

        return unpivot_columns(
            df, embedding.columns, get_text_key_and_vector, keep
        ).filter(is_comparable)

    stored = deduplicate_by_key(
        unpivot_vectors(target, vector_column, [key]), *join_keys
    ).withColumnRenamed("vector", "stored")
    latest = latest_per_key(
        unpivot_vectors(model_outputs, model_column, [key, order]), join_keys, order
    )
    old = col("stored").cast("array<double>")
    new = col("vector").cast("array<double>")
    return stored.join(latest.hint("merge"), join_keys).select(
        quoted(key),
        "source_column",
        quoted(order),
        (_dot(old, new) / sqrt(_dot(old, old) * _dot(new, new))).alias("cosine"),
        array_max(zip_with(old, new, lambda x, y: F.abs(x - y))).alias(
            "max_difference"
        ),
    )


def component_stats(
    target: DataFrame, embedding: EmbeddingConfig, key: str
) -> DataFrame:
    """Compute per-dimension statistics of each column's valid vectors, to detect dead or shifted dimensions."""
    vectors = unpivot_columns(
        target,
        embedding.columns,
        lambda name: {"vector": named(vector_column(name))},
        keep=[key],
    )
    valid_vectors = deduplicate_by_key(
        vectors.filter(is_valid(col("vector"), embedding.dim)), key, "source_column"
    )
    return (
        valid_vectors.select(
            "source_column",
            posexplode(col("vector").cast("array<double>")).alias("pos", "value"),
        )
        .groupBy("source_column", "pos")
        .agg(
            count("*").alias("vector_count"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
