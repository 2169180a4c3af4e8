"""Validate target table constraints, which Parquet does not enforce.

Validation adds ``REJECTION_COLUMN``: null for a valid row, otherwise a message describing the first constraint it
violates. Messages include the SQLSTATE a database would return, so all error files share one format.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from vecmill.functions.names import named, quoted
from vecmill.functions.vectors import is_valid
from vecmill.operators.keys import filter_by_batch_keys
from vecmill.session import materialize

REJECTION_COLUMN = "_refusal"

# SQLSTATE codes used in rejection messages.
DATA_EXCEPTION = "22000"
NOT_NULL_VIOLATION = "23502"
UNIQUE_VIOLATION = "23505"
CHECK_VIOLATION = "23514"


def refusal(is_violated: Column, sqlstate: str, reason: str) -> Column:
    """Return a rejection message where ``is_violated`` is true, and null otherwise."""
    return when(is_violated, f"SQLSTATE {sqlstate}: {reason}")


@dataclass(frozen=True)
class CheckConstraint:
    """A named SQL condition on a row. As in a database, a row passes unless the condition is false."""

    name: str
    condition: str

    def refusal(self) -> Column:
        return refusal(
            ~expr(self.condition),
            CHECK_VIOLATION,
            f"check {self.name} ({self.condition}) failed",
        )


def null_key_rejection(key: str) -> Column:
    """Return a rejection message for rows with a null key."""
    return refusal(
        named(key).isNull(), NOT_NULL_VIOLATION, f"key {key} must not be null"
    )


def invalid_vector_rejection(vector: Column, name: str, dim: int) -> Column:
    """Return a rejection message for vectors that do not have exactly ``dim`` finite elements. Null vectors pass."""
    is_invalid = vector.isNotNull() & ~is_valid(vector, dim)
    return refusal(
        is_invalid, DATA_EXCEPTION, f"{name} must have exactly {dim} finite elements"
    )


def screen(df: DataFrame, rejections: Iterable[Column]) -> DataFrame:
    """Set ``REJECTION_COLUMN`` to the first applicable rejection. Already rejected rows keep their message."""
    existing_rejection = (
        col(REJECTION_COLUMN)
        if REJECTION_COLUMN in df.columns
        else lit(None).cast("string")
    )
    return df.withColumn(REJECTION_COLUMN, coalesce(existing_rejection, *rejections))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without ``REJECTION_COLUMN``."""
    return validated.filter(f"{REJECTION_COLUMN} IS NULL").drop(REJECTION_COLUMN)


def refused(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection messages."""
    return validated.filter(f"{REJECTION_COLUMN} IS NOT NULL")


def reject_duplicates(
    validated: DataFrame, key: str, existing: DataFrame, order: str | None = None
) -> DataFrame:
    """Enforce a unique key: keep one accepted row per key, or none if the key is already in ``existing``.

    ``order`` names a unique, non-null column, and the row with the smallest value is kept. Without it, rows get
    generated ids and are checkpointed, since even exact duplicates must be distinguished. The rows to keep are
    selected using only the key and row id, then joined back on the row id to avoid skew from hot keys.
    """
    if order is None:
        numbered = materialize(
            validated.withColumn("_number", monotonically_increasing_id())
        )
    else:
        numbered = validated.withColumn("_number", named(order))
    candidates = accepted(numbered).select(quoted(key), "_number")
    existing_keys = filter_by_batch_keys(
        existing.select(quoted(key)), numbered, key, numbered.count()
    )
    first_occurrences = (
        candidates.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(quoted(key))
        .agg(
            F.min("_number").alias("_number"),
            bool_and(col("_number").isNotNull()).alias("_wins"),
        )
        .filter("_wins")
        .drop(key)
    )
    duplicate_rejection = refusal(
        col("_wins").isNull(), UNIQUE_VIOLATION, f"duplicate key: {key} must be unique"
    )
    return screen(
        numbered.join(first_occurrences, "_number", "left"), [duplicate_rejection]
    ).drop("_number", "_wins")
