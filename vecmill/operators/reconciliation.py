"""Source-to-target data reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from vecmill.functions.names import named, quoted
from vecmill.functions.text import NULL_PLACEHOLDER, text_key
from vecmill.operators.keys import deduplicate_with_count


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    text_columns: Sequence[str],
    stringified: Sequence[str] = (),
) -> DataFrame:
    """Compare a target with its source, assuming target rows that share a key are exact duplicates.

    For each key, return ``target_copies``, ``differing_columns`` and a ``status``: ``missing`` (source only),
    ``orphan`` (target only), ``text_differs``, ``other_differs`` or ``same``. In ``stringified`` columns,
    ``NULL_PLACEHOLDER`` in the target matches a null in the source. Texts are shuffled as short keys, and vectors
    are not read.
    """
    value_fields = [field for field in source_df.schema if field.name != key]
    values = struct(
        *(
            (
                text_key(named(field.name)).alias(field.name)
                if isinstance(field.dataType, StringType)
                else quoted(field.name)
            )
            for field in value_fields
        )
    )
    expected_df = source_df.select(quoted(key), values.alias("wanted"))
    actual_df = deduplicate_with_count(
        target_df.select(quoted(key), values.alias("stored")), key, "target_copies"
    )

    def is_mismatch(name: str) -> Column:
        source_value = col(f"wanted.{quoted(name)}")
        target_value = col(f"stored.{quoted(name)}")
        is_match = source_value.eqNullSafe(target_value)
        if name in stringified:
            is_match |= source_value.isNull() & target_value.eqNullSafe(
                text_key(lit(NULL_PLACEHOLDER))
            )
        return ~is_match

    mismatches = {
        field.name: when(is_mismatch(field.name), field.name) for field in value_fields
    }
    differing_columns = concat_ws(",", *mismatches.values())
    is_missing = col("stored").isNull()
    is_orphan = col("wanted").isNull()
    status = (
        when(is_missing, "missing")
        .when(is_orphan, "orphan")
        .when(
            coalesce(*(mismatches[name] for name in text_columns)).isNotNull(),
            "text_differs",
        )
        .when(differing_columns != "", "other_differs")
        .otherwise("same")
    )
    return expected_df.join(actual_df, key, "full").select(
        quoted(key),
        status.alias("status"),
        coalesce("target_copies", lit(0)).alias("target_copies"),
        when(~(is_missing | is_orphan), differing_columns).alias("differing_columns"),
    )


def reconcile_row_counts(
    source_df: DataFrame,
    written_df: DataFrame,
    rejected_df: DataFrame,
    key: str,
    group_column: str,
) -> DataFrame:
    """Per source group, count the rows whose key is in ``written_df`` only, ``rejected_df`` only, both or neither.

    Keys are unioned and aggregated instead of joined, so duplicates are combined map-side before the one large shuffle.
    """
    tagged_keys_df = (
        source_df.select(
            quoted(key), quoted(group_column), lit("source").alias("place")
        )
        .unionByName(
            written_df.select(quoted(key), lit("written").alias("place")),
            allowMissingColumns=True,
        )
        .unionByName(
            rejected_df.select(quoted(key), lit("rejected").alias("place")),
            allowMissingColumns=True,
        )
    )
    by_key_df = tagged_keys_df.groupBy(quoted(key)).agg(
        F.max(named(group_column)).alias(group_column),
        *(
            bool_or(col("place") == origin).alias(f"_{origin}")
            for origin in ("source", "written", "rejected")
        ),
    )
    is_written = col("_written")
    is_rejected = col("_rejected")
    return (
        by_key_df.filter("_source")
        .groupBy(quoted(group_column))
        .agg(
            count("*").alias("source_count"),
            count_if(is_written & ~is_rejected).alias("written_only"),
            count_if(~is_written & is_rejected).alias("rejected_only"),
            count_if(is_written & is_rejected).alias("written_and_rejected"),
            count_if(~is_written & ~is_rejected).alias("lost"),
        )
    )
