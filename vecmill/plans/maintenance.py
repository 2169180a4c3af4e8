"""Maintenance jobs for a populated target that avoid the cost of re-embedding the whole table.

The jobs return the rows they wrote, with audit columns describing what happened to each. Audit columns are stored
in the data files alongside the table's columns, so they need no join and are not part of the table's schema.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, nullif, when

from vecmill.functions.names import named, quoted, vector_column
from vecmill.functions.text import NULL_PLACEHOLDER
from vecmill.functions.vectors import is_valid
from vecmill.operators.embedding import (
    EmbeddingConfig,
    embed_where,
    require_text_columns,
)
from vecmill.operators.keys import (
    broadcast_if_small,
    deduplicate_with_count,
    deduplicate_by_key,
)
from vecmill.operators.rows import repartition_for_parallelism
from vecmill.session import materialize
from vecmill.sources.table import Table


def backfill_vectors(table: Table, embedding: EmbeddingConfig) -> DataFrame:
    """Embed the stored texts whose vector is null or invalid, leaving everything else unchanged.

    Only files containing such rows are rewritten, and no join is needed. Their rows are returned with the audit
    column ``c_reason``: ``absent`` or ``invalid`` if the vector of text column ``c`` was backfilled, otherwise null.
    """
    version = table.existing()
    require_text_columns(version.schema, embedding.columns)

    def backfill_reason(name: str) -> Column:
        vector = named(vector_column(name))
        reason = when(vector.isNull(), "absent").when(
            ~is_valid(vector, embedding.dim), "invalid"
        )
        return when(embedding.has_text(name), reason)

    reasons = {f"{name}_reason": backfill_reason(name) for name in embedding.columns}
    base_version, affected_df = table.take_out(
        version, lambda df: df.filter(coalesce(*reasons.values()).isNotNull())
    )
    if affected_df is None:
        return table.read_paths([], version.schema).withColumns(reasons)

    conditions = {
        name: named(f"{name}_reason").isNotNull() for name in embedding.columns
    }
    backfilled_df = embed_where(
        repartition_for_parallelism(affected_df).withColumns(reasons),
        embedding,
        conditions,
    )
    paths = table.write(backfilled_df)
    table.publish(base_version.with_rows(paths))
    return table.read_paths(paths, backfilled_df.schema)


def add_embedding_columns(table: Table, embedding: EmbeddingConfig) -> None:
    """Add a vector column to an existing table for each configured text column, and backfill only those columns."""
    require_text_columns(table.existing().schema, embedding.columns)
    table.add_columns(embedding.vector_fields())
    backfill_vectors(table, embedding)


def deduplicate_table(table: Table, key: str) -> None:
    """Keep one row per duplicated key. Detection shuffles only keys, and only the affected rows are rewritten."""
    version = table.existing()
    df = table.read(version)
    duplicate_keys = materialize(
        df.select(quoted(key)).dropna().groupBy(quoted(key)).count().filter("count > 1")
    )
    if key_count := duplicate_keys.count():
        paths = table.write(
            deduplicate_by_key(
                df.join(
                    broadcast_if_small(duplicate_keys, key_count), key, "left_semi"
                ),
                key,
            )
        )
        table.publish(table.hide_keys(version, key, paths, key_count).with_rows(paths))


def repair_table(
    table: Table,
    source: DataFrame,
    embedding: EmbeddingConfig,
    key: str,
    stringified: Sequence[str] = (),
) -> DataFrame:
    """Repair data written by faulty runs, without calling the model.

    Rows are deduplicated by key. In ``stringified`` columns, the null placeholder is converted back to null where
    the source is null. Vectors that are invalid or have no text are set to null. The audit columns
    ``copies_removed`` and ``vectors_cleared`` hold the counts for each row.
    """
    version = table.existing()
    df = deduplicate_with_count(table.read(version), key, "_copies")
    if stringified:
        null_flags = [named(name).isNull() for name in stringified]
        source_nulls = source.filter(reduce(or_, null_flags)).select(
            quoted(key), array(*null_flags).alias("_null_in_source")
        )
        restored_columns = {
            name: nullif(
                named(name), when(col("_null_in_source")[index], NULL_PLACEHOLDER)
            )
            for index, name in enumerate(stringified)
        }
        df = (
            df.join(source_nulls, key, "left")
            .withColumns(restored_columns)
            .drop("_null_in_source")
        )

    keep_conditions = {
        vector_column(name): embedding.is_sound(name) for name in embedding.columns
    }
    cleared_flags = [
        (named(name).isNotNull() & ~should_keep).cast("int")
        for name, should_keep in keep_conditions.items()
    ]
    df = df.withColumns(
        {
            "copies_removed": col("_copies") - 1,
            "vectors_cleared": sum(cleared_flags),
            **{
                name: when(should_keep, named(name))
                for name, should_keep in keep_conditions.items()
            },
        }
    ).drop("_copies")
    paths = table.write(df)
    table.publish(version.rewritten(paths))
    return table.read_paths(paths, df.schema)
