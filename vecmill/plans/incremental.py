"""Incrementally sync a target with its source when no change log is available."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when
from pyspark.sql.types import StructType

from vecmill.functions.names import named, quoted, vector_column
from vecmill.functions.text import text_key
from vecmill.operators.embedding import EmbeddingConfig, embed_where
from vecmill.operators.keys import is_broadcastable, deduplicate_by_key
from vecmill.operators.reconciliation import reconcile
from vecmill.operators.rows import conform_to_schema
from vecmill.operators.rules import accepted, refused
from vecmill.plans.refresh import prepare_empty_target
from vecmill.plans.target import Target
from vecmill.session import materialize


def refresh_changes(
    source: DataFrame, target: Target, embedding: EmbeddingConfig, key: str
) -> DataFrame:
    """Sync the target to exactly the source's accepted rows, reusing valid vectors whose text is unchanged.

    Inserts, updates and deletes are committed in a single version. A small change set is written on its own,
    without shuffling any other vectors. Otherwise the table is rebuilt with one join. Both paths preserve the load
    history, tombstones and the values of target-only columns. The exception is a target-only vector whose text has
    changed, which is set to null for ``backfill_vectors`` to fill.

    Return the stored rows with ``c_origin``, which indicates whether the vector of text column ``c`` was ``kept``,
    ``embedded`` or is ``none``. Only texts with origin ``embedded`` are sent to the model; rejected rows are not.
    """
    table = target.table
    refresh_schema = prepare_empty_target(source, table, embedding).schema
    previous_version = table.current()
    fields = {
        field.name: field for field in [*previous_version.schema, *refresh_schema]
    }
    version = replace(previous_version, schema=StructType(list(fields.values())))
    validated_df = target.screen(source, key)
    target.errors.write(refused(validated_df))
    source_df, target_df = accepted(validated_df), conform_to_schema(
        table.read(previous_version), version.schema
    )

    schema_unchanged = (
        previous_version.schema.simpleString() == version.schema.simpleString()
    )
    stale_keys = (
        _find_stale_keys_if_broadcastable(
            source_df, conform_to_schema(target_df, refresh_schema), embedding, key
        )
        if schema_unchanged
        else None
    )
    if stale_keys is None:
        version = version.rewritten([])
    else:
        source_df, target_df = (
            df.join(broadcast(stale_keys), key, "left_semi")
            for df in (source_df, target_df)
        )
        version = table.hide_keys(
            version, key, table.write(stale_keys), stale_keys.count()
        )

    embedded_df = _reuse_or_embed(
        source_df,
        target_df,
        embedding,
        key,
        extras=[name for name in fields if name not in refresh_schema.names],
    )
    paths = table.write(embedded_df, target.batch_size)
    table.publish(version.with_rows(paths))

    origins = {
        _origin(name): when(embedding.has_text(name), "kept").otherwise("none")
        for name in embedding.columns
    }
    return (
        table.read(version)
        .withColumns(origins)
        .unionByName(table.read_paths(paths, embedded_df.schema))
    )


def _origin(text_column: str) -> str:
    return f"{text_column}_origin"


def _find_stale_keys_if_broadcastable(
    source_df: DataFrame, target_df: DataFrame, embedding: EmbeddingConfig, key: str
) -> DataFrame | None:
    """Return the keys that are out of sync in the target, or None if there are too many to broadcast."""
    row_counts = source_df.count(), target_df.count()
    # Skip the comparison when the row counts are far apart, since most rows must differ.
    if max(row_counts) > 2 * min(row_counts):
        return None

    def is_vector_consistent(name: str) -> Column:
        return embedding.is_sound(name) | (
            ~embedding.has_text(name) & named(vector_column(name)).isNull()
        )

    reconciled_df = reconcile(
        source_df.withColumns(
            {vector_column(name): lit(True) for name in embedding.columns}
        ),
        target_df.withColumns(
            {
                vector_column(name): is_vector_consistent(name)
                for name in embedding.columns
            }
        ),
        key,
        embedding.columns,
    )
    stale_keys = materialize(
        reconciled_df.filter("status != 'same' OR target_copies > 1").select(
            quoted(key)
        )
    )
    return stale_keys if is_broadcastable(stale_keys.count()) else None


def _reuse_or_embed(
    source_df: DataFrame,
    target_df: DataFrame,
    embedding: EmbeddingConfig,
    key: str,
    extras: list[str],
) -> DataFrame:
    """Add vector and origin columns to the source rows, and carry over the ``extras`` columns from the target."""

    def reusable_vector(name: str) -> Column:
        keyed_vector = struct(
            text_key(named(name)).alias("text_key"),
            named(vector_column(name)).alias("vector"),
        )
        return when(embedding.is_sound(name), keyed_vector).alias(name)

    vector_to_text = {vector_column(name): name for name in source_df.columns}
    # Extra vectors are carried over only if their text is unchanged; other extras whenever the row still exists.
    reuse_keys = {
        name: (
            text_key(named(vector_to_text[name]))
            if name in vector_to_text
            else lit(True)
        )
        for name in extras
    }
    extra_structs = [
        struct(reuse_keys[name].alias("basis"), named(name).alias("value")).alias(name)
        for name in extras
    ]
    vectors_df = target_df.select(
        quoted(key),
        struct(*map(reusable_vector, embedding.columns), *extra_structs).alias(
            "_earlier"
        ),
    )
    # Force a sort-merge join: vectors compress so well that Spark would underestimate their size and broadcast them.
    joined_df = source_df.join(
        deduplicate_by_key(vectors_df, key).hint("merge"), key, "left"
    )
    for name in extras:
        previous = col(f"_earlier.{quoted(name)}")
        joined_df = joined_df.withColumn(
            name,
            when(previous["basis"].eqNullSafe(reuse_keys[name]), previous["value"]),
        )
    for name in embedding.columns:
        previous = col(f"_earlier.{quoted(name)}")
        is_unchanged = previous["text_key"] == text_key(named(name))
        origin = (
            when(is_unchanged, "kept")
            .when(embedding.has_text(name), "embedded")
            .otherwise("none")
        )
        joined_df = joined_df.withColumns(
            {
                vector_column(name): when(is_unchanged, previous["vector"]),
                _origin(name): origin,
            }
        )
    conditions = {
        name: named(_origin(name)) == "embedded" for name in embedding.columns
    }
    return embed_where(joined_df.drop("_earlier"), embedding, conditions)
