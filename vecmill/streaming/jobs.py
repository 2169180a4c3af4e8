"""Structured Streaming jobs. Each returns a writer, on which the caller sets a trigger and calls ``start``.

Each job checkpoints to ``streams/<name>`` in its table's directory and resumes from that checkpoint on restart.
Spark replays an interrupted micro-batch, so all batch writes are idempotent.
None of the jobs uses a watermark, so rows are never dropped for arriving late.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from vecmill.operators.embedding import (
    EmbeddingConfig,
    validate_model_outputs,
    stored_column_names,
)
from vecmill.operators.error_documents import hourly_error_counts
from vecmill.plans.merge import ChangeLog, merge_changes
from vecmill.plans.refresh import embed_and_write, require_embeddable
from vecmill.plans.target import Target
from vecmill.plans.text_store import store_new_texts, text_store_schema
from vecmill.sources.table import Table
from vecmill.sources.versions import LoadId


def embed_stream(
    stream_df: DataFrame,
    target: Target,
    embedding: EmbeddingConfig,
    name: str = "embed",
) -> DataStreamWriter:
    """Embed incoming rows and append them to the target with exactly-once semantics."""
    require_embeddable(stream_df.schema, embedding)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = target.table.existing()
        load_id = LoadId(name, batch_id)
        if not version.has(load_id):
            write_result = embed_and_write(
                batch_df, target, embedding, f"{name}-{batch_id}"
            )
            target.table.publish(version.with_rows(write_result.accepted, load_id))

    return _build_stream_writer(
        target.table,
        StructType([*stream_df.schema, *embedding.vector_fields()]),
        stream_df,
        name,
        append_batch,
    )


def merge_stream(
    changes_df: DataFrame,
    target: Target,
    change_log: ChangeLog,
    embedding: EmbeddingConfig,
    name: str = "merge",
) -> DataStreamWriter:
    """Merge inserts, updates and deletes into an embedding table, handling late, out-of-order and duplicate events."""
    require_embeddable(changes_df.schema, embedding)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_changes(batch_df, target, change_log, embedding, f"{name}-{batch_id}")

    return _build_stream_writer(
        target.table,
        StructType([*changes_df.schema, *embedding.vector_fields()]),
        changes_df,
        name,
        merge_batch,
    )


def upsert_outputs_stream(
    outputs_df: DataFrame,
    target: Target,
    change_log: ChangeLog,
    embedding: EmbeddingConfig,
    name: str = "outputs",
) -> DataStreamWriter:
    """Validate incoming model outputs and upsert the latest valid output for each key into the target."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_model_outputs(
            target.screen(batch_df, change_log.key), embedding
        )
        merge_changes(validated_df, target, change_log, step=f"{name}-{batch_id}")

    passthrough_schema = outputs_df.drop(*stored_column_names(embedding.columns)).schema
    return _build_stream_writer(
        target.table,
        StructType([*passthrough_schema, *embedding.vector_fields()]),
        outputs_df,
        name,
        upsert_batch,
    )


def store_texts_stream(
    stream_df: DataFrame, store: Table, embedding: EmbeddingConfig, name: str = "texts"
) -> DataStreamWriter:
    """Embed new texts into a store keyed by text. Deduplicating against the store avoids unbounded streaming state."""
    return _build_stream_writer(
        store,
        text_store_schema(embedding),
        stream_df,
        name,
        lambda batch_df, _: store_new_texts(batch_df, store, embedding),
    )


def count_errors_stream(
    files_df: DataFrame,
    counts_table: Table,
    key_field: StructField,
    name: str = "counts",
) -> DataStreamWriter:
    """Maintain a table of error file counts by hour and cause. Spark's state store holds one small row per group."""
    hourly_counts_df = hourly_error_counts(files_df, key_field)
    return _build_stream_writer(
        counts_table,
        hourly_counts_df.schema,
        hourly_counts_df,
        name,
        lambda batch_df, _: counts_table.replace(batch_df),
    ).outputMode("complete")


def _build_stream_writer(
    table: Table,
    schema: StructType,
    stream_df: DataFrame,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Ensure the table exists with the columns in ``schema`` and return a writer that calls ``write_batch`` per batch."""
    current_version = table.current()
    if (new_version := current_version.with_columns(schema)) != current_version:
        table.publish(new_version)
    return stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{table.path}/streams/{name}"
    )
