"""Merge sequenced change records (CDC) into a keyed table. Merges are idempotent and independent of arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.types import StructType

from vecmill.functions.names import named
from vecmill.operators.embedding import EmbeddingConfig, with_vectors
from vecmill.operators.keys import (
    latest_per_key,
    deduplicate_by_key,
    filter_by_batch_keys,
)
from vecmill.operators.rows import conform_to_schema
from vecmill.operators.rules import REJECTION_COLUMN, accepted, refused
from vecmill.plans.target import Target


@dataclass(frozen=True)
class ChangeLog:
    """Configuration for interpreting change records.

    ``key`` identifies the row. ``sequence`` increases with each change and is equal only for duplicates. ``is_delete``
    is the SQL predicate that identifies a delete; every other change contains the full new row.
    """

    key: str
    sequence: str
    is_delete: str = "false"


def merge_changes(
    changes: DataFrame,
    target: Target,
    change_log: ChangeLog,
    embedding: EmbeddingConfig | None = None,
    step: str | None = None,
) -> None:
    """Apply the latest accepted change for each key as an upsert or delete. Rejected changes are not applied.

    Only applied changes are embedded and written; the rows they supersede are masked by key. The table stores the
    sequence number of each row and tombstone to detect late or duplicate changes, which makes the merge
    idempotent. File statistics are used to skip files whose sequence numbers all precede the batch.
    Pass ``step`` so that a retry does not write duplicate errors either.
    """
    table = target.table
    key = change_log.key
    sequence = named(change_log.sequence)
    previous_version = table.existing()
    version = previous_version.with_columns([changes.schema[change_log.sequence]])
    key_sequence_schema = StructType(
        [version.schema[key], version.schema[change_log.sequence]]
    )

    validated_df = target.screen(changes, key)
    change_count, rejected_count, min_sequence = validated_df.agg(
        count("*"), count(REJECTION_COLUMN), F.min(sequence)
    ).first()
    if rejected_count:
        target.errors.write(
            deduplicate_by_key(refused(validated_df), change_log.sequence), step
        )

    latest_changes = latest_per_key(accepted(validated_df), [key], change_log.sequence)
    if change_log.sequence in previous_version.schema.names and (
        previous_version.paths or previous_version.tombstones
    ):
        applied_df = table.read_paths(
            [*previous_version.paths, *previous_version.tombstones], key_sequence_schema
        ).filter(sequence >= min_sequence)
        latest_changes = _filter_newer_changes(
            latest_changes,
            filter_by_batch_keys(applied_df, changes, key, change_count),
            change_log,
        )
    new_rows = _changes_to_rows(latest_changes, version.schema, change_log, embedding)
    upsert_paths, delete_paths = table.write_split(
        new_rows, col("_delete"), target.batch_size
    )

    if upsert_paths or delete_paths:
        version = table.hide_keys(
            version, key, [*upsert_paths, *delete_paths], change_count
        )
        version = version.with_rows(upsert_paths).with_tombstones(
            delete_paths, change_log.sequence
        )
    if version != previous_version:
        table.publish(version)


def _filter_newer_changes(
    changes: DataFrame, applied_df: DataFrame, change_log: ChangeLog
) -> DataFrame:
    is_superseded = (named(change_log.key) == col("_key")) & (
        named(change_log.sequence) <= col("_applied")
    )
    return changes.join(applied_df.toDF("_key", "_applied"), is_superseded, "left_anti")


def _changes_to_rows(
    changes: DataFrame,
    schema: StructType,
    change_log: ChangeLog,
    embedding: EmbeddingConfig | None,
) -> DataFrame:
    """Convert changes to the table's schema plus a ``_delete`` flag. Deletes are not embedded."""
    df = changes.withColumn("_delete", expr(change_log.is_delete).eqNullSafe(True))
    if embedding:
        upsert_texts = {
            name: when(~col("_delete"), named(name)) for name in embedding.columns
        }
        df = with_vectors(df.withColumns(upsert_texts), embedding)
    return conform_to_schema(df, StructType([*schema, df.schema["_delete"]]))
