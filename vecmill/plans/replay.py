"""Replay rejected rows from error files, reusing the vectors saved with them."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit
from pyspark.sql.types import StructField, StructType

from vecmill.functions.names import model_column, named, quoted
from vecmill.operators.embedding import EmbeddingConfig, validate_model_outputs
from vecmill.operators.error_documents import (
    parse_error_files,
    parse_error_keys,
    record_field_names,
)
from vecmill.operators.keys import broadcast_if_small, latest_per_key
from vecmill.operators.rules import (
    DATA_EXCEPTION,
    REJECTION_COLUMN,
    null_key_rejection,
    refusal,
    refused,
    screen,
)
from vecmill.plans.target import Target
from vecmill.session import materialize


def replay_errors(
    error_files: DataFrame, target: Target, embedding: EmbeddingConfig, key: str
) -> DataFrame:
    """Insert the rows from error files that are missing from the target, without calling the model.

    For each key, the latest file (the one with the greatest path) is used. Rows that are rejected again, unreadable
    files and records with a null key go to new error files. Return one row per key with its ``file_path``, its
    ``outcome`` (already ``present``, ``rejected`` or ``inserted``) and the target's columns as inserted.
    """
    table = target.table
    version = table.existing()
    unreadable_rejection = refusal(
        ~col("readable"),
        DATA_EXCEPTION,
        "the file is not a JSON document with one record",
    )
    invalid_files = refused(
        screen(
            parse_error_keys(error_files, version.schema[key]),
            [unreadable_rejection, null_key_rejection(key)],
        )
    )
    target.errors.write(
        invalid_files.select("file_path", "file_text", REJECTION_COLUMN)
    )

    field_names = record_field_names(version.schema.names)
    record_schema = StructType(
        [
            StructField(field_names.get(field.name, field.name), field.dataType)
            for field in version.schema
        ]
    )
    parsed_df = parse_error_files(error_files, record_schema)
    records = parsed_df.selectExpr(
        "record.*", "file_path AS _file_path", "unparsable AS _unparsable"
    )
    latest_records = materialize(
        latest_per_key(records.filter(named(key).isNotNull()), [key], "_file_path")
    )
    replayed_keys = broadcast_if_small(latest_records.select(quoted(key)))
    # Spark pushes a broadcast join below the distinct, but runs a shuffle join after it, on deduplicated keys.
    existing_keys = (
        table.read(version)
        .select(quoted(key))
        .distinct()
        .join(replayed_keys, key, "left_semi")
    )

    candidates_df = screen(
        latest_records.join(existing_keys, key, "left_anti"),
        _unparsable_value_rejections(version.schema.names, target, embedding),
    )
    validated_df = validate_model_outputs(
        target.screen(candidates_df.drop("_unparsable")), embedding
    )
    write_result = target.write(validated_df)
    if write_result.accepted:
        table.publish(version.with_rows(write_result.accepted))

    def label_outcome(df: DataFrame, outcome: str) -> DataFrame:
        return df.select(quoted(key), "_file_path", lit(outcome).alias("outcome"))

    return (
        table.read_paths(
            write_result.accepted, validated_df.drop(REJECTION_COLUMN).schema
        )
        .withColumn("outcome", lit("inserted"))
        .unionByName(
            label_outcome(
                table.read_paths(write_result.refused, validated_df.schema), "rejected"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            label_outcome(
                latest_records.join(existing_keys, key, "left_semi"), "present"
            ),
            allowMissingColumns=True,
        )
        .withColumnRenamed("_file_path", "file_path")
    )


def _unparsable_value_rejections(
    columns: list[str], target: Target, embedding: EmbeddingConfig
) -> Iterator[Column]:
    """Reject unparsable values in constrained columns and required vectors, which would otherwise pass as nulls."""
    constraints_sql = " ".join(check.condition for check in target.checks)
    constrained_columns = [
        name
        for name in columns
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", constraints_sql, re.IGNORECASE)
    ]
    must_parse = dict.fromkeys(constrained_columns, lit(True))
    must_parse |= {
        model_column(name): embedding.has_text(name) for name in embedding.columns
    }
    for name, condition in must_parse.items():
        yield refusal(
            condition & array_contains("_unparsable", name),
            DATA_EXCEPTION,
            f"{name} does not fit its type",
        )
