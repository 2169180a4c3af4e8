"""A job's write target: rows that pass validation go to a table, and rejected rows go to error files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from vecmill.functions.names import named
from vecmill.operators.rows import with_column_evaluated_once
from vecmill.operators.rules import (
    REJECTION_COLUMN,
    CheckConstraint,
    null_key_rejection,
    reject_duplicates,
    screen,
)
from vecmill.sources.error_log import ErrorLog
from vecmill.sources.files import from_uri, input_files
from vecmill.sources.table import BATCH_SIZE, Table
from vecmill.sources.versions import LoadId

_EXPECTED_REJECTION_COLUMN = "_refusal_foreseen"


class WriteResult(NamedTuple):
    """The Parquet paths of a write's accepted rows, ready to be published, and of its rejected rows."""

    accepted: list[str]
    refused: list[str]


@dataclass(frozen=True)
class Target:
    """A table with its error log, check constraints for new rows, and number of rows per output file."""

    table: Table
    errors: ErrorLog
    checks: Sequence[CheckConstraint] = ()
    batch_size: int = BATCH_SIZE

    def screen(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Mark rows as rejected if they have a null ``key`` (when given) or violate a check constraint."""
        return screen(
            df,
            [
                *([null_key_rejection(key)] if key else []),
                *(check.refusal() for check in self.checks),
            ],
        )

    def presort(self, df: DataFrame, vector_fields: Sequence[StructField]) -> DataFrame:
        """Sort each partition by whether rows are expected to be rejected, before ``vector_fields`` are added.

        ``write`` then receives sorted rows and avoids sorting and spilling them once vectors make them much larger.
        """
        null_vectors = {
            field.name: lit(None).cast(field.dataType) for field in vector_fields
        }
        existing_rejection = (
            col(REJECTION_COLUMN) if REJECTION_COLUMN in df.columns else lit(None)
        )
        rejection_expected = coalesce(
            existing_rejection, *(check.refusal() for check in self.checks)
        ).isNotNull()
        # Spark would optimize away a sort on a plain constant here, then sort the embedded rows by it at write time.
        flagged_df = with_column_evaluated_once(
            df.withColumns(null_vectors), _EXPECTED_REJECTION_COLUMN, rejection_expected
        )
        return flagged_df.drop(*null_vectors).sortWithinPartitions(
            _EXPECTED_REJECTION_COLUMN
        )

    def write(self, validated_df: DataFrame, step: str | None = None) -> WriteResult:
        """Write accepted rows for the table's next version and rejected rows to the error log, computing each once.

        Errors are written before publishing, so a published version always has its error records.
        """
        if _EXPECTED_REJECTION_COLUMN in validated_df.columns:
            write_result = WriteResult(
                *self.table.write_split(
                    validated_df, col(_EXPECTED_REJECTION_COLUMN), self.batch_size
                )
            )
            write_result = self._corrected(write_result, validated_df.schema)
            validated_df = validated_df.drop(_EXPECTED_REJECTION_COLUMN)
        else:
            write_result = WriteResult(
                *self.table.write_split(
                    validated_df, col(REJECTION_COLUMN).isNotNull(), self.batch_size
                )
            )
        if write_result.refused:
            self.errors.write(
                self.table.read_paths(write_result.refused, validated_df.schema), step
            )
        return write_result

    def insert(
        self,
        validated_df: DataFrame,
        key: str,
        load_id: LoadId,
        order: str | None = None,
    ) -> DataFrame:
        """Insert validated rows, rejecting duplicates of the unique ``key``, and return the inserted rows as stored.

        If new rows share a key, the one with the smallest ``order`` is inserted, or an arbitrary one if no order is
        given. Existing rows are unchanged, and retrying a committed ``load_id`` is a no-op.
        """
        version = self.table.existing()
        if version.has(load_id):
            return self.table.read_paths([], version.schema)
        input_schema = validated_df.schema.toNullable()
        casts = {
            field.name: named(field.name).cast(field.dataType)
            for field in version.schema
            if field.name in input_schema.names
            and input_schema[field.name].dataType != field.dataType
        }
        checked_df = reject_duplicates(
            validated_df.withColumns(casts), key, self.table.read(version), order
        )
        write_result = self.write(checked_df, f"{load_id.name}-{load_id.step}")
        self.table.publish(version.with_rows(write_result.accepted, load_id))
        return self.table.read_paths(write_result.accepted, version.schema)

    def _corrected(self, write_result: WriteResult, schema: StructType) -> WriteResult:
        """Re-split the files containing rows whose validation result changed after embedding."""
        if not write_result.accepted and not write_result.refused:
            return write_result
        df = self.table.read_paths(
            [*write_result.accepted, *write_result.refused], schema
        )
        misclassified_df = df.filter(
            col(REJECTION_COLUMN).isNotNull() != col(_EXPECTED_REJECTION_COLUMN)
        )
        affected_files = {
            from_uri(uri)
            for (uri,) in misclassified_df.select("_metadata.file_path")
            .distinct()
            .collect()
        }
        if not affected_files:
            return write_result
        unaffected_files = (
            sorted(
                set(input_files(self.table.read_paths(paths, schema))) - affected_files
            )
            for paths in write_result
        )
        affected_df = self.table.read_paths(sorted(affected_files), schema)
        rewritten_paths = self.table.write_split(
            affected_df, col(REJECTION_COLUMN).isNotNull(), self.batch_size
        )
        return WriteResult(
            *(
                old + new
                for old, new in zip(unaffected_files, rewritten_paths, strict=True)
            )
        )
