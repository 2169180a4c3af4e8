"""Full refresh: overwrite a target with all source rows and a vector for each configured text column."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from vecmill.arguments import require_positive
from vecmill.operators.embedding import (
    EmbeddingConfig,
    require_text_columns,
    with_vectors,
)
from vecmill.operators.rows import repartition_for_parallelism
from vecmill.operators.rules import REJECTION_COLUMN, screen
from vecmill.plans.target import Target, WriteResult
from vecmill.sources.files import input_files
from vecmill.sources.table import BATCH_SIZE, Table
from vecmill.sources.versions import Version

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Counts of the rows read, written and rejected by a run."""

    job_name: str
    rows_read: int
    rows_written: int
    rows_rejected: int

    def verify(self) -> None:
        """Raise unless every source row was either written or rejected."""
        if self.rows_read != self.rows_written + self.rows_rejected:
            raise RuntimeError(
                f"the rows do not add up, so the source changed during the run: {self}"
            )
        logger.info("%s", self)


def refresh_table(
    source: DataFrame,
    target: Target,
    embedding: EmbeddingConfig,
    read_batch_size: int = BATCH_SIZE,
) -> RefreshReport:
    """Overwrite the target with the embedded source rows. Rejected rows go to error files, with their vectors.

    A large source is read, embedded and written in one stage without a shuffle, and the model receives at most
    ``read_batch_size`` rows per batch. The existing target stays in place until the row counts reconcile, and is
    then replaced atomically. Rows rejected upstream remain rejected.
    """
    require_positive(read_batch_size=read_batch_size)
    version = prepare_empty_target(source, target.table, embedding)
    rows_read = source.count()
    logger.info("%s: the source has %d rows", target.errors.job_name, rows_read)

    write_result = embed_and_write(
        source, target, replace(embedding, max_rows=read_batch_size)
    )

    rejections_df = target.table.read_paths(
        [*write_result.accepted, *write_result.refused],
        StructType().add(REJECTION_COLUMN, "string"),
    )
    total_count, rejected_count = rejections_df.agg(
        count("*"), count(REJECTION_COLUMN)
    ).first()
    report = RefreshReport(
        target.errors.job_name, rows_read, total_count - rejected_count, rejected_count
    )
    report.verify()
    target.table.publish(version.with_rows(write_result.accepted))
    return report


def prepare_empty_target(
    source: DataFrame, table: Table, embedding: EmbeddingConfig
) -> Version:
    """Validate the refresh arguments and return an empty table version with the source schema plus vector columns."""
    schema = source.drop(REJECTION_COLUMN).schema
    require_embeddable(schema, embedding)
    version = table.current()
    files = input_files(source)
    if any(map(table.folder.holds, files)) or (
        files and version.paths and files == input_files(table.read(version))
    ):
        raise ValueError(f"the target {table.path} is the source")
    return version.emptied(schema).with_columns(embedding.vector_fields())


def require_embeddable(schema: StructType, embedding: EmbeddingConfig) -> None:
    """Raise unless the source schema has all the text columns and none of the vector columns."""
    require_text_columns(schema, embedding.columns)
    for field in embedding.vector_fields():
        if field.name in schema.names:
            raise ValueError(f"the source has a column {field.name} already")


def embed_and_write(
    df: DataFrame, target: Target, embedding: EmbeddingConfig, step: str | None = None
) -> WriteResult:
    """Embed, validate and write rows. The caller is responsible for publishing them."""
    embedded_df = target.screen(
        with_vectors(
            target.presort(repartition_for_parallelism(df), embedding.vector_fields()),
            embedding,
        )
    )
    return target.write(screen(embedded_df, embedding.vector_refusals()), step)
