"""Load a target from external data: vectors serialized as text, and raw JSON Lines exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit, max_by, size, struct, when
from pyspark.sql.types import StructType

from vecmill.functions.names import named, quoted, vector_column
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.keys import broadcast_if_small, salted_left_join
from vecmill.operators.rows import repartition_for_parallelism
from vecmill.operators.rules import (
    DATA_EXCEPTION,
    REJECTION_COLUMN,
    accepted,
    refusal,
    refused,
    screen,
)
from vecmill.operators.vector_text import import_vectors
from vecmill.plans.refresh import embed_and_write, prepare_empty_target
from vecmill.plans.target import Target
from vecmill.session import materialize
from vecmill.sources.export_files import parse_export_lines

logger = logging.getLogger(__name__)

# SQLSTATE for a reference to an unknown row or column.
_FOREIGN_KEY_VIOLATION = "23503"


def attach_vectors(
    source: DataFrame,
    vector_texts: DataFrame,
    target: Target,
    embedding: EmbeddingConfig,
    key: str,
) -> None:
    """Overwrite the target with the source rows joined to precomputed vectors. The model is not called.

    ``vector_texts`` has the row's ``key``, ``source_column``, ``vector_text`` and a unique, increasing ``text_id``.
    The latest valid vector is attached unless the row's text is missing, and its id is stored as ``<column>_text_id``.
    Vector texts that are malformed or match no source row and column are written to the error files.
    """
    version = prepare_empty_target(source, target.table, embedding)
    validated = _reject_unmatched_texts(
        vector_texts.filter("vector_text IS NOT NULL"), source, embedding, key
    )
    parsed = materialize(
        import_vectors(validated, "vector_text", "_vector", embedding.dim)
    )
    target.errors.write(refused(parsed).drop("_vector"))

    vector_record = struct("text_id", "_vector")
    latest_per_column = [
        max_by(vector_record, when(col("source_column") == name, col("text_id"))).alias(
            name
        )
        for name in embedding.columns
    ]
    latest_by_key = (
        accepted(parsed)
        .groupBy(quoted(key))
        .agg(struct(*latest_per_column).alias("_latest"))
    )
    masked_records = {
        name: when(embedding.has_text(name), col(f"_latest.{quoted(name)}"))
        for name in embedding.columns
    }
    text_id_columns = {
        f"{name}_text_id": record["text_id"] for name, record in masked_records.items()
    }
    vector_columns = {
        vector_column(name): record["_vector"]
        for name, record in masked_records.items()
    }
    joined = (
        source.join(latest_by_key.hint("merge"), key, "left")
        .withColumns(vector_columns | text_id_columns)
        .drop("_latest")
    )

    write_result = target.write(target.screen(joined))
    target.table.publish(
        version.with_columns(joined.schema[name] for name in text_id_columns).with_rows(
            write_result.accepted
        )
    )


def _reject_unmatched_texts(
    vector_texts: DataFrame, source: DataFrame, embedding: EmbeddingConfig, key: str
) -> DataFrame:
    """Reject vector texts that match no source row and column. The lookup avoids shuffling the large text values."""
    source_keys = source.select(quoted(key), lit(True).alias("_known"))
    joined_keys = salted_left_join(
        vector_texts.select("text_id", quoted(key)),
        source_keys,
        key,
        spread_by="text_id",
    )
    unmatched_ids = materialize(
        joined_keys.filter("_known IS NULL").select(
            "text_id", lit(True).alias("_unknown")
        )
    )
    is_embedded_column = col("source_column").isin(*embedding.columns).eqNullSafe(True)
    rejections = [
        refusal(
            col("_unknown"), _FOREIGN_KEY_VIOLATION, f"no source row has this {key}"
        ),
        refusal(
            ~is_embedded_column,
            _FOREIGN_KEY_VIOLATION,
            "source_column names no embedded column",
        ),
    ]
    return screen(
        vector_texts.join(broadcast_if_small(unmatched_ids), "text_id", "left"),
        rejections,
    ).drop("_unknown")


@dataclass(frozen=True)
class ExportReport:
    """Line and record counts from parsing an export."""

    lines: int
    malformed_lines: int
    records: int
    skipped_values: int


def embed_exports(
    lines: DataFrame,
    record_schema: StructType,
    target: Target,
    embedding: EmbeddingConfig,
) -> ExportReport:
    """Parse export lines from ``read_export_files``, embed their records and overwrite the target.

    Each record keeps its line's metadata columns, such as the file name. Malformed lines are written to the error
    files with the same metadata.
    """
    parsed = materialize(
        parse_export_lines(repartition_for_parallelism(lines), record_schema)
    )
    metadata_columns = [name for name in lines.columns if name != "line_text"]
    records = parsed.select(*map(named, metadata_columns), inline("records"))
    version = prepare_empty_target(records, target.table, embedding)

    counts = parsed.agg(
        F.count("*"), count_if(~col("whole")), F.sum(size("records")), F.sum("skipped")
    ).first()
    report = ExportReport(*(count or 0 for count in counts))
    logger.log(
        (
            logging.WARNING
            if report.malformed_lines or report.skipped_values
            else logging.INFO
        ),
        "%s",
        report,
    )
    if report.malformed_lines:
        malformed_rejection = refusal(
            ~col("whole"), DATA_EXCEPTION, "the line is not one whole JSON value"
        )
        target.errors.write(
            refused(screen(parsed, [malformed_rejection])).select(
                *map(named, lines.columns), REJECTION_COLUMN
            )
        )

    target.table.publish(
        version.with_rows(embed_and_write(records, target, embedding).accepted)
    )
    return report
