"""Queries that run each source-to-target transformation step in isolation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vecmill.operators import embedding
from vecmill.operators.rows import (
    conform_to_schema,
    count_skipped,
    flatten_rows,
    repartition_for_parallelism,
)
from vecmill.queries.company_data import EMBEDDING, VECTORS, load
from vecmill.queries.sql_parts import VALIDATED_OUTPUTS, union_text_columns, components

logger = logging.getLogger(__name__)

BLANK_SAFE_TEXT_SQL = """
SELECT id, coalesce(nullif(col1, ''), ' ') AS col1, coalesce(nullif(col2, ''), ' ') AS col2 FROM source_rows
"""


def blank_safe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and empty texts with a single space, for consumers that reject empty input."""
    df = load(spark, data_dir, "source_rows").select("id", *EMBEDDING.columns)
    return embedding.fill_blank(df, EMBEDDING.columns)


MODEL_INPUTS_SQL = """
SELECT *, coalesce(nullif(col1, ''), ' ') AS col1_embedding, coalesce(nullif(col2, ''), ' ') AS col2_embedding
FROM source_rows
"""


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a non-empty model input column for each source text column, leaving the original unchanged."""
    return embedding.with_model_inputs(
        load(spark, data_dir, "source_rows"), EMBEDDING.columns
    )


SPARSE_VECTORS_SQL = f"""
WITH inputs AS {union_text_columns("SELECT id, coalesce(nullif({c}, ''), ' ') AS text_value FROM source_rows")}
SELECT id, source_column, pos, component
FROM inputs JOIN {components("SELECT text_value FROM inputs")} ON text_key = md5_number(text_value)
"""


def embed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed both text columns, including missing values, and return one row per non-zero vector element."""
    df = repartition_for_parallelism(
        load(spark, data_dir, "source_rows").select("id", *EMBEDDING.columns)
    )
    return embedding.to_sparse_outputs(
        embedding.with_model_outputs(df, EMBEDDING), "id", EMBEDDING.columns
    )


MASKED_VECTORS_SQL = f"""
SELECT delivery_id, id, col1, col2, col1_embedding_vector, col2_embedding_vector FROM {VALIDATED_OUTPUTS}
"""


def mask_missing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out the meaningless vectors that the model returned for missing text."""
    masked_df = embedding.mask_missing(
        load(spark, data_dir, "model_outputs"), EMBEDDING
    )
    return masked_df.select("delivery_id", "id", *EMBEDDING.columns, *VECTORS)


CONFORMED_ROWS_SQL = """
SELECT * FROM target_rows WHERE false
UNION ALL BY NAME
SELECT id, col1, col2, employees, col1_embedding AS col1_embedding_vector, col2_embedding AS col2_embedding_vector
FROM model_outputs
"""


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the model outputs to the target schema so they are ready to insert."""
    outputs_df = load(spark, data_dir, "model_outputs")
    target_df = load(spark, data_dir, "target_rows")
    return conform_to_schema(
        outputs_df, target_df.schema, embedding.stored_column_names(EMBEDDING.columns)
    )


FLATTENED_ROWS_SQL = """
SELECT element_id, record_pos::INT AS record_pos, record.*
FROM (SELECT element_id, 0 AS record_pos, single_record AS record FROM row_lists
      UNION ALL
      SELECT element_id, generate_subscripts(records, 1), unnest(records) FROM row_lists)
WHERE record IS NOT NULL
"""


def flatten_row_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a mix of single records and record arrays into rows, and log how many non-records were skipped."""
    elements_df = load(spark, data_dir, "row_lists")
    skipped_counts = count_skipped(elements_df, "single_record", "records")
    level = logging.WARNING if any(skipped_counts) else logging.INFO
    logger.log(
        level,
        "skipped %d elements and %d list entries that are not rows",
        *skipped_counts,
    )
    return flatten_rows(elements_df, "single_record", "records")
