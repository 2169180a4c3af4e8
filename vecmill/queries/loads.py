"""Queries that prepare a target table and insert rows into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lit, when
from pyspark.sql.types import StructType

from vecmill.operators.embedding import validate_model_outputs
from vecmill.operators.error_documents import error_code
from vecmill.operators.rules import UNIQUE_VIOLATION, NOT_NULL_VIOLATION
from vecmill.queries.company_data import (
    EMBEDDING,
    KEY,
    SCHEMAS,
    VECTORS,
    Workspace,
    load,
)
from vecmill.queries.sql_parts import PASSES_CHECK, VALIDATED_OUTPUTS
from vecmill.sources.versions import LoadId

RELOADED_TARGET_SQL = "SELECT * FROM source_rows"


def replace_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a stale target with the source schema and reload it, discarding all existing rows and vectors."""
    source_df = load(spark, data_dir, "source_rows")
    table = Workspace(spark, "replace").target_holding(data_dir, "target_rows").table
    table.recreate(source_df.schema)
    table.append(source_df, LoadId("source"))
    return table.read()


WIDENED_TABLE_SQL = """
SELECT *, NULL::FLOAT[] AS col1_embedding_vector, NULL::FLOAT[] AS col2_embedding_vector FROM source_rows
"""


def add_vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null vector column per text column to a populated table, without rewriting any rows."""
    table = (
        Workspace(spark, "add-columns").target_holding(data_dir, "source_rows").table
    )
    table.add_columns(EMBEDDING.vector_fields())
    return table.read()


APPENDED_ROWS_SQL = "SELECT * FROM source_rows UNION ALL SELECT * FROM staged_rows"


def batched_append(
    spark: SparkSession, data_dir: str, batch_size: int = 10_000
) -> DataFrame:
    """Append all staged rows, including duplicates, in batches to a table preloaded with the source rows."""
    table = Workspace(spark, "append").target_holding(data_dir, "source_rows").table
    table.append(load(spark, data_dir, "staged_rows"), LoadId("staged"), batch_size)
    return table.read()


INSERT_OUTCOMES_SQL = f"""
SELECT id, outcome, count(*) AS row_count
FROM (SELECT id, CASE WHEN id IS NULL THEN 'null_id' WHEN employees < 0 THEN 'check'
                      WHEN id IN (SELECT id FROM source_rows) THEN 'duplicate'
                      WHEN row_number() OVER (PARTITION BY id, {PASSES_CHECK}) > 1 THEN 'duplicate'
                      ELSE 'written' END AS outcome
      FROM staged_rows)
GROUP BY ALL
"""


def isolate_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged rows into a table with key and check constraints, and count rows per id and outcome."""
    target = Workspace(spark, "insert").target_holding(data_dir, "source_rows")
    written_df = target.insert(
        target.screen(load(spark, data_dir, "staged_rows"), "id"),
        "id",
        LoadId("staged"),
    )

    code = error_code(col("error_message"))
    violation = (
        when(code == NOT_NULL_VIOLATION, "null_id")
        .when(code == UNIQUE_VIOLATION, "duplicate")
        .otherwise("check")
    )
    rejected_df = target.errors.read(StructType([KEY])).select(
        inline("records"), violation.alias("outcome")
    )
    outcomes_df = rejected_df.union(written_df.select("id", lit("written")))
    return outcomes_df.groupBy("id", "outcome").agg(count("*").alias("row_count"))


DELIVERY_OUTCOMES_SQL = f"""
SELECT delivery_id, id, outcome,
       CASE WHEN outcome = 'written' THEN col1_embedding_vector END AS col1_embedding_vector,
       CASE WHEN outcome = 'written' THEN col2_embedding_vector END AS col2_embedding_vector
FROM (SELECT *, CASE WHEN NOT accepted THEN 'bad'
                     WHEN delivery_id = min(delivery_id) OVER (PARTITION BY id, accepted) THEN 'written'
                     ELSE 'duplicate' END AS outcome
      FROM {VALIDATED_OUTPUTS})
"""


def write_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first valid model output per id to a new target, and return the outcome of every delivery."""
    outputs_df = load(spark, data_dir, "model_outputs")
    delivery_field = outputs_df.schema["delivery_id"]
    target = Workspace(spark, "store-outputs").target()
    target.table.recreate(StructType([*SCHEMAS["target_rows"], delivery_field]))
    validated_df = validate_model_outputs(target.screen(outputs_df, "id"), EMBEDDING)
    target.insert(validated_df, "id", LoadId("deliveries"), order="delivery_id")

    written_df = target.table.read().select(
        "delivery_id", "id", lit("written").alias("outcome"), *VECTORS
    )
    outcome = when(
        error_code(col("error_message")) == UNIQUE_VIOLATION, "duplicate"
    ).otherwise("bad")
    rejected_df = target.errors.read(StructType([delivery_field, KEY])).select(
        inline("records"), outcome.alias("outcome")
    )
    return written_df.unionByName(rejected_df, allowMissingColumns=True)
