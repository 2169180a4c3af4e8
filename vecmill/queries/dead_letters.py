"""Dead-letter queries that write, read, summarize and replay error files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size
from pyspark.sql.types import StructField, StructType

from vecmill.functions.names import model_column
from vecmill.functions.vectors import VECTOR
from vecmill.operators.error_documents import parse_error_files, summarize_errors
from vecmill.operators.rules import refused
from vecmill.plans.replay import replay_errors
from vecmill.queries.company_data import (
    EMBEDDING,
    KEY,
    PROFILE,
    SHORT_PROFILE,
    VECTORS,
    Workspace,
    load,
)
from vecmill.queries.sql_parts import ERROR_FILES, has_text, is_storable
from vecmill.sources.error_log import read_error_folder


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged rows with a null id or a check violation to error files, and return the stored error documents."""
    target = Workspace(spark, "refuse").target()
    target.errors.write(
        refused(target.screen(load(spark, data_dir, "staged_rows"), "id"))
    )
    errors_df = target.errors.read(PROFILE)
    return errors_df.select(
        "error_message", size("records").alias("record_count"), inline("records")
    )


DEAD_LETTERS_SQL = f"""
SELECT file_path, job_name, failed_at, readable, error_message, id,
       record ->> 'col1' AS col1, record ->> 'col2' AS col2, try_cast(record ->> 'employees' AS INT) AS employees,
       try_cast(record ->> 'revenue' AS DECIMAL(14, 2)) AS revenue,
       try_cast(record ->> 'updated_at' AS TIMESTAMP) AS updated_at,
       try_cast(record -> 'col1_embedding' AS FLOAT[]) AS col1_embedding,
       try_cast(record -> 'col2_embedding' AS FLOAT[]) AS col2_embedding
FROM {ERROR_FILES}
"""


def read_dead_letters(
    spark: SparkSession, data_dir: str, error_path: str | None = None
) -> DataFrame:
    """Parse each error file into a typed row with its job name and failure time.

    Files are read from the ``error_path`` directory if given, otherwise from the ``error_files`` table.
    """
    files_df = (
        read_error_folder(spark, error_path)
        if error_path
        else load(spark, data_dir, "error_files")
    )
    vector_fields = [
        StructField(model_column(column), VECTOR) for column in EMBEDDING.columns
    ]
    parsed_df = parse_error_files(
        files_df,
        StructType(
            [*SHORT_PROFILE, PROFILE["revenue"], PROFILE["updated_at"], *vector_fields]
        ),
    )
    return parsed_df.select(
        "file_path", "job_name", "failed_at", "readable", "error_message", "record.*"
    )


DEAD_LETTER_SUMMARY_SQL = f"""
SELECT job_name, error_code, count(*) AS file_count, count(DISTINCT id) AS id_count,
       count(*) FILTER (readable AND id IS NULL) AS null_id_files
FROM {ERROR_FILES} GROUP BY ALL
"""


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error files and distinct ids per job and error code."""
    return summarize_errors(load(spark, data_dir, "error_files"), KEY)


def _unparsable_sql(field_name: str, parsed_expr: str) -> str:
    return f"((record ->> '{field_name}') IS NOT NULL AND {parsed_expr} IS NULL)"


REPLAY_OUTCOMES_SQL = f"""
WITH latest AS (
    SELECT id, file_path, try_cast(record ->> 'employees' AS INT) AS employees,
           {has_text("(record ->> 'col1')")} AS has1, {has_text("(record ->> 'col2')")} AS has2,
           CASE WHEN has1 THEN try_cast(record -> 'col1_embedding' AS FLOAT[]) END AS v1,
           CASE WHEN has2 THEN try_cast(record -> 'col2_embedding' AS FLOAT[]) END AS v2,
           {_unparsable_sql("employees", "employees")} OR has1 AND {_unparsable_sql("col1_embedding", "v1")}
               OR has2 AND {_unparsable_sql("col2_embedding", "v2")} AS illegible
    FROM {ERROR_FILES} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path DESC) = 1)
SELECT id, file_path,
       CASE WHEN present THEN 'present'
            WHEN illegible OR employees < 0 OR NOT {is_storable("v1")} OR NOT {is_storable("v2")} THEN 'rejected'
            ELSE 'inserted' END AS outcome,
       CASE WHEN outcome = 'inserted' THEN v1 END AS col1_embedding_vector,
       CASE WHEN outcome = 'inserted' THEN v2 END AS col2_embedding_vector
FROM (SELECT *, id IN (SELECT id FROM target_rows) AS present FROM latest)
"""


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead-letter rows into the target with their saved vectors, and return the outcome for each id."""
    target = Workspace(spark, "replay").target_holding(data_dir, "target_rows")
    outcomes_df = replay_errors(
        load(spark, data_dir, "error_files"), target, EMBEDDING, "id"
    )
    return outcomes_df.select("id", "file_path", "outcome", *VECTORS)
