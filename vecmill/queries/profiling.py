"""Queries that profile the source data before a run."""

from pyspark.sql import DataFrame, SparkSession

from vecmill.operators import profiling
from vecmill.queries.company_data import EMBEDDING, load
from vecmill.queries.sql_parts import union_text_columns, has_text

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM source_rows"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of rows that a full refresh has to read."""
    return profiling.count_rows(load(spark, data_dir, "source_rows"))


TEXT_PROFILE_SQL = rf"""
SELECT source_column, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value = 'None') AS none_count,
       count(*) FILTER (regexp_full_match(value, '[ \t\r\n]+')) AS blank_count,
       count(text) AS text_count, count(DISTINCT text) AS distinct_texts,
       coalesce(sum(length(text)), 0)::BIGINT AS total_chars, coalesce(max(length(text)), 0) AS max_chars,
       coalesce(sum(strlen(text)), 0)::BIGINT AS total_bytes
FROM (SELECT *, CASE WHEN {has_text("value")} THEN value END AS text
      FROM {union_text_columns("SELECT {c} AS value FROM source_rows")})
GROUP BY ALL
"""


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing, blank and distinct counts and length statistics for each text column."""
    return profiling.profile_texts(load(spark, data_dir, "source_rows"), EMBEDDING)


TENANT_WORKLOAD_SQL = f"""
SELECT tenant_id, row_count, len(texts) AS text_count,
       coalesce(list_sum([length(text) FOR text IN texts]), 0)::BIGINT AS text_chars,
       len(list_distinct(texts)) AS distinct_texts,
       coalesce(list_sum([length(text) FOR text IN list_distinct(texts)]), 0)::BIGINT AS distinct_chars
FROM (SELECT tenant_id, count(*) AS row_count,
             list_filter(flatten(list([col1, col2])), lambda text: {has_text("text")}) AS texts
      FROM source_rows GROUP BY tenant_id)
"""


def model_workload_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embedding workload per tenant, before and after deduplicating texts."""
    return profiling.workload_by_group(
        load(spark, data_dir, "source_rows"), EMBEDDING, "tenant_id"
    )


def estimate_text_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the distinct text count and text lengths, for choosing batch sizes and a budget."""
    return profiling.estimate_workload(load(spark, data_dir, "source_rows"), EMBEDDING)


def frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 0.2% of a text column, including placeholders such as 'N/A'."""
    return profiling.frequent_values(
        load(spark, data_dir, "source_rows"), EMBEDDING.columns, error=0.001
    )
