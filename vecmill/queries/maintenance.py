"""Queries that update and maintain a populated target table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from vecmill.functions.names import named, vector_column
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.keys import deduplicate_by_key
from vecmill.operators.rows import unpivot_columns
from vecmill.plans.incremental import refresh_changes
from vecmill.plans.maintenance import (
    backfill_vectors,
    add_embedding_columns,
    deduplicate_table,
    repair_table,
)
from vecmill.plans.merge import merge_changes
from vecmill.plans.refresh import refresh_table
from vecmill.queries.company_data import CHANGE_LOG, EMBEDDING, VECTORS, Workspace, load
from vecmill.queries.sql_parts import (
    CHANGED_ROWS,
    LATEST_VALID_CHANGES,
    PASSES_CHECK,
    union_text_columns,
    embedded,
    has_text,
    is_valid,
    text_vectors,
)
from vecmill.session import materialize
from vecmill.sources.versions import LoadId

logger = logging.getLogger(__name__)

MERGE_BATCHES = 3
PUBLISHED_NAME = "published_test"


def _origin_sql(column: str) -> str:
    is_reusable = (
        f"t.{column} = s.{column} AND {is_valid(f't.{column}_embedding_vector')}"
    )
    return f"CASE WHEN NOT {has_text(f's.{column}')} THEN 'none' WHEN {is_reusable} THEN 'kept' ELSE 'embedded' END"


REFRESHED_ROWS_SQL = f"""
SELECT id, s.col1, s.col2, {_origin_sql("col1")} AS col1_origin, {_origin_sql("col2")} AS col2_origin,
       if(col1_origin = 'kept', t.col1_embedding_vector, s.col1_embedding_vector) AS col1_embedding_vector,
       if(col2_origin = 'kept', t.col2_embedding_vector, s.col2_embedding_vector) AS col2_embedding_vector
FROM {embedded(f"SELECT id, col1, col2 FROM source_rows WHERE {PASSES_CHECK}")} s
LEFT JOIN (SELECT DISTINCT ON (id) * FROM target_rows) t USING (id)
"""


def refresh_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync the target with the source, embedding only texts that are new, changed or lack a vector."""
    target = Workspace(spark, "refresh-changes").target_holding(data_dir, "target_rows")
    refreshed_df = refresh_changes(
        load(spark, data_dir, "source_rows"), target, EMBEDDING, "id"
    )
    return refreshed_df.select(
        "id", "col1", "col2", "col1_origin", "col2_origin", *VECTORS
    )


MERGED_TARGET_SQL = f"""
SELECT * FROM {CHANGED_ROWS}
UNION ALL
SELECT DISTINCT ON (id) id, col1, col2, employees, NULL, col1_embedding_vector, col2_embedding_vector
FROM target_rows ANTI JOIN {LATEST_VALID_CHANGES} USING (id)
"""


def merge_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the target, and return each row with the id of its last applied change."""
    target = Workspace(spark, "merge").target_holding(data_dir, "target_rows")
    deduplicate_table(target.table, "id")
    merge_changes(
        load(spark, data_dir, "source_changes"), target, CHANGE_LOG, EMBEDDING
    )
    return target.table.read().select(
        "id", "col1", "col2", "employees", "change_id", *VECTORS
    )


COMPACTED_TARGET_SQL = f"""
SELECT id, false AS is_deleted, change_id, col1, col2, employees, col1_embedding_vector, col2_embedding_vector
FROM ({MERGED_TARGET_SQL})
UNION ALL
SELECT id, true, change_id, NULL, NULL, NULL, NULL, NULL FROM {LATEST_VALID_CHANGES} WHERE change_kind = 'delete'
"""


def compact_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes in batches, compact the target, and return its rows and tombstones.

    The initial load and all non-delete changes are replayed after compaction, and the table must ignore them.
    """
    target = Workspace(spark, "compact").target()
    table = target.table
    initial_df = deduplicate_by_key(load(spark, data_dir, "target_rows"), "id")
    changes_df = load(spark, data_dir, "source_changes")
    table.recreate(initial_df.schema)
    table.append(initial_df, LoadId("first"))
    batch_expr = pmod(xxhash64("change_id"), lit(MERGE_BATCHES))
    for batch_index in range(MERGE_BATCHES):
        merge_changes(
            changes_df.filter(batch_expr == batch_index), target, CHANGE_LOG, EMBEDDING
        )

    logger.info("%s: %s", table.path, table.compact())
    table.append(initial_df, LoadId("first"))
    merge_changes(
        changes_df.filter(f"NOT ({CHANGE_LOG.is_delete})"),
        target,
        CHANGE_LOG,
        EMBEDDING,
    )

    df = table.read().withColumn("is_deleted", lit(False))
    if table.existing().tombstones:
        df = df.unionByName(
            table.read_tombstones().withColumn("is_deleted", lit(True)),
            allowMissingColumns=True,
        )
    return df.select(
        "id", "is_deleted", "change_id", "col1", "col2", "employees", *VECTORS
    )


PUBLISHED_COUNTS_SQL = f"""
WITH refreshed AS (SELECT id, tenant_id, col1, col2 FROM source_rows WHERE {PASSES_CHECK})
SELECT stage, tenant_id, count(*) AS row_count,
       count(*) FILTER ({has_text("col1")}) AS col1_vectors, count(*) FILTER ({has_text("col2")}) AS col2_vectors,
       sum(coalesce(length(col1), 0) + coalesce(length(col2), 0))::BIGINT AS text_chars
FROM (SELECT 'refreshed' AS stage, * FROM refreshed
      UNION ALL SELECT 'merged', * FROM refreshed ANTI JOIN {LATEST_VALID_CHANGES} USING (id)
      UNION ALL SELECT 'merged', id, tenant_id, col1, col2 FROM {LATEST_VALID_CHANGES} WHERE change_kind <> 'delete')
GROUP BY ALL
"""


def publish_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the target and query per-tenant counts by its catalog name, after a refresh and after a merge."""

    def read_tenant_counts(stage: str) -> DataFrame:
        counts_sql = f"""
            SELECT '{stage}' AS stage, tenant_id, count(*) AS row_count,
                   count(col1_embedding_vector) AS col1_vectors, count(col2_embedding_vector) AS col2_vectors,
                   sum(coalesce(length(col1), 0) + coalesce(length(col2), 0)) AS text_chars
            FROM {PUBLISHED_NAME} GROUP BY tenant_id
        """
        return materialize(spark.sql(counts_sql))

    target = Workspace(spark, "publish").target_holding(data_dir, "target_rows")
    target.table.share(PUBLISHED_NAME)
    refresh_table(load(spark, data_dir, "source_rows"), target, EMBEDDING)
    refreshed_counts_df = read_tenant_counts("refreshed")
    merge_changes(
        load(spark, data_dir, "source_changes"), target, CHANGE_LOG, EMBEDDING
    )
    return refreshed_counts_df.union(read_tenant_counts("merged"))


BACKFILLED_VECTORS_SQL = f"""
WITH lacking AS (
    SELECT * FROM {union_text_columns("SELECT DISTINCT id, {c} AS text_value, {c}_embedding_vector AS old FROM target_rows")}
    WHERE NOT {is_valid("old")})
SELECT id, source_column, if(old IS NULL, 'absent', 'invalid') AS reason, embedding
FROM lacking JOIN {text_vectors("SELECT text_value FROM lacking")} USING (text_value)
"""


def backfill_missing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill vectors that an earlier run left missing or invalid, and return each with the reason."""

    def get_backfill_columns(column: str) -> dict[str, Column]:
        return {
            "reason": named(f"{column}_reason"),
            "embedding": named(vector_column(column)),
        }

    table = Workspace(spark, "backfill").target_holding(data_dir, "target_rows").table
    vectors_df = unpivot_columns(
        backfill_vectors(table, EMBEDDING),
        EMBEDDING.columns,
        get_backfill_columns,
        keep=["id"],
    )
    return deduplicate_by_key(
        vectors_df.filter("reason IS NOT NULL"), "id", "source_column"
    )


EMBEDDED_CATEGORIES_SQL = "SELECT * FROM " + embedded(
    "SELECT id, category, col1_embedding_vector, col2_embedding_vector FROM target_rows",
    ("category",),
)


def add_embedded_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a vector column for ``category`` to the target, leaving its existing vectors unchanged."""
    table = (
        Workspace(spark, "add-embedding").target_holding(data_dir, "target_rows").table
    )
    add_embedding_columns(table, EmbeddingConfig(["category"]))
    return table.read().select("id", "category", *VECTORS, "category_embedding_vector")


REPAIRED_ROWS_SQL = f"""
SELECT id, if(col1 = 'None' AND id IN (SELECT id FROM source_rows WHERE col1 IS NULL), NULL, col1) AS col1, col2,
       if(sound1, v1, NULL) AS col1_embedding_vector, if(sound2, v2, NULL) AS col2_embedding_vector, copies_removed,
       (v1 IS NOT NULL AND NOT sound1)::INT + (v2 IS NOT NULL AND NOT sound2)::INT AS vectors_cleared
FROM (SELECT DISTINCT ON (id) id, col1, col2, col1_embedding_vector AS v1, col2_embedding_vector AS v2,
             count(*) OVER (PARTITION BY id) - 1 AS copies_removed,
             {has_text("col1")} AND {is_valid("v1")} AS sound1, {has_text("col2")} AND {is_valid("v2")} AS sound2
      FROM target_rows)
"""


def repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target, restore nulls stored as 'None', and clear vectors that are invalid or have no text."""
    table = Workspace(spark, "repair").target_holding(data_dir, "target_rows").table
    repaired_df = repair_table(
        table,
        load(spark, data_dir, "source_rows"),
        EMBEDDING,
        "id",
        stringified=["col1"],
    )
    return repaired_df.select(
        "id", "col1", "col2", *VECTORS, "copies_removed", "vectors_cleared"
    )
