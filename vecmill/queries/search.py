"""Similarity search queries over company data."""

from pyspark.sql import DataFrame, SparkSession

from vecmill.models import HashingModel
from vecmill.operators.related import find_related
from vecmill.operators.search import (
    top_matches,
    top_matches_in_group,
    top_text_matches,
    select_usable_vectors,
)
from vecmill.plans.vector_index import build_index, search_index
from vecmill.queries.company_data import (
    EMBEDDING,
    Workspace,
    read_description_vectors,
    load,
)
from vecmill.queries.sql_parts import (
    union_text_columns,
    cosine,
    has_text,
    is_usable,
    token_counts,
)

TOP_K = 10

_PROBES = f"(SELECT * FROM search_probes WHERE {is_usable('probe_vector')})"
_STORED_VECTORS = f"""(
    SELECT * FROM {union_text_columns("SELECT DISTINCT ON (id) id, tenant_id, {c}_embedding_vector AS v FROM target_rows")}
    WHERE {is_usable("v")}
)"""
_HIT_RANK = "(row_number() OVER (PARTITION BY probe_id ORDER BY cosine DESC, id))::INT AS hit_rank"

NEAREST_ROWS_SQL = f"""
SELECT probe_id, {_HIT_RANK}, id, cosine
FROM (SELECT probe_id, id, round({cosine("probe_vector", "v")}, 9) AS cosine
      FROM {_PROBES} JOIN {_STORED_VECTORS} ON source_column = 'col2')
QUALIFY hit_rank <= {TOP_K}
"""


def nearest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 nearest neighbors of each saved search by description embedding."""
    hits_df = top_matches(
        _read_probes(spark, data_dir), read_description_vectors(spark, data_dir), TOP_K
    )
    return hits_df.withColumnRenamed("query_id", "probe_id")


NEAREST_TENANT_ROWS_SQL = f"""
SELECT probe_id, {_HIT_RANK}, id, source_column, cosine
FROM (SELECT probe_id, id, source_column, round({cosine("probe_vector", "v")}, 9) AS cosine
      FROM {_PROBES} JOIN {_STORED_VECTORS} USING (tenant_id)
      QUALIFY row_number() OVER (PARTITION BY probe_id, id ORDER BY cosine DESC, source_column) = 1)
QUALIFY hit_rank <= {TOP_K}
"""


def nearest_rows_in_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 nearest neighbors of each saved search within its tenant, by name or description."""
    target_df = load(spark, data_dir, "target_rows")
    hits_df = top_matches_in_group(
        _read_probes(spark, data_dir), target_df, EMBEDDING, "id", "tenant_id", TOP_K
    )
    return hits_df.withColumnRenamed("query_id", "probe_id")


TEXT_MATCHES_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT *, sum(n * n) OVER (PARTITION BY text_key) AS squares
    FROM {token_counts("SELECT probe_text FROM search_probes UNION ALL SELECT col2 FROM source_rows")}),
probe_counts AS MATERIALIZED (
    SELECT probe_id, pos, n, squares
    FROM search_probes JOIN counts ON text_key = md5_number(probe_text) WHERE {has_text("probe_text")}),
scores AS MATERIALIZED (
    SELECT probe_id, text_key, round(sum(p.n * r.n) / sqrt(any_value(p.squares * r.squares)), 9) AS cosine
    FROM probe_counts p JOIN counts r USING (pos) GROUP BY ALL)
SELECT probe_id, {_HIT_RANK}, id, col1, cosine
FROM scores JOIN source_rows ON text_key = md5_number(col2) WHERE {has_text("col2")}
QUALIFY hit_rank <= {TOP_K}
"""


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 source rows whose descriptions best match the text of each saved search."""
    probes_df = load(spark, data_dir, "search_probes").selectExpr(
        "probe_id AS query_id", "probe_text AS text"
    )
    source_df = load(spark, data_dir, "source_rows").selectExpr(
        "id", "col1", "col2 AS text"
    )
    # Unnormalized counts are exact in float32, so ties in cosine similarity are preserved.
    hits_df = top_text_matches(
        probes_df, source_df, HashingModel(normalize=False), TOP_K
    )
    return hits_df.withColumnRenamed("query_id", "probe_id")


def nearest_rows_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``nearest_rows`` using a persisted vector index to avoid a brute-force scan."""
    index_path = f"{Workspace(spark, 'index').path}/descriptions"
    build_index(read_description_vectors(spark, data_dir), index_path, TOP_K)
    return search_index(
        spark, index_path, _read_probes(spark, data_dir), TOP_K
    ).withColumnRenamed("query_id", "probe_id")


def related_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five related rows for each stored row, based on description similarity."""
    return find_related(read_description_vectors(spark, data_dir), k=5)


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    probes_df = select_usable_vectors(
        load(spark, data_dir, "search_probes"), "probe_id", "probe_vector", "tenant_id"
    )
    return probes_df.withColumnRenamed("id", "query_id")
