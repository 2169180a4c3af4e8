"""Data quality audits of the target after a run."""

from pyspark.sql import DataFrame, SparkSession

from vecmill.operators import vector_audits
from vecmill.operators.error_documents import parse_error_keys
from vecmill.operators.reconciliation import reconcile_row_counts, reconcile
from vecmill.queries.company_data import EMBEDDING, KEY, PROFILE, load
from vecmill.queries.sql_parts import (
    ERROR_FILES,
    union_text_columns,
    cosine,
    has_text,
    is_usable,
    is_valid,
)

_STORED_TEXT_VECTORS = union_text_columns(
    "SELECT DISTINCT ON (id) id, tenant_id, {c} AS text_value, {c}_embedding_vector AS vector FROM target_rows"
)
_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM t.{name} THEN '{name}' END"
    for name in PROFILE.names
    if name != "id"
)

RECONCILIATION_SQL = f"""
SELECT id,
       CASE WHEN target_copies = 0 THEN 'missing' WHEN names IS NULL THEN 'orphan'
            WHEN list_has_any(names, ['col1', 'col2']) THEN 'text_differs'
            WHEN names <> [] THEN 'other_differs' ELSE 'same' END AS status,
       target_copies, CASE WHEN names = [] THEN '' ELSE array_to_string(names, ',') END AS differing_columns
FROM (SELECT coalesce(s.id, t.id) AS id, coalesce(t.copies, 0) AS target_copies,
             s.col1 IS NULL AND t.col1 IS NOT DISTINCT FROM 'None' AS stringified,
             CASE WHEN s.id = t.id THEN list_filter(
                 [{_DIFFERING_COLUMNS_SQL}], lambda name: name IS NOT NULL AND NOT (name = 'col1' AND stringified)) END AS names
      FROM source_rows s
      FULL JOIN (SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS copies FROM target_rows) t
        ON s.id = t.id)
"""


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each id is missing, orphaned, duplicated or stale in the target."""
    source = load(spark, data_dir, "source_rows")
    target = load(spark, data_dir, "target_rows")
    return reconcile(source, target, "id", EMBEDDING.columns, stringified=["col1"])


ROW_COUNT_RECONCILIATION_SQL = f"""
SELECT tenant_id, count(*) AS source_count,
       count(*) FILTER (written AND NOT rejected) AS written_only,
       count(*) FILTER (rejected AND NOT written) AS rejected_only,
       count(*) FILTER (written AND rejected) AS written_and_rejected,
       count(*) FILTER (NOT written AND NOT rejected) AS lost
FROM (SELECT tenant_id, id IN (SELECT id FROM target_rows) AS written,
             id IN (SELECT id FROM {ERROR_FILES} WHERE id IS NOT NULL) AS rejected
      FROM source_rows)
GROUP BY ALL
"""


def account_for_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per tenant, the source rows found in the target, an error file, both or neither."""
    source = load(spark, data_dir, "source_rows")
    target = load(spark, data_dir, "target_rows")
    rejected_keys = parse_error_keys(load(spark, data_dir, "error_files"), KEY)
    return reconcile_row_counts(source, target, rejected_keys, "id", "tenant_id")


VECTOR_COVERAGE_SQL = f"""
SELECT tenant_id, source_column, count(*) AS row_count,
       count(*) FILTER (has_text AND valid) AS ok_count,
       count(*) FILTER (has_text AND vector IS NULL) AS absent_count,
       count(*) FILTER (has_text AND vector IS NOT NULL AND NOT valid) AS invalid_count,
       count(*) FILTER (NOT has_text AND vector IS NULL) AS masked_count,
       count(*) FILTER (NOT has_text AND vector IS NOT NULL) AS stray_count
FROM (SELECT *, {has_text("text_value")} AS has_text, {is_valid("vector")} AS valid FROM {_STORED_TEXT_VECTORS})
GROUP BY ALL
"""


def audit_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per tenant and text column, whether rows with text have a valid vector and other rows have none."""
    return vector_audits.vector_coverage(
        load(spark, data_dir, "target_rows"), EMBEDDING, "id", "tenant_id"
    )


INCONSISTENT_TEXTS_SQL = f"""
SELECT text_value, sum(n)::BIGINT AS uses, count(*) AS distinct_vectors, (sum(n) - max(n))::BIGINT AS minority_uses
FROM (SELECT text_value, vector, count(*) AS n FROM {_STORED_TEXT_VECTORS}
      WHERE {has_text("text_value")} AND {is_valid("vector")} GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""


def inconsistent_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts stored with more than one distinct vector, which indicates mixed model revisions."""
    return vector_audits.find_inconsistent_texts(
        load(spark, data_dir, "target_rows"), EMBEDDING, "id"
    )


VECTOR_DRIFT_SQL = f"""
SELECT id, source_column, delivery_id, {cosine("vector", "answer")} AS cosine,
       list_max([abs(vector[i]::DOUBLE - answer[i]::DOUBLE) FOR i IN range(1, 769)]) AS max_difference
FROM (SELECT * FROM {_STORED_TEXT_VECTORS}
      JOIN {union_text_columns("SELECT delivery_id, id, {c} AS text_value, {c}_embedding AS answer FROM model_outputs")}
        USING (id, source_column, text_value)
      WHERE {has_text("text_value")} AND {is_usable("vector")} AND {is_usable("answer")}
      QUALIFY row_number() OVER (PARTITION BY id, source_column ORDER BY delivery_id DESC) = 1)
"""


def vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure embedding drift for unchanged texts under a new model revision, to decide whether to re-embed them."""
    target = load(spark, data_dir, "target_rows")
    model_outputs = load(spark, data_dir, "model_outputs")
    return vector_audits.measure_drift(
        target, model_outputs, EMBEDDING, "id", order="delivery_id"
    )


COMPONENT_STATS_SQL = f"""
SELECT source_column, pos::INT AS pos, count(*) AS vector_count, avg(x) AS mean_value, stddev_pop(x) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT source_column, unnest(range(768)) AS pos, unnest(vector::DOUBLE[]) AS x
      FROM {_STORED_TEXT_VECTORS} WHERE {is_valid("vector")})
GROUP BY ALL
"""


def vector_component_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each vector dimension, to detect dead or shifted ones."""
    return vector_audits.component_stats(
        load(spark, data_dir, "target_rows"), EMBEDDING, "id"
    )
