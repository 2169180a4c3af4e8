"""Queries that paginate the source table."""

from pyspark.sql import DataFrame, SparkSession

from vecmill.operators.paging import Paginator
from vecmill.plans.page_export import export_in_pages
from vecmill.queries.company_data import EMBEDDING, Workspace, load

PAGE_SIZE = 1000

MIDDLE_PAGE_SQL = f"""
SELECT row_offset // {PAGE_SIZE} AS page_index, row_offset, id, col1, col2, updated_at
FROM (SELECT *, row_number() OVER (ORDER BY updated_at NULLS LAST, id) - 1 AS row_offset FROM source_rows)
WHERE page_index = (SELECT count(*) // {2 * PAGE_SIZE} FROM source_rows)
"""


def read_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle page of the source ordered by ``updated_at``, which is the farthest from either end."""
    paginator = Paginator(
        load(spark, data_dir, "source_rows"), ["updated_at", "id"], PAGE_SIZE
    )
    page_df = paginator.page(paginator.row_count // (2 * PAGE_SIZE))
    return page_df.select(
        "page_index", "row_offset", "id", "col1", "col2", "updated_at"
    )


PAGE_MANIFEST_SQL = f"""
SELECT page_index, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       sum(coalesce(length(col1), 0) + coalesce(length(col2), 0))::BIGINT AS text_chars
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // {PAGE_SIZE} AS page_index FROM source_rows)
GROUP BY ALL
"""


def export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entire source as fixed-size pages ordered by ``id``, and return the manifest."""
    path = Workspace(spark, "export").path
    return export_in_pages(
        load(spark, data_dir, "source_rows"), "id", EMBEDDING.columns, PAGE_SIZE, path
    )
