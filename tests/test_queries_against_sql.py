"""Compare each query that has a SQL equivalent with its reference SQL on typical and edge-case data."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from vecmill.queries import (
    audits,
    database,
    dead_letters,
    formats,
    loads,
    maintenance,
    paging,
    profiling,
    refresh,
    row_steps,
    search,
    streams,
)

SQL_BY_QUERY = {
    profiling.row_count: profiling.ROW_COUNT_SQL,
    profiling.profile_text_columns: profiling.TEXT_PROFILE_SQL,
    profiling.model_workload_by_tenant: profiling.TENANT_WORKLOAD_SQL,
    audits.reconcile_source_target: audits.RECONCILIATION_SQL,
    audits.account_for_source_rows: audits.ROW_COUNT_RECONCILIATION_SQL,
    audits.audit_vector_coverage: audits.VECTOR_COVERAGE_SQL,
    audits.inconsistent_text_vectors: audits.INCONSISTENT_TEXTS_SQL,
    audits.vector_drift: audits.VECTOR_DRIFT_SQL,
    audits.vector_component_stats: audits.COMPONENT_STATS_SQL,
    formats.stringify_columns: formats.STRINGIFIED_VALUES_SQL,
    row_steps.blank_safe_text: row_steps.BLANK_SAFE_TEXT_SQL,
    row_steps.model_inputs: row_steps.MODEL_INPUTS_SQL,
    row_steps.embed_columns: row_steps.SPARSE_VECTORS_SQL,
    row_steps.mask_missing_vectors: row_steps.MASKED_VECTORS_SQL,
    row_steps.conform_to_target: row_steps.CONFORMED_ROWS_SQL,
    row_steps.flatten_row_lists: row_steps.FLATTENED_ROWS_SQL,
    loads.replace_target: loads.RELOADED_TARGET_SQL,
    loads.add_vector_columns: loads.WIDENED_TABLE_SQL,
    loads.batched_append: loads.APPENDED_ROWS_SQL,
    loads.isolate_bad_rows: loads.INSERT_OUTCOMES_SQL,
    loads.write_model_outputs: loads.DELIVERY_OUTCOMES_SQL,
    dead_letters.read_dead_letters: dead_letters.DEAD_LETTERS_SQL,
    dead_letters.dead_letter_summary: dead_letters.DEAD_LETTER_SUMMARY_SQL,
    dead_letters.replay_dead_letters: dead_letters.REPLAY_OUTCOMES_SQL,
    maintenance.refresh_changed_rows: maintenance.REFRESHED_ROWS_SQL,
    maintenance.merge_source_changes: maintenance.MERGED_TARGET_SQL,
    maintenance.backfill_missing_vectors: maintenance.BACKFILLED_VECTORS_SQL,
    maintenance.add_embedded_column: maintenance.EMBEDDED_CATEGORIES_SQL,
    maintenance.repair_target: maintenance.REPAIRED_ROWS_SQL,
    maintenance.compact_target: maintenance.COMPACTED_TARGET_SQL,
    maintenance.publish_target: maintenance.PUBLISHED_COUNTS_SQL,
    database.database_table_scan: database.STAGED_SCALARS_SQL,
    database.database_query_scan: database.RECENTLY_VERIFIED_SQL,
    database.embed_database_table: database.EMBEDDED_SHORT_PROFILES_SQL,
    database.embed_database_query: database.EMBEDDED_PROFILES_SQL,
    database.database_clone_load: database.CLONE_OUTCOMES_SQL,
    database.database_keyless_append: database.STAGED_ROWS_SQL,
    paging.read_page: paging.MIDDLE_PAGE_SQL,
    paging.export_pages: paging.PAGE_MANIFEST_SQL,
    streams.stream_embed_table: streams.STREAMED_PROFILES_SQL,
    streams.stream_merge_changes: streams.STREAMED_CHANGES_SQL,
    streams.stream_write_model_outputs: streams.LATEST_GOOD_DELIVERIES_SQL,
    streams.stream_embed_new_texts: streams.STREAMED_TEXTS_SQL,
    streams.stream_dead_letter_counts: streams.HOURLY_ERROR_COUNTS_SQL,
    search.nearest_rows: search.NEAREST_ROWS_SQL,
    search.nearest_rows_in_tenant: search.NEAREST_TENANT_ROWS_SQL,
    search.search_by_text: search.TEXT_MATCHES_SQL,
    refresh.embed_table: refresh.EMBEDDED_TABLE_SQL,
    refresh.embed_table_restart: refresh.REFRESH_OUTCOMES_SQL,
    refresh.embed_keyless_table: refresh.EMBEDDED_STAGED_ROWS_SQL,
    refresh.embed_documents: refresh.EMBEDDED_DOCUMENTS_SQL,
    refresh.embed_json_field: refresh.EMBEDDED_SUMMARIES_SQL,
    refresh.embed_distinct_texts: refresh.TEXT_STORE_SQL,
    refresh.attach_imported_vectors: refresh.ATTACHED_VECTORS_SQL,
    refresh.embed_table_local_model: refresh.WORD_WEIGHT_VECTORS_SQL,
}


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
