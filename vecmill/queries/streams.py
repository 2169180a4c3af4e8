"""Queries that replay a full table through the streaming jobs.

The table's rows are delivered unmodified in several increments. The job is stopped after each one and restarted for
the next, so it must resume from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vecmill.plans.merge import ChangeLog
from vecmill.queries.company_data import (
    CHANGE_LOG,
    EMBEDDING,
    KEY,
    SHORT_PROFILE,
    VECTORS,
    Workspace,
    load,
)
from vecmill.queries.sql_parts import (
    CHANGED_ROWS,
    ERROR_FILES,
    PASSES_CHECK,
    VALIDATED_OUTPUTS,
    embedded,
    text_vectors,
)
from vecmill.sources.table import Table
from vecmill.streaming import jobs
from vecmill.streaming.inbox import (
    run_until_caught_up,
    deliver_in_parts,
    read_inbox_stream,
)

NUM_DELIVERIES = 3

STREAMED_PROFILES_SQL = "SELECT * FROM " + embedded(
    f"SELECT id, col1, col2, employees FROM source_rows WHERE {PASSES_CHECK}"
)


def stream_embed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each source row exactly once as it arrives and return the target table."""
    workspace = Workspace(spark, "stream-embed")
    target = workspace.target()
    _run_streaming_job(
        workspace,
        load(spark, data_dir, "source_rows"),
        lambda df: jobs.embed_stream(df, target, EMBEDDING),
    )
    return target.table.read().select(*SHORT_PROFILE.names, *VECTORS)


STREAMED_CHANGES_SQL = f"SELECT * FROM {CHANGED_ROWS}"


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a change stream into an embedded table, handling late, out-of-order and duplicate events."""
    workspace = Workspace(spark, "stream-merge")
    target = workspace.target()
    changes_df = load(spark, data_dir, "source_changes")
    _run_streaming_job(
        workspace,
        changes_df,
        lambda df: jobs.merge_stream(df, target, CHANGE_LOG, EMBEDDING),
    )
    return target.table.read().select(*SHORT_PROFILE.names, "change_id", *VECTORS)


LATEST_GOOD_DELIVERIES_SQL = f"""
SELECT id, delivery_id, col1, col2, employees, col1_embedding_vector, col2_embedding_vector
FROM {VALIDATED_OUTPUTS} WHERE accepted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC) = 1
"""


def stream_write_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of model outputs and return the latest valid vectors for each ID."""
    workspace = Workspace(spark, "stream-outputs")
    target = workspace.target()
    change_log = ChangeLog(key="id", sequence="delivery_id")
    outputs_df = load(spark, data_dir, "model_outputs")
    _run_streaming_job(
        workspace,
        outputs_df,
        lambda df: jobs.upsert_outputs_stream(df, target, change_log, EMBEDDING),
    )
    return target.table.read().select(
        "id", "delivery_id", "col1", "col2", "employees", *VECTORS
    )


STREAMED_TEXTS_SQL = "SELECT * FROM " + text_vectors(
    "SELECT unnest([col1, col2]) FROM source_changes WHERE change_kind <> 'delete'"
)


def stream_embed_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector store keyed by text from the change stream, embedding only previously unseen texts."""
    workspace = Workspace(spark, "stream-texts")
    store = workspace.table("texts")

    def build_writer(changes_df: DataFrame) -> DataStreamWriter:
        return jobs.store_texts_stream(
            changes_df.filter(f"NOT ({CHANGE_LOG.is_delete})"), store, EMBEDDING
        )

    _run_streaming_job(workspace, load(spark, data_dir, "source_changes"), build_writer)
    return store.read().select("text_value", "embedding")


HOURLY_ERROR_COUNTS_SQL = f"""
SELECT date_trunc('hour', failed_at) AS hour_start, error_code, count(*) AS file_count,
       max(failed_at) AS last_failed_at
FROM {ERROR_FILES} WHERE failed_at IS NOT NULL GROUP BY ALL
"""


def stream_dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by hour and error code from a stream of dead-letter files."""
    # Each micro-batch writes one file per state partition, and the state has only one row per hour and error code.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    workspace = Workspace(session, "stream-errors")
    counts_table = workspace.table("counts")
    _run_streaming_job(
        workspace,
        load(session, data_dir, "error_files"),
        lambda df: jobs.count_errors_stream(df, counts_table, KEY),
    )
    return Table(spark, counts_table.path).read()


def _run_streaming_job(
    workspace: Workspace,
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    inbox_path = f"{workspace.path}/inbox"
    for _ in deliver_in_parts(df, inbox_path, NUM_DELIVERIES):
        run_until_caught_up(
            build_writer(read_inbox_stream(workspace.spark, inbox_path, df.schema))
        )
