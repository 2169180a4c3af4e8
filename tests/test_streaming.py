"""Tests for streaming job recovery after a mid-batch failure and restart."""

import json
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tests.helpers import (
    DIM,
    ITEM_SCHEMA,
    NAME_EMBEDDING,
    RecordingModel,
    row_multiset,
    read_error_documents,
    create_df,
    hashed,
)
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.rules import REJECTION_COLUMN
from vecmill.plans.merge import ChangeLog
from vecmill.sources.error_log import read_error_folder
from vecmill.sources.table import Table
from vecmill.streaming import jobs
from vecmill.streaming.inbox import (
    run_until_caught_up,
    deliver_in_parts,
    read_inbox_stream,
)

before_and_after_commit = pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)


@contextmanager
def stopping_at_the_commit(committed):
    original_publish = Table.publish

    def failing_publish(table, version):
        if committed:
            original_publish(table, version)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Table, "publish", failing_publish)
        yield


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Process one batch, interrupt the job while it commits a second, then restart it."""

    def run(job, schema, first_batch, second_batch, committed):
        inbox = str(tmp_path / "inbox")
        create_df(spark, schema, first_batch).write.parquet(f"{inbox}/first")
        run_until_caught_up(
            job(read_inbox_stream(spark, inbox, StructType.fromDDL(schema)))
        )
        create_df(spark, schema, second_batch).write.parquet(f"{inbox}/second")
        with stopping_at_the_commit(committed):
            run_until_caught_up(
                job(read_inbox_stream(spark, inbox, StructType.fromDDL(schema)))
            )
        run_until_caught_up(
            job(read_inbox_stream(spark, inbox, StructType.fromDDL(schema)))
        )

    return run


@before_and_after_commit
def test_rows_and_errors_are_written_exactly_once(run_with_a_stop, target, committed):
    rows = [(1, "a", 1), (2, "b", -1)]
    run_with_a_stop(
        lambda stream: jobs.embed_stream(stream, target, NAME_EMBEDDING),
        ITEM_SCHEMA,
        rows,
        rows,
        committed,
    )
    assert row_multiset(target.table.read()) == {(1, "a", 1, hashed("a")): 2}
    assert len(read_error_documents(target.errors)) == 2


@before_and_after_commit
def test_late_changes_do_not_undo_newer_updates_or_deletes(
    run_with_a_stop, target, committed
):
    log = ChangeLog("id", "number", "kind = 'delete'")
    first_batch = [
        (10, "update", 1, "new", 1),
        (11, "delete", 2, None, None),
        (12, "insert", 3, "doomed", 1),
    ]
    second_batch = [
        (1, "insert", 1, "old", 1),
        (2, "insert", 2, "old", 1),
        (13, "delete", 3, None, None),
    ]
    second_batch += [(14, "update", 1, "bad", -1), (15, "insert", 4, "added", 1)]
    schema = f"number long, kind string, {ITEM_SCHEMA}"
    run_with_a_stop(
        lambda stream: jobs.merge_stream(stream, target, log, NAME_EMBEDDING),
        schema,
        first_batch,
        second_batch,
        committed,
    )
    actual = row_multiset(target.table.read(), "id", "number", "name_embedding_vector")
    assert actual == {(1, 10, hashed("new")): 1, (4, 15, hashed("added")): 1}
    assert len(read_error_documents(target.errors)) == 1


def test_rejected_upsert_does_not_overwrite_existing_row(run_with_a_stop, target):
    def job(stream):
        return jobs.upsert_outputs_stream(
            stream, target, ChangeLog("id", "number"), NAME_EMBEDDING
        )

    first_batch = [(5, 1, "a", 1, [5.0] * DIM), (6, 2, "b", 1, [6.0] * DIM)]
    second_batch = [
        (4, 1, "a", 1, [4.0] * DIM),
        (7, 1, "a", 1, [7.0]),
        (8, 2, "None", 1, [8.0]),
    ]
    run_with_a_stop(
        job,
        f"number long, {ITEM_SCHEMA}, name_embedding array<float>",
        first_batch,
        second_batch,
        committed=False,
    )
    assert row_multiset(target.table.read(), "number", "name_embedding_vector") == {
        (5, (5.0,) * DIM): 1,
        (8, None): 1,
    }
    assert [
        document["records"][0]["name_embedding"]
        for document in read_error_documents(target.errors)
    ] == [[7.0]]


def test_stored_texts_are_not_reembedded(run_with_a_stop, table, tmp_path):
    model = RecordingModel(tmp_path)

    def job(stream):
        return jobs.store_texts_stream(stream, table, EmbeddingConfig(["name"], model))

    run_with_a_stop(
        job, "name string", [("a",), ("a",), (None,)], [("a",), ("b",)], committed=True
    )
    assert (row_multiset(table.read(), "text_value"), model.sent()) == (
        {("a",): 1, ("b",): 1},
        ["a", "b"],
    )


def test_error_files_are_counted_incrementally(spark, table, errors, tmp_path):
    def job():
        error_stream = read_error_folder(spark, tmp_path / "errors", streaming=True)
        return jobs.count_errors_stream(
            error_stream, table, StructField("id", LongType())
        )

    errors.write(
        spark.range(3).withColumn(REJECTION_COLUMN, lit("SQLSTATE 23514: refused"))
    )
    run_until_caught_up(job())
    document = json.dumps({"error_message": "lost", "records": [{}]}, indent=1)
    (tmp_path / "errors" / "late-at-2020-01-01_00-00-00-000000.json").write_text(
        document
    )
    with stopping_at_the_commit(committed=True):
        run_until_caught_up(job())
    run_until_caught_up(job())
    assert row_multiset(table.read(), "error_code", "file_count") == {
        ("23514", 3): 1,
        ("other", 1): 1,
    }


def test_deliveries_become_visible_one_at_a_time(spark, tmp_path):
    deliveries = deliver_in_parts(
        spark.range(9, numPartitions=1), str(tmp_path), parts=3
    )
    assert [
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        for _ in deliveries
    ] == [3, 6, 9]
