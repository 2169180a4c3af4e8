"""Tests against embedded databases: SQLite over DB-API and Spark's bundled Derby over JDBC."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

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
from vecmill import cli
from vecmill.functions.vectors import vector_field
from vecmill.operators.rules import REJECTION_COLUMN, CheckConstraint
from vecmill.plans.database_refresh import DatabaseTarget, Query, refresh_database_table
from vecmill.sources.database import (
    Database,
    copy_to_database,
    insert_in_batches,
    read_jdbc,
    read_query,
    read_table,
)
from vecmill.sources.database.batches import BatchWriter
from vecmill.sources.database.chunks import build_chunk_predicates
from vecmill.sources.database.dialects import PostgresDialect

CHECK = CheckConstraint("size_not_negative", "size >= 0")
ITEMS = [
    (item_id, f"item {item_id}", -1 if item_id in (1, 3, 4, 5) else None)
    for item_id in range(10)
]


@pytest.fixture
def database(tmp_path):
    return Database.from_url(f"sqlite:{tmp_path}/test.db", max_connections=2)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1))
    | st.lists(st.none() | st.text("aB' ")),
    st.integers(1, 5),
)
def test_every_row_is_in_exactly_one_chunk(keys, chunk_rows):
    with closing(sqlite3.connect(":memory:")) as connection:

        def fetch(query):
            return connection.execute(query).fetchall()

        connection.execute("CREATE TABLE t (k)")
        connection.executemany("INSERT INTO t VALUES (?)", [(key,) for key in keys])
        for column in ("k", "_rowid_"):
            predicates = build_chunk_predicates(
                fetch, "t", column, len(keys), chunk_rows
            )
            chunks = [
                fetch(f"SELECT _rowid_ FROM t q WHERE {predicate}")
                for predicate in predicates
            ]
            assert sorted(row_id for chunk in chunks for (row_id,) in chunk) == list(
                range(1, len(keys) + 1)
            )
        assert max(map(len, chunks)) <= chunk_rows


def test_chunking_splits_skewed_null_and_computed_float_keys(database):
    database.execute("CREATE TABLE t (id BIGINT)")
    database.execute("INSERT INTO t VALUES " + ", ".join(f"({i})" for i in range(1000)))
    for key_expr in ("id / 7.0", "max(id, 600)", "nullif(id % 2, 0)"):
        relation = f"(SELECT id, {key_expr} AS k FROM t)"
        predicates = build_chunk_predicates(
            database.fetch, relation, ["k", "id"], 1000, 100
        )
        chunks = [
            database.fetch(f"SELECT id FROM {relation} q WHERE {predicate}")
            for predicate in predicates
        ]
        assert sorted(sum(chunks, [])) == [(i,) for i in range(1000)]
        assert max(map(len, chunks)) <= 100


def test_logs_chunk_size_when_max_chunks_applies(database, caplog):
    database.execute(
        "CREATE TABLE t (k BIGINT)", "INSERT INTO t VALUES (1), (2), (3), (4), (5), (6)"
    )
    with caplog.at_level("INFO", "vecmill"):
        assert (
            len(
                build_chunk_predicates(
                    database.fetch, "t", "k", 6, chunk_rows=1, max_chunks=2
                )
            )
            == 3
        )
    assert "chunks of 3 rows" in caplog.text


def test_database_round_trip_preserves_schema_and_values(spark, database):
    schema = '`odd "name"` string, amount decimal(38,10), share double, data binary'
    populated_row = (
        "007",
        Decimal("1234567890123456789012345678.0000000001"),
        0.1,
        b"\x00",
    )
    df = create_df(spark, schema, [populated_row, (None,) * 4] * 2)
    copy_to_database(df, database, "odd table")
    scan = read_table(spark, database, "odd table", chunk_rows=1)
    assert (scan.row_count, scan.rows.schema, row_multiset(scan.rows)) == (
        4,
        df.schema,
        row_multiset(df),
    )


@pytest.mark.parametrize("chunk_rows", [1, 3, 1000])
def test_read_query_returns_same_rows_for_any_chunk_size(spark, database, chunk_rows):
    database.execute("CREATE TABLE t (k BIGINT)")
    database.execute(
        "INSERT INTO t VALUES (NULL), (5), (5), (5), (-9), (7), (80000000000)"
    )
    query = "SELECT k * 2 AS twice FROM t WHERE k IS NOT 7 -- all but one"
    scan = read_query(
        spark, database, query, StructType.fromDDL("twice long"), "twice", chunk_rows
    )
    assert (scan.row_count, row_multiset(scan.rows)) == (
        6,
        {(None,): 1, (10,): 3, (-18,): 1, (160000000000,): 1},
    )


def test_chunk_read_error_fails_job(spark, database):
    database.execute("CREATE TABLE t (k BIGINT)", "INSERT INTO t VALUES (1)")
    scan = read_table(spark, database, "t")
    database.execute("DROP TABLE t")
    with pytest.raises(PythonException, match="no such table"):
        scan.rows.collect()


def test_read_jdbc_reads_all_rows_across_partitions(spark):
    url = "jdbc:derby:memory:chunks;create=true"
    keys = [None, None, -4, 2, 2, 2, 2, 9, 2**40, 2**62]
    create_df(spark, "k long", [(key,) for key in keys]).write.jdbc(url, "numbers")
    scan = read_jdbc(
        spark, url, 'SELECT "k" FROM numbers', "k", chunk_rows=2, max_connections=3
    )
    assert (scan.row_count, scan.rows.rdd.getNumPartitions()) == (10, 3)
    assert row_multiset(scan.rows) == {(key,): keys.count(key) for key in keys}


@pytest.mark.parametrize(("batch_size", "batches"), [(1, 10), (3, 4), (100, 1)])
def test_batch_insert_rejects_only_invalid_rows(spark, database, batch_size, batches):
    database.execute(
        "CREATE TABLE t (id BIGINT, name TEXT, size INT CONSTRAINT positive CHECK (size > 0))"
    )
    rejected_df = insert_in_batches(
        create_df(spark, ITEM_SCHEMA, ITEMS).coalesce(1), database, "t", batch_size
    )
    message = "IntegrityError: CHECK constraint failed: positive"
    assert row_multiset(rejected_df, "id", REJECTION_COLUMN) == {
        (key, message): 1 for key in (1, 3, 4, 5)
    }
    assert sorted(database.fetch("SELECT * FROM t")) == [
        item for item in ITEMS if item[2] is None
    ]
    assert database.fetch("SELECT COUNT(*) FROM vecmill_batches") == [(batches,)]


def test_batch_with_many_invalid_rows_runs_about_one_statement_per_row(database):
    database.execute("CREATE TABLE t (size INT CHECK (size > 0))")
    rows = [(index, ((index + 1) % 10,)) for index in range(1000)]
    statements = []
    with closing(database.connect()) as connection:
        connection.set_trace_callback(statements.append)
        rejections = BatchWriter(database, "t", "load")._insert(
            connection, ["size"], rows
        )
        connection.commit()
    assert [index for index, _ in rejections] == list(range(9, 1000, 10))
    assert database.fetch("SELECT COUNT(*) FROM t") == [(900,)]
    assert "ROLLBACK TO SAVEPOINT attempt" in statements and len(statements) < 1100


def test_row_rejected_by_after_insert_trigger_is_rolled_back(spark, database):
    database.execute(
        "CREATE TABLE t (id BIGINT, name TEXT, size INT)",
        "CREATE TRIGGER late AFTER INSERT ON t WHEN new.size < 0 BEGIN SELECT RAISE(FAIL, 'negative'); END",
    )
    assert (
        insert_in_batches(create_df(spark, ITEM_SCHEMA, ITEMS), database, "t").count()
        == 4
    )
    assert sorted(database.fetch("SELECT * FROM t")) == [
        item for item in ITEMS if item[2] is None
    ]


@pytest.mark.parametrize("commits_first", [False, True])
def test_task_retry_after_connection_loss_does_not_duplicate_rows(
    spark, database, tmp_path, commits_first
):
    class FlakyConnection(sqlite3.Connection):
        """Connection that fails once, when committing the second batch."""

        def commit(self):
            is_second_batch = self.execute(
                "SELECT COUNT(*) FROM vecmill_batches"
            ).fetchone() == (2,)
            if not is_second_batch or (tmp_path / "broke").exists():
                return super().commit()
            (tmp_path / "broke").touch()
            if commits_first:
                super().commit()
            raise sqlite3.OperationalError("connection lost")

    def connect():
        return sqlite3.connect(
            tmp_path / "test.db", autocommit=False, factory=FlakyConnection
        )

    database.execute("CREATE TABLE t (id BIGINT, name TEXT, size INT CHECK (size > 0))")
    flaky_database = replace(database, connect=connect, max_connections=1)
    rejected_df = insert_in_batches(
        create_df(spark, ITEM_SCHEMA, ITEMS * 2).coalesce(1),
        flaky_database,
        "t",
        batch_size=6,
    )
    assert (tmp_path / "broke").exists()
    assert row_multiset(rejected_df, "id") == {(key,): 2 for key in (1, 3, 4, 5)}
    assert sorted(database.fetch("SELECT * FROM t")) == sorted(
        item for item in ITEMS * 2 if item[2] is None
    )


def test_load_is_idempotent_regardless_of_row_order_or_batch_size(spark, database):
    df = create_df(spark, ITEM_SCHEMA, ITEMS * 2)
    database.create_table("t", df.schema)
    for load_name, input_df, batch_size, expected_copies in [
        ("a", df, 3, 2),
        ("a", df.orderBy("size"), 7, 2),
        ("b", df, 3, 4),
    ]:
        insert_in_batches(input_df, database, "t", batch_size, load_name)
        assert sorted(database.fetch("SELECT * FROM t")) == sorted(
            ITEMS * expected_copies
        )


def test_clone_table_copies_defaults_and_indexes(database):
    database.execute(
        "CREATE TABLE [a (b] (name TEXT, size INT DEFAULT 7)",
        'create unique index "one (name" on [a (b] (lower(name)) WHERE size > 0',
    )
    for _ in range(2):
        database.clone_table("a (b", "copy")
        database.execute(
            "INSERT INTO copy (name) VALUES ('x')", "INSERT INTO copy VALUES ('x', 0)"
        )
    with pytest.raises(sqlite3.IntegrityError, match="UNIQUE"):
        database.execute("INSERT INTO copy (name) VALUES ('X')")
    assert database.fetch("SELECT name FROM pragma_index_list('a (b')") == [
        ("one (name",)
    ]


def test_interrupted_refresh_keeps_rows_and_errors_and_does_not_reembed_stored_rows(
    spark, database, errors, tmp_path, monkeypatch
):
    def interrupt(*_args):
        raise InterruptedError

    items = [
        (item_id, f"item {item_id}", -1 if item_id % 5 < 2 else 1)
        for item_id in range(60)
    ]
    copy_to_database(create_df(spark, ITEM_SCHEMA, items), database, "items")
    source = Query("SELECT * FROM items", StructType.fromDDL(ITEM_SCHEMA), "id")
    target = DatabaseTarget(database, "enriched", errors, [CHECK], batch_size=4)
    model = RecordingModel(tmp_path)
    refresh = partial(refresh_database_table, spark, source, target, waves=3)

    assert refresh(replace(NAME_EMBEDDING, model=model), max_waves=1) is None
    stored_rows = database.fetch("SELECT name FROM enriched")
    error_documents = read_error_documents(errors)
    assert (
        stored_rows
        and error_documents
        and len(stored_rows) + len(error_documents) == len(model.sent()) < 30
    )
    with pytest.raises(ValueError, match="other arguments"):
        refresh(NAME_EMBEDDING)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(errors, "write", interrupt)
        refresh(replace(NAME_EMBEDDING, model=model))

    assert refresh(replace(NAME_EMBEDDING, model=model)).rows_written == 36
    assert sorted(
        document["records"][0]["id"] for document in read_error_documents(errors)
    ) == [i for i in range(60) if i % 5 < 2]
    assert all(
        model.sent().count(name) == 1
        for (name,) in database.fetch("SELECT name FROM enriched")
    )


def test_non_row_level_error_fails_job(spark, database):
    with pytest.raises(PythonException, match="no such table"):
        insert_in_batches(create_df(spark, ITEM_SCHEMA, ITEMS), database, "absent")


def test_refresh_recreates_target_with_key_check_constraint_and_vectors(
    spark, database, errors
):
    copy_to_database(
        create_df(spark, ITEM_SCHEMA, ITEMS), database, "items (all)", key="id"
    )
    database.execute("CREATE TABLE enriched (stale INT)")
    target = DatabaseTarget(database, "enriched", errors, [CHECK], batch_size=2)
    report = refresh_database_table(
        spark, "items (all)", target, NAME_EMBEDDING, read_batch_size=3
    )

    assert (report.rows_read, report.rows_written, report.rows_rejected) == (10, 6, 4)
    stored_df = read_table(spark, database, "enriched").rows
    assert row_multiset(stored_df) == {
        (*item, hashed(item[1])): 1 for item in ITEMS if item[2] is None
    }
    [(vector_text,)] = database.fetch(
        "SELECT name_embedding_vector FROM enriched WHERE id = 0"
    )
    assert vector_text.startswith("[") and vector_text.count(", ") == DIM - 1
    documents = read_error_documents(errors)
    assert sorted(document["records"][0]["id"] for document in documents) == [
        1,
        3,
        4,
        5,
    ]
    assert all(CHECK.name in document["error_message"] for document in documents)
    assert all(
        len(document["records"][0]["name_embedding"]) == DIM for document in documents
    )
    with pytest.raises(sqlite3.IntegrityError):
        database.execute("INSERT INTO enriched (id) VALUES (0)")


@pytest.mark.parametrize(
    ("source", "complaint"),
    [("main.ENRICHED", "is the source"), ("absent", "no table")],
)
def test_invalid_source_leaves_target_unchanged(
    spark, database, errors, source, complaint
):
    database.execute(
        "CREATE TABLE enriched (name TEXT)", "INSERT INTO enriched VALUES ('kept')"
    )
    with pytest.raises(ValueError, match=complaint):
        refresh_database_table(
            spark, source, DatabaseTarget(database, "enriched", errors), NAME_EMBEDDING
        )
    assert database.fetch("SELECT * FROM enriched") == [("kept",)]


@pytest.mark.parametrize(
    "source",
    [
        ["--read_from_table=t"],
        [
            "--read_from_query=SELECT * FROM t",
            "--query_columns=col1 string, col2 string",
        ],
    ],
    ids=["table", "query"],
)
def test_cli_refreshes_database_table(spark, database, tmp_path, source):
    database.execute(
        "CREATE TABLE t (col1 TEXT, col2 TEXT)",
        "INSERT INTO t VALUES ('a', NULL), ('bad', 'b')",
    )
    job_args = [
        *source,
        "--write_to_table_prefix=t",
        "--read_batch_size=1",
        "--write_batch_size=1",
    ]
    target_args = [
        f"--error_path={tmp_path}",
        f"--database=sqlite:{tmp_path}/test.db",
        "--check=not_bad=col1 <> 'bad'",
    ]
    report_df = cli.run(spark, cli.parse_arguments(job_args + target_args))
    assert row_multiset(report_df.drop("job_name")) == {("t_test", 2, 1, 1, 1, 0): 1}


def test_postgres_clone_statements_and_type_mapping():
    dialect = PostgresDialect()
    assert dialect.clone_statements(
        None, "items", 'sales.a"b', [vector_field("v")], [CHECK]
    ) == [
        'CREATE TABLE "sales"."a""b" (LIKE "public"."items" INCLUDING ALL EXCLUDING IDENTITY EXCLUDING GENERATED, '
        '"v" VECTOR(768), CONSTRAINT "size_not_negative" CHECK (size >= 0))'
    ]
    postgres_types = [
        "integer",
        "numeric(14,2)",
        "numeric",
        "timestamp(6) without time zone",
        "jsonb",
        "numeric(5,2)[]",
    ]
    spark_types = [
        dialect.spark_field("a", type_name).dataType.simpleString()
        for type_name in postgres_types
    ]
    assert spark_types == [
        "int",
        "decimal(14,2)",
        "string",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert dialect.spark_field("v", "vector(768)") == vector_field("v")
