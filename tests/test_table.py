"""Tests for versioned table storage."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tests.helpers import row_multiset, create_df
from vecmill.functions.vectors import vector_field
from vecmill.operators.rows import estimated_bytes
from vecmill.sources.files import from_uri, input_files
from vecmill.sources.table import ConcurrentWriteError, Table
from vecmill.sources.versions import LoadId


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_writes_one_file_per_batch_and_preserves_existing_files(spark, table):
    table.replace(spark.range(3, numPartitions=1))
    files_before = set(input_files(table.read()))
    table.append(spark.range(7, numPartitions=1), LoadId("daily"), batch_size=3)
    files_after = set(input_files(table.read()))
    assert files_before < files_after and len(files_after - files_before) == 3
    assert ids(table) == [0, 0, 1, 1, 2, 2, 3, 4, 5, 6]


def test_retried_or_empty_load_adds_no_rows(spark, table):
    table.recreate(spark.range(0).schema)
    for load_id, size in [
        (LoadId("daily", 0), 2),
        (LoadId("daily", 0), 2),
        (LoadId("daily", 1), 1),
        (LoadId("other"), 0),
    ]:
        table.append(spark.range(size), load_id)
    assert ids(table) == [0, 0, 1]


def test_load_ids_are_preserved_by_compact_and_reset_by_recreate(spark, table):
    df = spark.range(2)
    for _ in range(2):
        table.recreate(df.schema)
        table.append(df, LoadId("daily"))
        table.compact()
        table.append(df, LoadId("daily"))
        assert ids(table) == [0, 1]


def test_compaction_splits_large_load_across_files_after_small_updates(
    spark, table, monkeypatch
):
    df = spark.range(12_000, numPartitions=4).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    table.replace(df)
    monkeypatch.setattr(
        "vecmill.sources.table._FILE_BYTES", int(estimated_bytes(table.read()) / 3.5)
    )
    for remainder in range(3):
        paths = table.write(df.filter(col("id") % 1000 == remainder))
        table.publish(
            table.hide_keys(table.current(), "id", paths, 12).with_rows(paths)
        )
    assert table.compact().files_after <= 5
    assert ids(table) == list(range(12_000))
    assert max(row_multiset(table.read(), "_metadata.file_path").values()) <= 4000


def test_failed_load_commits_nothing_and_can_be_retried(spark, table):
    table.replace(spark.range(1))
    failing_df = spark.range(10, numPartitions=5).filter(
        assert_true(col("id") < 9).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df, LoadId("daily"), batch_size=1)
    assert ids(table) == [0]
    table.append(spark.range(2), LoadId("daily"))
    assert ids(table) == [0, 0, 1]


def test_old_snapshot_stays_readable_and_its_files_are_listed_as_unused(spark, table):
    table.replace(spark.range(2, numPartitions=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert (row_multiset(snapshot_df), ids(table)) == ({(0,): 1, (1,): 1}, [10, 11])
    assert table.unused_files() == input_files(snapshot_df)


def test_concurrent_write_conflict_raises(spark, table):
    table.replace(spark.range(1))
    stale_version = table.current().with_rows(table.write(spark.range(5, 6)))
    table.append(spark.range(1, 2), LoadId("fast"))
    with pytest.raises(ConcurrentWriteError):
        table.publish(stale_version)
    assert ids(table) == [0, 1]


def test_add_columns_is_metadata_only_and_idempotent(spark, table):
    table.replace(spark.range(1))
    paths = table.current().paths
    for _ in range(2):
        table.add_columns([vector_field("b", 4), vector_field("a", 4)])
    assert (table.current().number, table.current().paths) == (2, paths)
    assert table.read().columns == ["id", "b", "a"] and table.read().schema[
        "a"
    ] == vector_field("a", 4)
    assert row_multiset(table.read()) == {(0, None, None): 1}
    with pytest.raises(ValueError, match="vector length"):
        table.add_columns([vector_field("a", 5)])


def test_copy_on_write_replaces_only_affected_files_and_preserves_adopted_files(
    spark, table, tmp_path
):
    external_dir = tmp_path / "given 100%"
    spark.range(9, numPartitions=3).write.parquet(str(external_dir))
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    table.adopt(str(external_dir))
    assert table.take_out(table.current(), lambda df: df.filter("id > 99"))[1] is None

    base_version, affected_df = table.take_out(
        table.current(), lambda df: df.filter("id = 4")
    )
    assert set(row_multiset(affected_df)) == {(3,), (4,), (5,)}
    table.publish(base_version.with_rows(table.write(affected_df.filter("id != 4"))))
    assert ids(table) == [0, 1, 2, 3, 5, 6, 7, 8]
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents


def test_existing_and_new_readers_resolve_latest_version(spark, table):
    for version_number in range(1, 20):
        table.recreate(spark.range(0).schema)
        assert (
            table.current().number
            == Table(spark, table.path).current().number
            == version_number
        )


def test_catalog_entry_reflects_all_table_changes(spark, table):
    def verify_catalog_and_get_ids():
        df = spark.newSession().sql("SELECT * FROM shared_items")
        assert df.dtypes == table.read().dtypes and row_multiset(df) == row_multiset(
            table.read()
        )
        return sorted(row.id for row in df.collect())

    table.recreate(spark.range(0).schema)
    table.share("shared_items")
    assert verify_catalog_and_get_ids() == []
    other_writer = Table(spark, table.path)
    other_writer.replace(spark.range(6, numPartitions=3))
    other_writer.add_columns([vector_field("a b", 4)])
    other_writer.publish(
        other_writer.hide_keys(
            other_writer.current(), "id", other_writer.write(spark.range(1, 3)), 2
        )
    )
    other_writer.append(spark.range(2, 3), LoadId("again"))
    assert verify_catalog_and_get_ids() == [0, 2, 3, 4, 5]
    base_version, affected_df = other_writer.take_out(
        other_writer.current(), lambda df: df.filter("id = 0")
    )
    other_writer.publish(
        base_version.with_rows(
            other_writer.write(affected_df.withColumn("id", col("id") + 10))
        )
    )
    assert verify_catalog_and_get_ids() == [2, 3, 4, 5, 10]


def test_append_conforms_rows_to_table_schema(spark, table):
    table.replace(create_df(spark, "id long, name string", [(1, "a")]))
    table.append(create_df(spark, "extra string, id int", [("x", 2)]), LoadId("daily"))
    assert row_multiset(table.read()) == {(1, "a"): 1, (2, None): 1}


def test_from_uri_decodes_percent_encoding():
    assert from_uri(Path("/a b/c+d%").as_uri()) == "file:/a b/c+d%"
    assert from_uri("hdfs://host:8020/a%20b") == "hdfs://host:8020/a b"
