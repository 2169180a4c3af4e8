"""Tests for error file I/O, error replay and quarantining during imports. Malformed inputs are synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows
from tests.helpers import (
    DIM,
    ITEM_SCHEMA,
    NAME_EMBEDDING,
    STORED_ITEM_SCHEMA,
    RecordingModel,
    row_multiset,
    read_error_documents,
    create_df,
    hashed,
)
from vecmill.operators.embedding import EmbeddingConfig, validate_model_outputs
from vecmill.operators.error_documents import parse_error_files
from vecmill.operators.rules import REJECTION_COLUMN, refused
from vecmill.plans.imports import ExportReport, attach_vectors, embed_exports
from vecmill.plans.refresh import refresh_table
from vecmill.plans.replay import replay_errors
from vecmill.plans.target import Target
from vecmill.sources.error_log import ErrorLog, read_error_folder
from vecmill.sources.export_files import parse_export_lines, read_export_files


def mark_all_rejected(df):
    return df.withColumn(REJECTION_COLUMN, lit("SQLSTATE 23514: refused"))


def test_error_file_round_trip_preserves_values_and_types(spark, errors, tmp_path):
    schema = "a string, b decimal(30,9), c date, d timestamp_ntz, e struct<at:timestamp_ntz>, f array<float>"
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    populated_row = (
        'a\r\n"b"  ',
        Decimal("123456789012345678901.000000001"),
        date(1913, 1, 2),
        timestamp,
        (timestamp,),
        [1e-5, None],
    )
    df = create_df(
        spark,
        schema,
        [populated_row, ("", None, None, None, (None,), [math.inf]), (None,) * 6],
    )
    errors.write(mark_all_rejected(df))

    parsed_df = parse_error_files(
        read_error_folder(spark, tmp_path / "errors"), df.schema
    )
    assert_same_rows(parsed_df.select("record.*"), df.toArrow())
    assert row_multiset(
        parsed_df.filter("failed_at IS NOT NULL"), "job_name", "error_code"
    ) == {(errors.job_name, "23514"): 3}
    assert [dict.fromkeys(df.columns)] in [
        document["records"] for document in read_error_documents(errors)
    ]


def test_named_step_writes_are_idempotent_and_isolated_per_job(spark, errors, tmp_path):
    other_log = ErrorLog(spark, str(tmp_path / "errors"), "other")
    for log, step in [
        (other_log, "a"),
        (errors, "a"),
        (errors, "a"),
        (errors, "b"),
        (errors, None),
        (errors, None),
    ]:
        log.write(mark_all_rejected(spark.range(1)), step)
    assert (
        len(read_error_documents(other_log)),
        len(read_error_documents(errors)),
    ) == (1, 4)


def test_reads_multiline_documents_and_tolerates_corrupt_files(spark, tmp_path):
    job_dir = tmp_path / "old job+1"
    job_dir.mkdir()
    document = json.dumps({"error_message": "lost", "records": [{"id": 1}]}, indent=2)
    (job_dir / "errors-at-2025-02-03_04-05-06-000007.json").write_text(document)
    (job_dir / "cut.json").write_text(document[:-3])
    (job_dir / "empty 100%.json").touch()
    (job_dir / "bytes.json").write_bytes(b"\xff\xfe\x00")
    parsed_df = parse_error_files(
        read_error_folder(spark, tmp_path), StructType.fromDDL("id long")
    )
    assert row_multiset(
        parsed_df.withColumn("time", col("failed_at").cast("string")),
        "job_name",
        "time",
        "record.id",
    ) == {
        ("old job+1", "2025-02-03 04:05:06.000007", 1): 1,
        ("old job+1", None, None): 3,
    }


def test_parsing_follows_strict_json_rules_where_spark_parser_differs(spark):
    expected = {
        '{"records": [{"id": 1, "x": +INF}]}': (False, None),
        '{"records": [{"id": 1, "x": -INF}]}': (False, None),
        '{"records": [{"id": 1, "x": +Infinity}]}': (False, None),
        '{"records": [{"id": 2, "x": [-Infinity, NaN, "+INF"]}]}': (True, 2),
        '{"records":[{"id":4}],"records":5}': (False, None),
        '{"records":5,"records":[{"id":4}]}': (True, 4),
        '{"records":[{"id":3,"id":"x"}]}': (True, None),
        '{"records":[{"id":3,"\\u0069d":null}]}': (True, None),
        '{"records":[{"id":5,"x":{"id":6}}]}': (True, 5),
        '{"records":[{"x":' + "9" * 1200 + ',"id":7}]}': (True, 7),
        '{"records":[{"id":' + "9" * 5000 + "}]}": (True, None),
        '{"records":[{"id":8},5]}': (False, None),
        '{"records":[[{"id":8}]]}': (False, None),
    }
    files_df = create_df(
        spark, "file_path string, file_text string", [("a", text) for text in expected]
    )
    parsed_df = parse_error_files(files_df, StructType.fromDDL("id long")).select(
        "file_text", "readable", "record.id"
    )
    assert {row.file_text: row[1:] for row in parsed_df.collect()} == expected


def test_replay_rejects_values_that_would_be_coerced_to_null(spark, target):
    target.table.recreate(StructType.fromDDL(STORED_ITEM_SCHEMA))
    cases = [
        ({"name": "a", "name_embedding": [1, "a", 3]}, "rejected"),
        ({"name_embedding": ["a", {"id": 99}, [2]], "name": "a"}, "rejected"),
        ({"name": "a", "name_embedding": "oops"}, "rejected"),
        ({"size": -99999999999}, "rejected"),
        ({"name": "None", "name_embedding": "oops"}, "inserted"),
        ({"name": "a", "name_embedding": None, "size": None}, "inserted"),
    ]
    file_rows = [
        (f"{key}", json.dumps({"records": [record | {"id": key}]}))
        for key, (record, _) in enumerate(cases)
    ]
    outcomes_df = replay_errors(
        create_df(spark, "file_path string, file_text string", file_rows),
        target,
        NAME_EMBEDDING,
        "id",
    )
    assert row_multiset(outcomes_df, "id", "outcome") == {
        (key, outcome): 1 for key, (_, outcome) in enumerate(cases)
    }


def test_replay_inserts_rows_rejected_by_refresh_once_without_calling_model(
    spark, target, tmp_path
):
    refresh_table(
        create_df(spark, ITEM_SCHEMA, [(1, "a", 1), (2, "b c", -1), (None, "d", -1)]),
        target,
        NAME_EMBEDDING,
    )
    files_df = read_error_folder(spark, tmp_path / "errors")
    model = RecordingModel(tmp_path)
    for job_name, outcome in [("first", "inserted"), ("second", "present")]:
        lenient_target = Target(
            target.table, ErrorLog(spark, str(tmp_path / "later"), job_name)
        )
        outcomes_df = replay_errors(
            files_df, lenient_target, EmbeddingConfig(["name"], model), "id"
        )
        assert row_multiset(outcomes_df, "id", "outcome") == {(2, outcome): 1}
        assert row_multiset(target.table.read()) == {
            (1, "a", 1, hashed("a")): 1,
            (2, "b c", -1, hashed("b c")): 1,
        }
        [quarantined] = read_error_documents(lenient_target.errors)
        assert (
            '"name":"d"' in quarantined["records"][0]["file_text"]
            and model.sent() == []
        )


def test_replay_writes_repeated_failures_to_new_error_files(spark, target):
    target.table.recreate(StructType.fromDDL(STORED_ITEM_SCHEMA))
    records = [{"id": 1, "size": -1}, {"id": 2, "name": "short", "name_embedding": [1]}]
    texts = [
        json.dumps({"error_message": "lost", "records": [record]}) for record in records
    ] + ["{"]
    replay_errors(
        create_df(spark, "file_path string, file_text string", list(zip("abc", texts))),
        target,
        NAME_EMBEDDING,
        "id",
    )
    error_records = [
        document["records"][0] for document in read_error_documents(target.errors)
    ]
    assert {record.get("id") or record["file_text"] for record in error_records} == {
        1,
        2,
        "{",
    } and len(error_records) == 3
    assert target.table.read().isEmpty()


def test_rejected_model_output_keeps_vector_when_text_is_missing(spark, target):
    outputs_df = create_df(
        spark, f"{ITEM_SCHEMA}, name_embedding array<float>", [(1, "None", -1, [0.5])]
    )
    target.errors.write(
        refused(validate_model_outputs(target.screen(outputs_df), NAME_EMBEDDING))
    )
    assert read_error_documents(target.errors)[0]["records"] == [
        dict(id=1, name="None", size=-1, name_embedding=[0.5])
    ]


def test_attach_vectors_quarantines_invalid_and_unmatched_vectors(spark, target):
    first_vector, second_vector = (str([value] * DIM) for value in (1, 2))
    matched_rows = [
        (1, 1, "name", first_vector),
        (2, 1, "name", second_vector),
        (3, 1, "name", "[3]"),
        (4, 1, "name", None),
    ]
    unmatched_rows = [
        (5, 9, "name", first_vector),
        (6, None, "name", first_vector),
        (7, 1, "title", first_vector),
    ]
    vectors_df = create_df(
        spark,
        "text_id long, id long, source_column string, vector_text string",
        matched_rows + unmatched_rows,
    )
    attach_vectors(
        create_df(spark, ITEM_SCHEMA, [(1, "a", 1), (2, "b", 1)]),
        vectors_df,
        target,
        NAME_EMBEDDING,
        "id",
    )
    assert row_multiset(target.table.read()) == {
        (1, "a", 1, (2.0,) * DIM, 2): 1,
        (2, "b", 1, None, None): 1,
    }
    records = [
        document["records"][0] for document in read_error_documents(target.errors)
    ]
    quarantined = sorted(
        (record["text_id"], record["vector_text"]) for record in records
    )
    assert quarantined == [
        (3, "[3]"),
        (5, first_vector),
        (6, first_vector),
        (7, first_vector),
    ]


def test_embed_exports_loads_files_and_reports_counts(spark, target, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.jsonl").write_text(
        '{"id": 1, "name": 17}\n[{"id": 2, "size": -1}, 5, null]\n'
    )
    (tmp_path / "export" / "b.jsonl").write_text('true\n{"id": 3\n')
    report = embed_exports(
        read_export_files(spark, tmp_path / "export"),
        StructType.fromDDL(ITEM_SCHEMA),
        target,
        NAME_EMBEDDING,
    )
    assert report == ExportReport(
        lines=4, malformed_lines=1, records=2, skipped_values=3
    )
    assert row_multiset(target.table.read()) == {
        ("a.jsonl", 1, "17", None, hashed("17")): 1
    }
    records = sorted(
        (document["records"][0] for document in read_error_documents(target.errors)),
        key=repr,
    )
    assert (records[0]["id"], records[1:]) == (
        2,
        [{"file_name": "b.jsonl", "line_text": '{"id": 3'}],
    )


def test_export_parsing_returns_null_for_type_mismatch_or_overflow(spark):
    lines_df = create_df(
        spark,
        "line_text string",
        [('[{"a": 1, "b": true, "c": 127}, {"a": "1", "b": 1, "c": 128}]',)],
    )
    parsed_df = parse_export_lines(
        lines_df, StructType.fromDDL("a double, b boolean, c tinyint")
    )
    assert row_multiset(parsed_df.select(inline("records"))) == {
        (1.0, True, 127): 1,
        (None, None, None): 1,
    }


def test_export_parsing_preserves_large_integers_in_string_fields(spark):
    lines_df = create_df(spark, "line_text string", [('{"name": ' + "7" * 4301 + "}",)])
    parsed_df = parse_export_lines(lines_df, StructType.fromDDL("name string"))
    assert row_multiset(parsed_df.select(inline("records"))) == {("7" * 4301,): 1}
