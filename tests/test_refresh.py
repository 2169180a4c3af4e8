"""Tests for full refreshes: single-run, resumable and via the CLI."""

import json
import re
from dataclasses import dataclass, replace

import numpy as np
import pytest
from pyspark.errors import PythonException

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
from vecmill.models import BatchModel, HostedModel
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.plans.refresh import refresh_table
from vecmill.plans.resumable import refresh_in_steps
from vecmill.sources.table import Table

ITEMS = [(key, f"item {key}", -1 if key % 7 == 0 else key) for key in range(40)] + [
    (None, None, None)
] * 2
EXPECTED_STORED_ROWS = {
    (*item, hashed(item[1])): ITEMS.count(item) for item in ITEMS if item[2] != -1
}
REJECTED_IDS = [0, 7, 14, 21, 28, 35]


@pytest.fixture(scope="module")
def source_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("source") / "items")
    create_df(spark, ITEM_SCHEMA, ITEMS).coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def source(spark, source_path):
    return spark.read.parquet(source_path)


def read_rejected_ids(target):
    return sorted(
        document["records"][0]["id"] for document in read_error_documents(target.errors)
    )


@pytest.mark.parametrize(("read_batch", "write_batch"), [(1, 4), (10_000, 10_000)])
def test_every_row_is_written_or_rejected_regardless_of_batch_size(
    spark, source, target, read_batch, write_batch
):
    target.table.replace(spark.range(5))
    report = refresh_table(
        source, replace(target, batch_size=write_batch), NAME_EMBEDDING, read_batch
    )
    assert (report.rows_read, report.rows_written, report.rows_rejected) == (42, 36, 6)
    assert (row_multiset(target.table.read()), read_rejected_ids(target)) == (
        EXPECTED_STORED_ROWS,
        REJECTED_IDS,
    )
    assert target.table.read().schema.fields[-1:] == NAME_EMBEDDING.vector_fields()


def test_rejected_row_is_embedded_once_and_saved_with_its_vector(
    spark, target, tmp_path
):
    model = RecordingModel(tmp_path)
    refresh_table(
        create_df(spark, ITEM_SCHEMA, [(1, "good", 1), (None, "bad", -1)]),
        target,
        EmbeddingConfig(["name"], model),
    )
    [document] = read_error_documents(target.errors)
    assert "size_not_negative" in document["error_message"]
    assert document["records"] == [
        {"id": None, "name": "bad", "size": -1, "name_embedding": list(hashed("bad"))}
    ]
    assert model.sent() == ["bad", "good"]


def test_row_with_non_finite_vector_is_rejected(spark, target):
    @dataclass(frozen=True)
    class FloatParsingModel(BatchModel):
        dim: int = DIM

        def load(self):
            return lambda texts: np.array(
                [[float(text)] * DIM for text in texts.to_pylist()]
            )

    refresh_table(
        create_df(spark, ITEM_SCHEMA, [(1, "1", 1), (2, "nan", 1)]),
        target,
        EmbeddingConfig(["name"], FloatParsingModel()),
    )
    assert (row_multiset(target.table.read(), "id"), read_rejected_ids(target)) == (
        {(1,): 1},
        [2],
    )


def test_task_retry_does_not_create_duplicates(source, target, tmp_path):
    model = RecordingModel(tmp_path, fails_on="item 39", fails_once=True)
    refresh_table(
        source,
        replace(target, batch_size=2),
        EmbeddingConfig(["name"], model),
        read_batch_size=1,
    )
    assert (tmp_path / "failed").exists()
    assert (row_multiset(target.table.read()), read_rejected_ids(target)) == (
        EXPECTED_STORED_ROWS,
        REJECTED_IDS,
    )


def test_failed_refresh_leaves_target_unchanged(spark, source, target, tmp_path):
    target.table.replace(spark.range(1))
    with pytest.raises(PythonException, match="the model is down"):
        refresh_table(
            source,
            target,
            EmbeddingConfig(["name"], RecordingModel(tmp_path, fails_on="item 5")),
        )
    assert (row_multiset(target.table.read()), read_rejected_ids(target)) == (
        {(0,): 1},
        [],
    )


@pytest.mark.parametrize(
    ("column", "complaint"), [("title", "no column title"), ("size", "not text")]
)
def test_columns_are_validated_before_writing(
    source, target, tmp_path, column, complaint
):
    with pytest.raises(ValueError, match=complaint):
        refresh_table(source, target, EmbeddingConfig([column]))
    assert not list(tmp_path.iterdir())


def test_batch_sizes_and_column_lists_are_validated(source, target):
    with pytest.raises(ValueError, match="read_batch_size must be at least 1"):
        refresh_table(source, target, NAME_EMBEDDING, read_batch_size=0)
    with pytest.raises(ValueError, match="batch_size must be at least 1"):
        refresh_table(source, replace(target, batch_size=0), NAME_EMBEDDING)
    for columns in ("name", [], ["name", "name"]):
        with pytest.raises(ValueError, match="different column names"):
            EmbeddingConfig(columns)


def test_refresh_is_not_published_if_source_changes_mid_run(spark, target, tmp_path):
    def duplicate_after_first_read(batches):
        yield from list(batches) * (2 if (tmp_path / "read").exists() else 1)
        (tmp_path / "read").touch()

    source_df = (
        create_df(spark, ITEM_SCHEMA, ITEMS)
        .coalesce(1)
        .mapInArrow(duplicate_after_first_read, ITEM_SCHEMA)
    )
    with pytest.raises(RuntimeError, match="the source changed"):
        refresh_table(source_df, target, NAME_EMBEDDING)
    assert not target.table.current().number


def test_target_must_differ_from_source(spark, source, source_path, target):
    target.table.adopt(source_path)
    for df, table in [
        (source, Table(spark, source_path + "/")),
        (target.table.read(), target.table),
    ]:
        with pytest.raises(ValueError, match="is the source"):
            refresh_table(df, replace(target, table=table), NAME_EMBEDDING)


@pytest.mark.parametrize("files", [1, 30])
def test_resumed_refresh_embeds_each_text_once(spark, target, tmp_path, files):
    create_df(spark, ITEM_SCHEMA, ITEMS).coalesce(1).repartition(files).write.parquet(
        str(tmp_path / "items")
    )
    source_df = spark.read.parquet(str(tmp_path / "items"))
    model = RecordingModel(tmp_path)
    embedding = EmbeddingConfig(["name"], model)
    assert not refresh_in_steps(source_df, target, embedding, steps=3, max_steps=2)
    assert 0 < len(model.sent()) < 40 and not target.table.current().number
    for _ in range(2):
        assert refresh_in_steps(source_df, target, embedding, steps=3)
    assert (row_multiset(target.table.read()), read_rejected_ids(target)) == (
        EXPECTED_STORED_ROWS,
        REJECTED_IDS,
    )
    assert len(model.sent()) == 40 and target.table.current().number == 1


@pytest.mark.parametrize("commits_before_the_stop", [0, 1, 2])
def test_refresh_resumes_when_interrupted_before_each_commit(
    source, target, monkeypatch, commits_before_the_stop
):
    original_publish = Table.publish
    remaining_commits = iter(range(commits_before_the_stop))

    def publish_or_interrupt(table, version):
        if next(remaining_commits, None) is None:
            raise InterruptedError
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", publish_or_interrupt)
        refresh_in_steps(source, target, NAME_EMBEDDING, steps=2)
    assert refresh_in_steps(source, target, NAME_EMBEDDING, steps=2)
    assert (row_multiset(target.table.read()), read_rejected_ids(target)) == (
        EXPECTED_STORED_ROWS,
        REJECTED_IDS,
    )


def test_rerunning_completed_refresh_does_not_overwrite_newer_version(
    spark, source, target
):
    refresh_in_steps(source, target, NAME_EMBEDDING, steps=1)
    target.table.replace(spark.range(1))
    assert refresh_in_steps(source, target, NAME_EMBEDDING, steps=1)
    assert row_multiset(target.table.read()) == {(0,): 1}


def test_resume_rejects_changed_arguments(source, target):
    refresh_in_steps(source, target, NAME_EMBEDDING, steps=2, max_steps=1)
    with pytest.raises(ValueError, match="other source files or arguments"):
        refresh_in_steps(source, target, NAME_EMBEDDING, steps=3)
    other_model = HostedModel("https://models.invalid", "other", DIM)
    for other_embedding in (
        replace(NAME_EMBEDDING, model=other_model),
        replace(NAME_EMBEDDING, missing=[""]),
    ):
        with pytest.raises(ValueError, match="other source files or arguments"):
            refresh_in_steps(source, target, other_embedding, steps=2)


def build_cli_args(source, output_dir):
    return [
        f"--read_from_table={source}",
        "--write_to_table_prefix=items",
        f"--error_path={output_dir}/errors",
        "--read_batch_size=5",
        "--write_batch_size=100",
        f"--target_folder={output_dir}",
        f"--dim={DIM}",
        "--columns=name",
        "--check=size_not_negative=size >= 0",
    ]


def test_cli_refreshes_from_catalog_table(spark, source, tmp_path, capsys):
    source.createOrReplaceTempView("items")
    cli.main(build_cli_args("items", tmp_path))
    report = json.loads(capsys.readouterr().out)
    job_name = report.pop("job_name")
    assert (
        re.search(r"-\d{4}(-\d\d){5}$", job_name)
        and (tmp_path / "errors" / job_name).is_dir()
    )
    assert report == dict(
        target_table="items_test",
        rows_read=42,
        rows_written=36,
        rows_rejected=6,
        name_vectors=34,
    )
    assert (
        row_multiset(cli.read_source(spark, f"{tmp_path}/items_test"))
        == EXPECTED_STORED_ROWS
    )


def test_cli_registers_target_in_catalog_after_each_run(spark, source, tmp_path):
    for df, expected in [
        (source, EXPECTED_STORED_ROWS),
        (source.filter("id = 1"), {(1, "item 1", 1, hashed("item 1")): 1}),
    ]:
        df.createOrReplaceTempView("items")
        cli.run(spark, cli.parse_arguments(build_cli_args("items", tmp_path)))
        assert row_multiset(spark.newSession().table("items_test")) == expected


def test_cli_accepts_word_weights_table(spark, source_path, tmp_path):
    create_df(
        spark, "token string, weights array<float>", [("item", [2.0] * DIM)]
    ).createOrReplaceTempView("weights")
    cli.run(
        spark,
        cli.parse_arguments(
            [*build_cli_args(source_path, tmp_path), "--model_weights=weights"]
        ),
    )
    target_df = cli.read_source(spark, f"{tmp_path}/items_test")
    assert row_multiset(target_df, "name_embedding_vector") == {
        ((2.0,) * DIM,): 34,
        (None,): 2,
    }


def test_cli_accepts_hosted_model_url(spark, tmp_path):
    response_path = tmp_path / "answer.json"
    response_path.write_text(
        json.dumps({"data": [{"index": 0, "embedding": [3.0] * DIM}]})
    )
    create_df(spark, ITEM_SCHEMA, [(1, "a", 1)]).createOrReplaceTempView("one_item")
    model_args = [f"--model_url={response_path.as_uri()}", "--model_name=some-model"]
    cli.run(
        spark, cli.parse_arguments([*build_cli_args("one_item", tmp_path), *model_args])
    )
    assert row_multiset(cli.read_source(spark, f"{tmp_path}/items_test")) == {
        (1, "a", 1, (3.0,) * DIM): 1
    }


@pytest.mark.parametrize("left_out", range(5))
def test_cli_exits_on_missing_required_argument(source_path, tmp_path, left_out):
    args = build_cli_args(source_path, tmp_path)
    del args[left_out]
    with pytest.raises(SystemExit):
        cli.main(args)
    assert not list(tmp_path.iterdir())


def test_cli_rejects_target_with_same_name_as_source(spark, tmp_path):
    with pytest.raises(ValueError, match="is the source"):
        cli.run(spark, cli.parse_arguments(build_cli_args("Items_Test", tmp_path)))
    assert not list(tmp_path.iterdir())
