"""Tests for jobs that update a populated table: model calls, preservation of unaffected data, and idempotency."""

import math
import random
from dataclasses import replace

import pytest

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
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.plans.incremental import refresh_changes
from vecmill.plans.maintenance import (
    backfill_vectors,
    add_embedding_columns,
    repair_table,
)
from vecmill.plans.merge import ChangeLog, merge_changes
from vecmill.plans.text_store import store_new_texts
from vecmill.sources.error_log import ErrorLog
from vecmill.sources.files import input_files
from vecmill.sources.table import Table
from vecmill.sources.versions import LoadId

OLD_VECTOR = (0.5,) * DIM
CHANGE_SCHEMA = f"number long, kind string, {ITEM_SCHEMA}"
CHANGE_LOG = ChangeLog("id", "number", "kind = 'delete'")


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path)


@pytest.fixture
def watched(model):
    return EmbeddingConfig(["name"], model)


@pytest.mark.parametrize(
    "max_broadcast_rows", [100, -1], ids=["few changes", "many changes"]
)
def test_incremental_refresh_embeds_only_rows_with_missing_stale_or_invalid_vectors(
    spark, target, model, watched, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("vecmill.operators.keys.MAX_BROADCAST_ROWS", max_broadcast_rows)
    stored_rows = [(1, "same", 1, OLD_VECTOR)] * 2 + [
        (2, "old", 1, OLD_VECTOR),
        (3, "short", 1, OLD_VECTOR[1:]),
        (4, "gone", 1, OLD_VECTOR),
    ]
    target.table.replace(
        create_df(
            spark,
            STORED_ITEM_SCHEMA,
            [*stored_rows, (6, "bad", 1, OLD_VECTOR), (7, "None", 1, OLD_VECTOR)],
        )
    )
    items = [
        (1, "same", 9),
        (2, "edited", 1),
        (3, "short", 1),
        (5, "new", None),
        (6, "bad", -1),
        (7, "None", 1),
    ]
    expected = {
        (*item, OLD_VECTOR if item[0] == 1 else hashed(item[1])): 1
        for item in items
        if item[0] != 6
    }
    for job_name in ("first", "second"):
        errors = ErrorLog(spark, str(tmp_path / "errors"), job_name)
        refresh_changes(
            create_df(spark, ITEM_SCHEMA, items),
            replace(target, errors=errors),
            watched,
            "id",
        )
        assert (row_multiset(target.table.read()), model.sent()) == (
            expected,
            ["edited", "new", "short"],
        )
        assert [document["records"] for document in read_error_documents(errors)] == [
            [{"id": 6, "name": "bad", "size": -1}]
        ]


def test_small_incremental_refresh_rewrites_only_affected_files(spark, target):
    target.table.replace(
        create_df(
            spark, STORED_ITEM_SCHEMA, [(1, "a", 1, OLD_VECTOR), (2, None, None, None)]
        ).coalesce(1)
    )
    [unaffected_file] = input_files(target.table.read())
    appended_rows = [
        (3, "c", 1, OLD_VECTOR),
        (4, "d", 1, OLD_VECTOR),
        (5, "e", 1, OLD_VECTOR),
        (5, "e", 1, OLD_VECTOR),
    ]
    target.table.append(
        create_df(spark, STORED_ITEM_SCHEMA, appended_rows).coalesce(1), LoadId("mixed")
    )
    items = [(1, "a", 1), (2, None, None), (3, "c", 1), (4, "edited", 1), (5, "e", 1)]

    stored_df = refresh_changes(
        create_df(spark, ITEM_SCHEMA, items), target, NAME_EMBEDDING, "id"
    )
    origins = ["kept", "none", "kept", "embedded", "kept"]
    vectors = [OLD_VECTOR, None, OLD_VECTOR, hashed("edited"), OLD_VECTOR]
    assert row_multiset(stored_df) == {
        (*item, vector, origin): 1
        for item, vector, origin in zip(items, vectors, origins)
    }
    assert row_multiset(target.table.read()) == row_multiset(
        stored_df.drop("name_origin")
    )
    assert unaffected_file in input_files(target.table.read())


@pytest.mark.parametrize(
    ("max_broadcast_rows", "new_rows"),
    [(100, 0), (-1, 0), (100, 20)],
    ids=["few changes", "many changes", "grown"],
)
def test_incremental_refresh_preserves_load_ids_tombstones_and_extra_columns(
    spark, target, monkeypatch, max_broadcast_rows, new_rows
):
    table = target.table
    schema = f"{ITEM_SCHEMA}, note string"
    load_df = create_df(spark, schema, [(key, "a", 1, "old") for key in (1, 2, 3)])
    refresh_changes(load_df.limit(0), target, NAME_EMBEDDING, "id")
    table.append(load_df, LoadId("daily"))
    changes = [(5, "delete", 3, None, None, None), (6, "update", 1, "a", 1, "old")]
    merge_changes(
        create_df(spark, f"{CHANGE_SCHEMA}, note string", changes),
        target,
        CHANGE_LOG,
        NAME_EMBEDDING,
    )
    add_embedding_columns(table, replace(NAME_EMBEDDING, columns=["note"]))

    monkeypatch.setattr("vecmill.operators.keys.MAX_BROADCAST_ROWS", max_broadcast_rows)
    items = [
        (1, "a", 2, "old"),
        (2, "a", 1, "edited"),
        *((10 + key, "a", 1, None) for key in range(new_rows)),
    ]
    refresh_changes(create_df(spark, schema, items), target, NAME_EMBEDDING, "id")
    table.append(load_df, LoadId("daily"))
    merge_changes(
        create_df(spark, CHANGE_SCHEMA, [(4, "update", 3, "too late", 1)]),
        target,
        CHANGE_LOG,
        NAME_EMBEDDING,
    )
    assert row_multiset(
        table.read().filter("id < 10"), "id", "size", "number", "note_embedding_vector"
    ) == {
        (1, 2, 6, hashed("old")): 1,
        (2, 1, None, None): 1,
    }


def test_merging_scattered_changes_does_not_rewrite_or_list_base_files(
    spark, target, monkeypatch
):
    monkeypatch.setattr("vecmill.sources.table.MAX_UPDATES", 2)
    table, expected = target.table, dict.fromkeys(range(4000), "stored")
    table.replace(
        create_df(
            spark,
            STORED_ITEM_SCHEMA,
            [(key, "stored", 1, OLD_VECTOR) for key in expected],
        ).repartition(20)
    )
    base_layer = table.current().layers[0]
    for batch in range(4):
        keys = range(0, 4000, 20 + batch)
        changes = [
            (
                batch * 4000 + key,
                "delete" if key % 7 == batch else "update",
                key,
                f"{batch}",
                1,
            )
            for key in keys
        ]
        merge_changes(
            create_df(spark, CHANGE_SCHEMA, changes), target, CHANGE_LOG, NAME_EMBEDDING
        )
        expected |= {
            key: None if operation == "delete" else name
            for _, operation, key, name, _ in changes
        }
        assert (
            table.current().layers[0] == base_layer and len(table.current().paths) <= 3
        )

    for _ in range(2):
        assert row_multiset(table.read(), "id", "name") == {
            (key, name): 1 for key, name in expected.items() if name
        }
        assert row_multiset(table.read_tombstones(), "id") == {
            (key,): 1 for key, name in expected.items() if not name
        }
        assert table.compact().files_after == 2


def test_incremental_refresh_creates_missing_target(spark, target):
    refresh_changes(
        create_df(spark, ITEM_SCHEMA, [(1, "a", 1)]), target, NAME_EMBEDDING, "id"
    )
    assert row_multiset(target.table.read()) == {(1, "a", 1, hashed("a")): 1}


def test_backfill_rewrites_only_files_with_missing_or_invalid_vectors(
    spark, table, model, watched
):
    table.replace(
        create_df(
            spark, STORED_ITEM_SCHEMA, [(1, "fine", 1, OLD_VECTOR), (2, None, 1, None)]
        ).coalesce(1)
    )
    [unaffected_file] = input_files(table.read())
    invalid_rows = [
        (3, "lost", -5, None),
        (3, "lost", -5, None),
        (4, "nan", 1, (math.nan,) * DIM),
        (5, "", 1, (1.0,)),
    ]
    table.append(
        create_df(spark, STORED_ITEM_SCHEMA, invalid_rows).coalesce(1), LoadId("flawed")
    )

    assert row_multiset(backfill_vectors(table, watched), "name_reason") == {
        ("absent",): 2,
        ("invalid",): 1,
        (None,): 1,
    }
    assert row_multiset(table.read().filter("id > 2")) == {
        (3, "lost", -5, hashed("lost")): 2,
        (4, "nan", 1, hashed("nan")): 1,
        (5, "", 1, (1.0,)): 1,
    }
    assert unaffected_file in input_files(table.read())
    version = table.current()
    assert backfill_vectors(table, watched).isEmpty() and table.current() == version
    assert set(model.sent()) == {"lost", "nan"}


def test_add_embedding_columns_is_idempotent(spark, table, model, watched):
    table.replace(create_df(spark, ITEM_SCHEMA, [(1, "a", 1), (2, None, 1)]))
    add_embedding_columns(table, watched)
    version = table.current()
    add_embedding_columns(table, watched)
    assert row_multiset(table.read()) == {
        (1, "a", 1, hashed("a")): 1,
        (2, None, 1, None): 1,
    }
    assert (table.current(), model.sent()) == (version, ["a"])


def test_repair_table_is_idempotent(spark, table):
    table.replace(
        create_df(
            spark,
            STORED_ITEM_SCHEMA,
            [(1, "None", 1, OLD_VECTOR)] * 3
            + [(2, "None", 2, None), (3, "a", 3, OLD_VECTOR)],
        )
    )
    source_df = create_df(spark, ITEM_SCHEMA, [(1, None, 9), (2, "None", 9)])
    for expected_counts in ({(2, 1): 1, (0, 0): 2}, {(0, 0): 3}):
        assert (
            row_multiset(
                repair_table(table, source_df, NAME_EMBEDDING, "id", ["name"]),
                "copies_removed",
                "vectors_cleared",
            )
            == expected_counts
        )
        assert row_multiset(table.read()) == {
            (1, None, 1, None): 1,
            (2, "None", 2, None): 1,
            (3, "a", 3, OLD_VECTOR): 1,
        }


def test_insert_quarantines_each_invalid_row_with_its_sqlstate(spark, target):
    target.table.replace(create_df(spark, ITEM_SCHEMA, [(1, "stored", -9)]))
    load_df = create_df(
        spark,
        ITEM_SCHEMA,
        [
            (1, "taken", 1),
            (None, "keyless", -1),
            (2, "negative", -1),
            *[(2, "copy", 1)] * 3,
        ],
    )
    for expected_count in (1, 0):
        assert (
            target.insert(target.screen(load_df, "id"), "id", LoadId("daily")).count()
            == expected_count
        )
    assert row_multiset(target.table.read()) == {
        (1, "stored", -9): 1,
        (2, "copy", 1): 1,
    }
    rejections = [
        (document["records"][0]["name"], document["error_message"][9:14])
        for document in read_error_documents(target.errors)
    ]
    assert dict(rejections) == {
        "taken": "23505",
        "keyless": "23502",
        "negative": "23514",
        "copy": "23505",
    }
    assert len(rejections) == 5


def test_insert_completes_when_all_rows_are_invalid(spark, target):
    target.table.replace(create_df(spark, ITEM_SCHEMA, [(1, "stored", 1)]))
    target.insert(
        target.screen(
            create_df(spark, ITEM_SCHEMA, [(2, "a", -1), (3, "b", -1)]), "id"
        ),
        "id",
        LoadId("daily"),
    )
    assert (target.table.read().count(), len(read_error_documents(target.errors))) == (
        1,
        2,
    )


@pytest.mark.parametrize("seed", range(2))
def test_merge_handles_out_of_order_and_duplicate_changes(spark, target, seed):
    rng = random.Random(seed)
    operations = ["insert", "update", "delete"]
    sizes = [1, 1, None, -1]
    changes = [
        (n, rng.choice(operations), rng.randrange(12), f"text {n}", rng.choice(sizes))
        for n in range(50)
    ]
    expected = {key: (key, "stored", 0, OLD_VECTOR, None) for key in range(8, 16)}
    target.table.replace(
        create_df(spark, STORED_ITEM_SCHEMA, [row[:4] for row in expected.values()])
    )
    for sequence_number, operation, key, name, size in changes:
        if size != -1:
            expected[key] = (
                None
                if operation == "delete"
                else (key, name, size, hashed(name), sequence_number)
            )

    shuffled_changes = rng.sample(changes + changes[::3], len(changes + changes[::3]))
    for batch in range(3):
        merge_changes(
            create_df(spark, CHANGE_SCHEMA, shuffled_changes[batch::3]),
            target,
            CHANGE_LOG,
            NAME_EMBEDDING,
            f"part-{batch}",
        )
    assert row_multiset(target.table.read()) == {
        row: 1 for row in expected.values() if row
    }
    version = target.table.current()
    merge_changes(
        create_df(spark, CHANGE_SCHEMA, changes),
        target,
        CHANGE_LOG,
        NAME_EMBEDDING,
        "again",
    )
    assert target.table.current() == version


def test_merge_embeds_only_latest_valid_upserts_and_deduplicates_errors(
    spark, target, model, watched
):
    target.table.replace(
        create_df(spark, STORED_ITEM_SCHEMA, [(9, "other", 1, OLD_VECTOR)]).coalesce(1)
    )
    [unaffected_file] = input_files(target.table.read())
    changes = [
        (1, "insert", 1, "early", 1),
        (2, "update", 1, "late", 1),
        (4, "delete", 2, "deleted", 1),
    ]
    merge_changes(
        create_df(spark, CHANGE_SCHEMA, changes + [(3, "update", 1, "bad", -1)] * 2),
        target,
        CHANGE_LOG,
        watched,
    )
    assert (model.sent(), len(read_error_documents(target.errors))) == (["late"], 1)
    assert unaffected_file in input_files(target.table.read())


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, target, monkeypatch
):
    def interrupt(table, version):
        raise InterruptedError

    target.table.replace(
        create_df(spark, STORED_ITEM_SCHEMA, [(1, "stored", 1, OLD_VECTOR)])
    )
    changes_df = create_df(
        spark,
        CHANGE_SCHEMA,
        [
            (5, "delete", 1, None, None),
            (6, "insert", 2, "new", 1),
            (7, "insert", 3, "", -1),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", interrupt)
        merge_changes(changes_df, target, CHANGE_LOG, NAME_EMBEDDING, "monday")
    assert row_multiset(target.table.read()) == {(1, "stored", 1, OLD_VECTOR): 1}

    merge_changes(changes_df, target, CHANGE_LOG, NAME_EMBEDDING, "monday")
    assert (
        row_multiset(target.table.read(), "id"),
        len(read_error_documents(target.errors)),
    ) == ({(2,): 1}, 1)


def test_compaction_preserves_tombstones(spark, target):
    target.table.replace(
        create_df(spark, STORED_ITEM_SCHEMA, [(1, "stored", 1, OLD_VECTOR)])
    )
    merge_changes(
        create_df(spark, CHANGE_SCHEMA, [(5, "delete", 1, None, None)]),
        target,
        CHANGE_LOG,
        NAME_EMBEDDING,
    )
    target.table.compact()
    merge_changes(
        create_df(spark, CHANGE_SCHEMA, [(4, "update", 1, "too late", 1)]),
        target,
        CHANGE_LOG,
        NAME_EMBEDDING,
    )
    assert target.table.read().isEmpty()
    assert not any(
        file.startswith(target.table.current().tombstones)
        for file in target.table.unused_files()
    )


def test_text_store_embeds_each_distinct_text_once(spark, table, model):
    config = EmbeddingConfig(["a", "b"], model)
    store_new_texts(
        create_df(
            spark, "a string, b string", [("x", "y"), ("y", None)] * 9
        ).repartition(4),
        table,
        config,
    )
    store_new_texts(
        create_df(spark, "a string, b string", [("y", "Y"), ("None", "")]),
        table,
        config,
    )
    assert model.sent() == ["Y", "x", "y"]
    assert row_multiset(table.read(), "text_value", "embedding") == {
        (text, hashed(text)): 1 for text in "Yxy"
    }
