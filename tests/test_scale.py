"""Tests for behaviour that matters at cluster scale: scan pruning, shuffles and data skew."""

from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    ITEM_SCHEMA,
    NAME_EMBEDDING,
    STORED_ITEM_SCHEMA,
    row_multiset,
    read_error_documents,
    create_df,
    get_physical_plan,
    session_settings,
)
from vecmill.models import WordWeightsModel, word_weights
from vecmill.operators import keys
from vecmill.operators.embedding import EmbeddingConfig, with_vectors
from vecmill.operators.profiling import frequent_values
from vecmill.operators.related import find_related
from vecmill.operators.rows import repartition_for_parallelism
from vecmill.operators.rules import CheckConstraint
from vecmill.plans.merge import ChangeLog, merge_changes
from vecmill.plans.refresh import refresh_table
from vecmill.queries import audits, search
from vecmill.session import materialize, get_shared_folder
from vecmill.sources.versions import LoadId

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_large_source_is_embedded_in_one_stage_with_one_udf(spark):
    df = spark.range(100, numPartitions=50).selectExpr(
        "string(id) AS a", "string(-id) AS b"
    )
    plan = get_physical_plan(
        with_vectors(repartition_for_parallelism(df), EmbeddingConfig(["a", "b"]))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_small_source_is_repartitioned_to_default_parallelism(spark):
    assert (
        repartition_for_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_large_source_with_enough_partitions_is_not_shuffled(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_for_parallelism(
            spark.range(10**9, numPartitions=spark.sparkContext.defaultParallelism)
        )
    )


def test_refresh_does_not_modify_session_conf(spark, target, monkeypatch):
    df = create_df(spark, ITEM_SCHEMA, [(1, "a", 1), (2, "b", -1)])
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"set {args[1:]}")
    )
    assert (
        refresh_table(
            materialize(df), target, NAME_EMBEDDING, read_batch_size=1
        ).rows_written
        == 1
    )


@pytest.mark.parametrize("checks", [[], [CheckConstraint("positive", "size > 0")]])
def test_refresh_does_not_sort_after_embedding(spark, target, checks):
    refresh_table(
        create_df(spark, ITEM_SCHEMA, [(1, "a", 1), (2, "b", -1)]),
        replace(target, checks=checks),
        NAME_EMBEDDING,
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(6)
    )
    plans = [
        recent_executions.apply(i).physicalPlanDescription()
        for i in range(recent_executions.size())
    ]
    *_, write_plan = (plan for plan in plans if "ArrowEvalPython" in plan)
    post_embedding_plan = write_plan.partition("ArrowEvalPython")[0]
    assert "WriteFiles" in post_embedding_plan and "Sort" not in post_embedding_plan


@pytest.mark.parametrize(
    ("condition", "stored", "refused"),
    [("NULL", [3], [1, 2, 4]), ("NOT NULL", [1], [2, 3, 4])],
)
def test_vector_constraints_are_enforced_after_sorting(
    spark, target, condition, stored, refused
):
    target = replace(
        target,
        checks=[
            *target.checks,
            CheckConstraint("vector", f"name_embedding_vector IS {condition}"),
        ],
    )
    refresh_table(
        create_df(
            spark, ITEM_SCHEMA, [(1, "a", 1), (2, "b", -1), (3, None, 1), (4, None, -1)]
        ),
        target,
        NAME_EMBEDDING,
    )
    assert [row.id for row in target.table.read().collect()] == stored
    records = [
        document["records"][0] for document in read_error_documents(target.errors)
    ]
    assert sorted(record["id"] for record in records) == refused
    assert all(
        set(record) <= {"id", "name", "size", "name_embedding"} for record in records
    )


def test_reconciliation_prunes_vector_columns(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert "embedding_vector" not in get_physical_plan(
            audits.reconcile_source_target(spark, small_data)
        )


def test_search_pushes_down_tenant_filter_and_avoids_joins(spark, small_data):
    plan = get_physical_plan(search.nearest_rows_in_tenant(spark, small_data))
    assert (
        "PushedFilters: [In(tenant_id" in plan
        and "WindowGroupLimit" in plan
        and "Join" not in plan
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, NO_BROADCAST_CONF | MANY_PARTITIONS_CONF):
        joined_rows = (
            keys.salted_left_join(skewed_df, lookup_df, "key", "id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len(joined_rows) == 6000 and all(
        row.value == (row.key and -row.key) for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 6000 / 8


def test_sharded_word_weights_match_broadcast_and_deduplicate_tokens_per_block(
    spark, monkeypatch
):
    def check_and_average_shard(tokens, entries):
        assert len(tokens) <= 21 * 500 and len(entries) == len(
            set(entries["word"].to_pylist())
        )
        return original_average_shard(tokens, entries)

    original_average_shard = word_weights._average_shard
    monkeypatch.setattr(word_weights, "_average_shard", check_and_average_shard)
    monkeypatch.setattr(word_weights, "SHARD_BYTES", 100)
    monkeypatch.setattr(word_weights, "BLOCK_ROWS", 500)
    weights_df = spark.range(45).selectExpr(
        "string(id) AS token", "array(float(id)) AS weights"
    )
    texts_df = spark.range(12_000, numPartitions=2).selectExpr(
        "concat(repeat('7 ', 20), id % 50) AS text"
    )
    sharded_df, broadcast_df = (
        with_vectors(
            texts_df, EmbeddingConfig(["text"], WordWeightsModel(weights_df, 1, limit))
        )
        for limit in (0, 1 << 20)
    )
    assert row_multiset(sharded_df) == row_multiset(
        broadcast_df
    ) and "posexplode(weights" not in get_physical_plan(sharded_df)


def test_merge_and_insert_work_when_keys_exceed_broadcast_limit(
    spark, target, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    target.table.replace(
        create_df(
            spark,
            STORED_ITEM_SCHEMA,
            [(1, "stale", 1, None)] * 50 + [(2, "stays", 1, None)],
        )
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        for sequence_numbers in (range(50, 100), range(50)):
            changes_df = create_df(
                spark,
                f"number long, {ITEM_SCHEMA}",
                [(seq, 1, f"text {seq}", 1) for seq in sequence_numbers],
            )
            merge_changes(changes_df, target, ChangeLog("id", "number"), NAME_EMBEDDING)
        target.insert(
            target.screen(
                create_df(spark, ITEM_SCHEMA, [(2, "taken", 1), (3, "new", 1)] * 20)
            ),
            "id",
            LoadId("daily"),
        )
    assert row_multiset(target.table.read(), "id", "name") == {
        (1, "text 99"): 1,
        (2, "stays"): 1,
        (3, "new"): 1,
    }


def test_search_texts_too_long_to_broadcast_are_matched_in_blocks(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr("vecmill.operators.search.MAX_BROADCAST_TEXT_BYTES", 100)
    hits_df = search.search_by_text(spark, odd_data)
    assert "CoGroup" in get_physical_plan(hits_df)
    assert_same_rows(hits_df, run_sql(search.TEXT_MATCHES_SQL, odd_data))


def test_find_related_uses_skew_join_for_hub_vector(spark):
    noisy_vector_expr = "transform(sequence(1, 64), i -> float(1 + if(id = 0, 0, xxhash64(id, i) / 9e19)))"
    vectors_df = spark.range(2000).selectExpr("id", f"{noisy_vector_expr} AS vector")
    conf_overrides = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(
        spark,
        NO_BROADCAST_CONF
        | MANY_PARTITIONS_CONF
        | LOW_SKEW_THRESHOLD_CONF
        | conf_overrides,
    ):
        hits_df = find_related(vectors_df, k=1)
        assert sum(hit.related_id == 0 for hit in hits_df.collect()) > 1000
    assert "skew=true" in get_physical_plan(hits_df)


def test_frequent_values_are_found_regardless_of_partition_distribution(spark):
    text_expr = "CASE WHEN id < 130 THEN 'bunched' WHEN id % 400 = 0 THEN 'scattered' WHEN id % 5 > 0 THEN string(id) END"
    frequent_df = frequent_values(
        spark.range(75_000, numPartitions=6).selectExpr(f"{text_expr} AS text"),
        ["text"],
    )
    assert row_multiset(frequent_df) == {
        ("text", "bunched", 130): 1,
        ("text", "scattered", 187): 1,
    }


def test_materialize_checkpoints_to_shared_folder(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString()
    assert b"ReliableCheckpointRDD" in lineage
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
