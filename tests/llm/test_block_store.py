"""Test request/response lookups between blocks and their checkpointing."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents
from vecmill.llm.block_store import (
    BlockStore,
    BlockLayout,
    unpack_responses,
    hashes_to_keys,
)
from vecmill.llm.blocks import checkpoint_and_clean_shuffles
from vecmill.llm.documents import corpus
from vecmill.llm.words import mix64


@pytest.mark.parametrize("fan_out", [2, 3, 512])
def test_responses_are_routed_to_requesting_block_for_any_fan_out(spark, fan_out):
    store = BlockStore(
        corpus(documents(spark, [(doc_id, "text") for doc_id in range(60)])),
        BlockLayout(12, fan_out),
    )

    def build_requests(block):
        ids = block["doc_id"].to_numpy()
        return np.stack((hashes_to_keys(mix64((ids % 7).astype(np.uint64))), -ids))

    def sum_by_key(requests, _blocks):
        group_ids = np.unique(requests[0], return_inverse=True)[1]
        return (
            slice(None),
            np.bincount(group_ids, requests[1]).astype(np.int64)[None, group_ids],
        )

    def attach_totals(_block_id, block, packets):
        positions, responses = unpack_responses(packets)
        return {"doc_id": block["doc_id"].take(positions), "total": responses[0]}

    actual = store.combine(
        store.look_up(build_requests, sum_by_key),
        attach_totals,
        "doc_id long, total long",
    ).collect()
    assert sorted(actual) == [
        (doc_id, -sum(range(doc_id % 7, 60, 7))) for doc_id in range(60)
    ]


def test_checkpoint_writes_to_shared_dir_and_truncates_shuffle_lineage(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint_and_clean_shuffles(
        spark.range(100).groupBy((col("id") % 3).alias("key")).count()
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert b"Shuffled" not in checkpointed_df.rdd.toDebugString()
    assert sorted(checkpointed_df.collect()) == [(0, 34), (1, 33), (2, 33)]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert corpus(docs).collect() == [(1, "a�b")]
