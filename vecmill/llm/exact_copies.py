"""Exact deduplication that handles data skew, where a single text accounts for a large share of the rows."""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    first,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from vecmill.arguments import require_positive
from vecmill.llm.arrays import group_into_lists, find_run_offsets, to_struct_array
from vecmill.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    checkpoint_and_clean_shuffles,
)
from vecmill.llm.documents import corpus, id_sort_keys, filter_documents, text_hash
from vecmill.llm.lookups import most_frequent
from vecmill.llm.words import WHITE_SPACE

_LOCAL_COMBINE_BYTES = 4 * BLOCK_BYTES
_UNSALTED = -1


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame,
    salts: int = 1024,
    digest: Callable[[bytes], bytes] = sha256,
    salted_digests: int = 1_000_000,
) -> DataFrame:
    """Group documents whose texts are identical ignoring ASCII whitespace, and pick a canonical row for each group.

    Duplicates are aggregated in three stages: within each task, then by digest and salt, and finally across the at
    most ``salts`` candidates per digest. Every stage compares the full content, so a digest collision never merges
    different texts.

    A first pass shuffles only digests to find the most frequent ones, up to ``salted_digests``. The rest are too rare
    to cause skew, so their duplicates all get the same salt and are resolved in the second stage. Most texts are
    therefore shuffled once instead of twice, and the limit never affects the result.

    The text with the most code points is kept, with ties going to the smallest ``doc_id``. Null, empty and blank texts
    form one group. Duplicate rows are all counted, and exactly one row per group is ``kept``, even among identical rows.

    Return one row per input row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    require_positive(salts=salts)
    normalized = corpus(docs, text_hash=text_hash())
    hot_keys = _frequent_digests(normalized, digest, salted_digests)
    combined = map_blocks(
        normalized,
        partial(_combine_block, salts=salts, digest=digest),
        "digest binary, salt int, content binary, n_chars long, doc_id long, text_hash long,"
        " members array<struct<doc_id: long, text_hash: long>>",
        _LOCAL_COMBINE_BYTES,
    )
    local_groups = combined.join(
        broadcast(hot_keys), xxhash64("digest") == col("frequent"), "left"
    ).select(
        "digest",
        when(col("frequent").isNull(), _UNSALTED).otherwise(col("salt")).alias("salt"),
        "content",
        "members",
        struct(
            (-col("n_chars")).alias("shortness"), *id_sort_keys(), "text_hash"
        ).alias("best"),
        size("members").alias("group_size"),
    )

    salted_groups = _combine_groups(local_groups, col("salt")).withColumns(
        {"salt_group": struct("digest", "salt", "best"), "won_salt": col("won")}
    )
    # Unsalted groups and those outranked within their salt need no final merge: null their content and key them separately.
    needs_merge = col("won_salt") & (col("salt") != _UNSALTED)
    merge_input = salted_groups.withColumn("content", when(needs_merge, col("content")))
    passthrough_key = when(~needs_merge, struct("salt", "best", "won_salt"))
    merged_groups = checkpoint_and_clean_shuffles(
        _combine_groups(merge_input, passthrough_key).drop("content", "digest")
    )

    salt_representatives = merged_groups.filter("won_salt").select(
        "salt_group", "best", "group_size", "won"
    )
    return (
        merged_groups.select("salt_group", "won_salt", "members")
        .join(salt_representatives, "salt_group")
        .select("*", posexplode("members").alias("place", "member"))
        .select(
            "member.*",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            (col("won") & col("won_salt") & (col("place") == 0)).alias("kept"),
            "salt_group.digest",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep only the canonical row of each group from ``find_exact_duplicates``, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs), col("kept"), once=True)


def _frequent_digests(
    docs: DataFrame, digest: Callable[[bytes], bytes], limit: int
) -> DataFrame:
    """Return a ``frequent`` column with the hashes of the top ``limit`` digests that occur in multiple blocks."""

    def compute_digests(block: pa.RecordBatch) -> Columns:
        return {"digest": list(map(digest, dict.fromkeys(_remove_whitespace(block))))}

    digests = map_blocks(
        docs.select("text"), compute_digests, "digest binary", _LOCAL_COMBINE_BYTES
    )
    counts = digests.groupBy(xxhash64("digest").alias("frequent")).count()
    return most_frequent(counts.filter("count > 1"), "frequent", limit)


def _remove_whitespace(block: pa.RecordBatch) -> Iterator[bytes]:
    return (
        text.translate(None, WHITE_SPACE)
        for text in block["text"].cast(pa.large_binary()).to_pylist()
    )


def _combine_block(
    block: pa.RecordBatch, salts: int, digest: Callable[[bytes], bytes]
) -> Columns:
    """Pre-aggregate a block to one row per distinct content, with its members sorted best first."""
    content_to_group: dict[bytes, int] = {}
    group_ids = [
        content_to_group.setdefault(content, len(content_to_group))
        for content in _remove_whitespace(block)
    ]
    rows = to_struct_array(
        group=pa.array(group_ids),
        n_chars=pc.utf8_length(block["text"]),
        doc_id=block["doc_id"],
        text_hash=block["text_hash"],
    )
    ranked = pa.RecordBatch.from_struct_array(rows).sort_by(
        [
            ("group", "ascending"),
            ("n_chars", "descending"),
            ("doc_id", "ascending"),
            ("text_hash", "ascending"),
        ]
    )
    sorted_group_ids = ranked["group"].to_numpy()
    best = ranked.take(find_run_offsets(sorted_group_ids)[:-1])
    return {
        "digest": [digest(content) for content in content_to_group],
        # Salt by partition id so a retried task assigns the same salts regardless of row order.
        "salt": np.full(len(content_to_group), TaskContext.get().partitionId() % salts),
        "content": list(content_to_group),
        **{name: best[name] for name in ("n_chars", "doc_id", "text_hash")},
        "members": group_into_lists(
            ranked.select(["doc_id", "text_hash"]).to_struct_array(),
            sorted_group_ids,
            len(content_to_group),
        ),
    }


def _combine_groups(groups: DataFrame, salt: Column) -> DataFrame:
    """Compute ``best`` and ``group_size`` over groups with the same content and salt, and flag the top-ranked group."""
    rank_window = Window.partitionBy("digest", salt, "content").orderBy("best")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.withColumns(
        {
            "won": row_number().over(rank_window) == 1,
            "best": first("best").over(unbounded_window),
            "group_size": F.sum("group_size").over(unbounded_window),
        }
    )
