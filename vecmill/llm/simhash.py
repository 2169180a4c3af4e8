"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016)."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    size,
    struct,
)

from vecmill.arguments import require_positive
from vecmill.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from vecmill.llm.blocks import BLOCK_BYTES, map_texts, checkpoint_and_clean_shuffles
from vecmill.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from vecmill.llm.documents import corpus, id_sort_keys, filter_documents, text_hash
from vecmill.llm.lookups import LookupTable, packed
from vecmill.llm.words import Words, texts_to_bytes

SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_FINGERPRINTS_PER_BATCH = 1 << 14
_FINGERPRINTS_PER_TASK = 50_000
_BUCKETS_PER_TASK = 50_000


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    The search has no false negatives. Fingerprints are deduplicated first, so each is searched only once. Null and
    blank texts have fingerprint zero and are linked like any other document.

    Return one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest ``doc_id``
    in the component) and ``kept``, which is true for that document, including any exact duplicates of its row.
    """
    fingerprinted = checkpoint_and_clean_shuffles(
        corpus(docs).select(
            struct(*id_sort_keys(), text_hash()).alias("document"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = checkpoint_and_clean_shuffles(
        fingerprinted.select("fingerprint").distinct()
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = (
        LookupTable(roots, "fingerprint")
        .join(fingerprinted, "document")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    components = (
        with_roots.groupBy("root")
        .agg(F.min("document").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_doc = coalesce("first", "document")
    return (
        LookupTable(checkpoint_and_clean_shuffles(components), "root")
        .join(with_roots, "document")
        .select(
            "document.doc_id",
            "document.text_hash",
            "fingerprint",
            canonical_doc["doc_id"].alias("component_id"),
            (col("document") == canonical_doc).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all input columns."""
    return filter_documents(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance),
        col("kept"),
        once=True,
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` forms one shingle.
    """
    require_positive(shingle_words=shingle_words)
    return map_texts(
        text,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        BLOCK_BYTES // 4,
    )


def covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that all include ``fixed_bits``, such that any ``max_distance`` other bits are excluded by one mask.

    Each free bit is assigned a binary vector of length ``max_distance + 1``. The mask for a non-zero vector ``v``
    includes the bits whose vector has an odd dot product with ``v``. For any ``max_distance`` vectors, some ``v`` is
    orthogonal to all of them. Masks are signed to match Spark's integer types.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    free_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not fixed_bits & bit
    ]
    return [
        fixed_bits
        | sum(
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return edges that connect all distinct fingerprints within ``max_distance`` bits, without listing every pair.

    Fingerprints that are equal under a covering mask are bucketed together and compared. Buckets larger than
    ``bucket_size`` are split recursively, using covering masks over the remaining bits, until all are small enough.
    """
    if max_distance < 0 or bucket_size < 1 << max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_size must be at least 2 ** max_distance"
        )
    fingerprints, _ = packed(fingerprints, _FINGERPRINTS_PER_TASK)
    pending, masks, bucketed_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        map_args = [
            arg for mask in masks for arg in (mask, covering_masks(max_distance, mask))
        ]
        child_masks = create_map(*map(lit, map_args)).cast("map<long, array<long>>")
        entries = pending.select(
            "fingerprint", explode(child_masks[col("mask")]).alias("mask")
        ).select(
            "fingerprint",
            struct(
                "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
            ).alias("bucket"),
        )
        if bucketed_dfs:
            entries = entries.distinct()
        sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
        oversized_buckets = LookupTable(
            checkpoint_and_clean_shuffles(sizes.filter(col("size") > bucket_size)),
            "bucket",
        )
        joined = oversized_buckets.join(entries, "fingerprint")
        bucketed_dfs.append(joined.filter("size IS NULL"))
        pending = joined.filter("size IS NOT NULL").select("fingerprint", "bucket.mask")
        masks = [
            mask
            for (mask,) in oversized_buckets.rows.select("bucket.mask")
            .distinct()
            .collect()
        ]

    buckets = (
        reduce(DataFrame.unionByName, bucketed_dfs)
        .groupBy("bucket")
        .agg(collect_set("fingerprint").alias("members"))
    )
    candidate_buckets, _ = packed(
        checkpoint_and_clean_shuffles(
            buckets.filter(size("members") > 1).select("members")
        ),
        _BUCKETS_PER_TASK,
    )
    return candidate_buckets.mapInArrow(
        partial(_link_buckets, max_distance=max_distance), EDGE_SCHEMA
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts)
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_indices = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    first_words = concat_ranges(words.offsets[:-1], words.offsets[:-1] + shingle_counts)
    data, byte_offsets = texts_to_bytes(words.spaced)
    starts = byte_offsets[first_words]
    ends = (
        byte_offsets[
            np.minimum(first_words + shingle_words, words.offsets[text_indices + 1])
        ]
        - 1
    )
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(buffer[start:end], SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    # A histogram per byte takes one eighth as many passes as counting each bit separately.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for bucket_slice in bounded_slices(sizes, _FINGERPRINTS_PER_BATCH):
            members = batch["members"][bucket_slice].flatten().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes[bucket_slice]), sizes[bucket_slice])
            indices, edges = np.arange(len(members)), []
            for offset in range(1, sizes[bucket_slice].max()):
                indices = indices[indices + offset < bucket_ends[indices]]
                pairs = members[np.stack((indices, indices + offset))]
                edges.append(
                    pairs[
                        :,
                        np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                        <= max_distance,
                    ]
                )
            yield contract_to_stars(*np.hstack(edges))
