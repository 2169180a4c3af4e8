"""Substring deduplication: remove passages that are exact or near duplicates of passages in earlier documents."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vecmill.llm.arrays import (
    interval_coverage,
    group_into_lists,
    lengths_to_offsets,
    find_run_offsets,
    to_struct_array,
)
from vecmill.llm.block_store import BlockStore, BlockLayout
from vecmill.llm.blocks import (
    Columns,
    checkpoint_and_clean_shuffles,
    make_table_builder,
)
from vecmill.llm.documents import corpus
from vecmill.llm.passage_matching import (
    CANDIDATE_SCHEMA,
    PASSAGE_MATCH_SCHEMA,
    MATCH_SCHEMA,
    SPAN_TYPE,
    PassageMatcher,
)
from vecmill.llm.rare_shingles import EXCERPT_SCHEMA, WINDOW_SCHEMA, RareShingleSelector
from vecmill.llm.words import Words, bytes_to_texts
from vecmill.operators.keys import salted_left_join

_SPAN_FIELDS = ("block", "row", "start", "end")
_SOURCES_PER_SALT = 8192
_WINDOWS_PER_GROUP = 4096
_GROUPS_PER_TASK = 16
_PASSES = 3


def remove_repeated_passages(
    docs: DataFrame,
    matcher: PassageMatcher = PassageMatcher(),
    layout: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Remove every passage that matches one in a document with a smaller ``doc_id``, keeping the first occurrence.

    1. Group each document's passages into compact windows using Cartesian trees, for each of several hash functions.
    2. Pair each window with the earliest window in the corpus that has the same min-hash. This keeps the number of
       pairs linear, rather than quadratic, in the number of documents that contain a passage.
    3. Select passages that appear in enough paired windows as candidates, fetch their sources and compute similarity.
    4. Compare candidates that match none of those sources with the earliest windows and all distinct earlier
       candidates. Their rarest shingles serve as blocking keys, with no loss of recall.

    Exact duplicates are therefore always found, and a near duplicate is missed only if fewer than ``min_votes`` of
    its min-hashes agree with its source's. Words are split on ASCII whitespace, with A-Z lowercased. Null texts,
    short texts and duplicates within a document are left unchanged. If rows share an id, one is treated as the
    earliest.

    Return one row per input row: ``doc_id``, ``n_words``, ``n_shared_words`` (words on either side of a match),
    ``n_removed_words``, the removed ``passages`` (``start`` and ``end`` as zero-based word offsets, and the smallest
    ``source_id``), and the remaining ``text``.
    """
    store = BlockStore(corpus(docs), layout)
    window_pairs = checkpoint_and_clean_shuffles(
        store.look_up(matcher.first_windows, matcher.earliest_windows)
    )
    candidates = checkpoint_and_clean_shuffles(
        store.combine(window_pairs, matcher.candidates, CANDIDATE_SCHEMA)
    )
    verified = checkpoint_and_clean_shuffles(
        store.combine(
            _with_source_text(candidates, store, matcher), matcher.verify, MATCH_SCHEMA
        )
    )
    excerpt_spans = (
        verified.filter("is_open IS NOT NULL")
        .select("is_open", *_SPAN_FIELDS)
        .distinct()
    )
    excerpt_store = BlockStore(
        store.combine(
            excerpt_spans, partial(_extract_excerpts, matcher=matcher), EXCERPT_SCHEMA
        ),
        layout,
    )
    matches = (
        verified.filter("is_open IS NULL")
        .drop("is_open")
        .unionByName(_match_unresolved_passages(excerpt_store, matcher))
    )

    source_end = col("source_start") + col("end") - col("start")
    source_spans = (
        matches.select("source_block", "source_row", "source_start", source_end)
        .toDF(*_SPAN_FIELDS)
        .distinct()
    )
    spans = matches.select(
        *_SPAN_FIELDS, "source_id", lit(True).alias("removed")
    ).unionByName(
        source_spans.withColumn("removed", lit(False)), allowMissingColumns=True
    )
    return store.combine(
        spans,
        _remove_block_spans,
        "doc_id long, n_words long, n_shared_words long, n_removed_words long,"
        " passages array<struct<start: int, end: int, source_id: long>>, text string",
    )


def _with_source_text(
    candidates: DataFrame, store: BlockStore, matcher: PassageMatcher
) -> DataFrame:
    """Add the source ``passage`` and ``source_id`` to each candidate, fetching each distinct source span only once."""
    candidates_with_span = candidates.filter("span IS NOT NULL")
    source_spans = candidates_with_span.select("span.*").distinct()
    passages = store.combine(
        source_spans,
        _fetch_passages,
        f"span {SPAN_TYPE}, source_id long, passage string",
    )
    candidates_with_text = salted_left_join(
        candidates_with_span, passages, "span", spread_by="block"
    )
    return candidates_with_text.unionByName(
        candidates.filter("span IS NULL"), allowMissingColumns=True
    )


def _fetch_passages(_number: int, block: pa.RecordBatch, spans: pa.Table) -> Columns:
    unique_rows, inverse_indices = np.unique(
        spans["row"].to_numpy(), return_inverse=True
    )
    words = Words(block["text"].take(unique_rows))
    byte_starts = words.starts[
        words.offsets[inverse_indices] + spans["start"].to_numpy()
    ]
    byte_ends = words.ends[words.offsets[inverse_indices] + spans["end"].to_numpy() - 1]
    text_bytes = words.data.tobytes()
    return {
        "span": to_struct_array(
            **{name: spans[name].combine_chunks() for name in _SPAN_FIELDS}
        ),
        "source_id": block["doc_id"].take(unique_rows[inverse_indices]),
        "passage": pa.array(
            [
                text_bytes[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ],
            pa.binary(),
        ),
    }


def _extract_excerpts(
    number: int, block: pa.RecordBatch, spans: pa.Table, matcher: PassageMatcher
) -> Columns:
    """Extract one excerpt per contiguous run of passages in ``spans`` and flag the unresolved (open) passages."""
    row_bases = spans["row"].to_numpy().astype(np.int64) << 32
    tail_words = matcher.passage_words - 1
    starts = row_bases + spans["start"].to_numpy()
    stops = row_bases + spans["end"].to_numpy() - tail_words
    run_starts = np.sort(starts)
    run_stops = np.sort(stops)
    run_offsets = find_run_offsets(np.cumsum(run_starts > np.roll(run_stops, 1)))
    run_starts = run_starts[run_offsets[:-1]]
    run_stops = run_stops[run_offsets[1:] - 1]

    is_open = spans["is_open"].to_numpy()
    offsets = lengths_to_offsets(run_stops - run_starts)
    shifts = (offsets[:-1] - run_starts)[
        np.searchsorted(run_starts, starts[is_open], "right") - 1
    ]
    open_mask = interval_coverage(
        starts[is_open] + shifts, stops[is_open] + shifts, offsets[-1]
    ).astype(np.uint8)
    locations = {
        "block": np.full(len(run_starts), number),
        "row": run_starts >> 32,
        "start": run_starts & 0xFFFFFFFF,
    }
    passages = _fetch_passages(
        number,
        block,
        pa.table({**locations, "end": (run_stops & 0xFFFFFFFF) + tail_words}),
    )
    return {
        **locations,
        "doc_id": passages["source_id"],
        "text": passages["passage"],
        "open": bytes_to_texts(open_mask, offsets),
    }


def _fetch_windows(number: int, excerpts: pa.RecordBatch, windows: pa.Table) -> Columns:
    """Add each window's text and convert its position from excerpt to document coordinates."""
    excerpt_locations = excerpts.select(["block", "row", "start"]).take(
        windows["row"].to_numpy()
    )
    return {
        **dict(zip(windows.column_names, windows.columns)),
        **_fetch_passages(number, excerpts, windows),
        "block": excerpt_locations["block"],
        "row": excerpt_locations["row"],
        "start": excerpt_locations["start"].to_numpy() + windows["start"].to_numpy(),
    }


def _match_unresolved_passages(store: BlockStore, matcher: PassageMatcher) -> DataFrame:
    """Find the earliest match for each unresolved (open) passage across all excerpts in ``store``.

    The combined text of all windows can be larger than the corpus, so the keys are split across several passes.
    """
    selector = RareShingleSelector(matcher)
    windows = checkpoint_and_clean_shuffles(
        store.combine(
            store.look_up(selector.counts, selector.totals),
            selector.windows,
            WINDOW_SCHEMA,
        )
    )
    key_stats = checkpoint_and_clean_shuffles(
        windows.groupBy("key")
        .agg(count("*").alias("size"), count_if("is_open").alias("open"))
        .filter("open > 0 AND size > 1")
        .withColumn("salts", ceil(col("size") / _SOURCES_PER_SALT))
        .withColumn("parts", ceil(col("open") / _SOURCES_PER_SALT))
    )
    replicated_row_count = col("size") * col("parts") + col("open") * (col("salts") - 1)
    num_groups = math.ceil(
        (key_stats.agg(F.sum(replicated_row_count)).first()[0] or 1)
        / _WINDOWS_PER_GROUP
    )
    num_passes = min(_PASSES, math.ceil(num_groups / _GROUPS_PER_TASK))
    windows_with_salts = salted_left_join(
        windows, key_stats.select("key", "salts", "parts"), "key", spread_by="block"
    )
    candidate_windows = checkpoint_and_clean_shuffles(
        windows_with_salts.filter("salts IS NOT NULL")
    )
    batches = (
        candidate_windows.filter(col("key") % num_passes == pass_index)
        for pass_index in range(num_passes)
    )
    matches = reduce(
        DataFrame.union,
        [
            _match_windows_by_key(
                batch, store, matcher, math.ceil(num_groups / num_passes)
            )
            for batch in batches
        ],
    )

    source_cols = ("source_id", "source_block", "source_row")
    earliest_match_expr = F.min(
        struct(isnull("source_id"), *source_cols, "source_passage", "start", "end")
    ).alias("first")
    earliest_matches = (
        matches.groupBy("block", "row", "passage")
        .agg(earliest_match_expr)
        .select("block", "row", "passage", "first.*")
    )
    source_start = col("source_passage") + col("start") - col("passage")
    return checkpoint_and_clean_shuffles(
        earliest_matches.select(
            *_SPAN_FIELDS, *source_cols, source_start.alias("source_start")
        )
    )


def _match_windows_by_key(
    candidate_windows: DataFrame,
    store: BlockStore,
    matcher: PassageMatcher,
    groups: int,
) -> DataFrame:
    """Compare windows that share a key, using salting to keep groups small even for skewed keys.

    Each key's source windows are hashed into ``salts`` buckets and its unresolved windows into ``parts`` buckets.
    Windows are replicated so that every (part, salt) combination is compared.
    """
    num_partitions = max(
        min(candidate_windows.sparkSession.sparkContext.defaultParallelism, groups),
        math.ceil(groups / _GROUPS_PER_TASK),
    )
    windows_with_text = store.combine(
        candidate_windows,
        _fetch_windows,
        "key long, salts long, parts long, is_open boolean,"
        " block long, row int, start int, source_id long, passage string",
    )
    location_hash = xxhash64("block", "row", "start")
    num_salts = col("salts")
    num_parts = col("parts")
    cell = col("cell")
    salt = pmod(location_hash, num_salts)
    part_start = pmod(xxhash64(location_hash), num_parts) * num_salts
    source_cells = sequence(salt, num_parts * num_salts - 1, num_salts)
    open_cells = sequence(part_start, part_start + num_salts - 1)
    target_cells = when(
        col("is_open"), array_union(source_cells, open_cells)
    ).otherwise(source_cells)
    replicated_windows = windows_with_text.withColumn(
        "cell", explode(target_cells)
    ).withColumns(
        {
            "is_source": cell % num_salts == salt,
            "is_open": col("is_open") & (cell - cell % num_salts == part_start),
            "group": pmod(F.hash("key") + cell, lit(groups)).cast("int"),
        }
    )
    build_table = make_table_builder(PASSAGE_MATCH_SCHEMA)

    def search_group(group: pa.Table) -> pa.Table:
        return build_table(matcher.search(group))

    return checkpoint_and_clean_shuffles(
        replicated_windows.repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(search_group, PASSAGE_MATCH_SCHEMA)
    )


def _remove_block_spans(
    _number: int, block: pa.RecordBatch, spans: pa.Table
) -> Columns:
    words = Words(block["text"])
    spans = spans.sort_by("source_id")
    row_offsets = words.offsets[spans["row"].to_numpy()]
    starts = row_offsets + spans["start"].to_numpy()
    ends = row_offsets + spans["end"].to_numpy()
    is_removed = spans["removed"].to_numpy()
    shared_indices = np.flatnonzero(interval_coverage(starts, ends, len(words)))
    removed_indices = np.flatnonzero(
        interval_coverage(starts[is_removed], ends[is_removed], len(words))
    )

    run_offsets = find_run_offsets(
        removed_indices - np.arange(len(removed_indices)), words.owners[removed_indices]
    )
    first_words = removed_indices[run_offsets[:-1]]
    last_words = removed_indices[run_offsets[1:] - 1]
    rows = words.owners[first_words]
    _, min_source_indices = np.unique(
        np.searchsorted(first_words, starts[is_removed], "right"), return_index=True
    )
    passages = to_struct_array(
        start=first_words - words.offsets[rows],
        end=last_words + 1 - words.offsets[rows],
        source_id=spans["source_id"]
        .combine_chunks()
        .filter(is_removed)
        .take(min_source_indices),
    )

    removed_byte_ranges = np.stack(
        (words.starts[first_words], words.ends[last_words]), axis=1
    )
    segment_lengths = np.diff(
        removed_byte_ranges.ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[words.text_offsets[1:] - 1] = False
    removed_byte_counts = np.bincount(
        rows, removed_byte_ranges[:, 1] - removed_byte_ranges[:, 0], len(block)
    ).astype(np.int64)
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_shared_words": np.diff(np.searchsorted(shared_indices, words.offsets)),
        "n_removed_words": np.diff(np.searchsorted(removed_indices, words.offsets)),
        "passages": group_into_lists(passages, rows, len(block)),
        "text": bytes_to_texts(
            words.data[keep_mask],
            lengths_to_offsets(np.diff(words.text_offsets) - 1 - removed_byte_counts),
        ),
    }
