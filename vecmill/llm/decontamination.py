"""Benchmark decontamination: detect and remove documents that overlap a benchmark, using per-shard suffix arrays.

Corpus text is never shuffled: each task indexes the shards it reads and searches them for the entire benchmark. A
benchmark larger than ``part_bytes`` is split into parts of that size, which tasks read from a checkpoint.
Tokenization lowercases A-Z and splits on any non-alphanumeric ASCII character.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    zip_with,
)

from vecmill.arguments import require_positive
from vecmill.llm.arrays import (
    bounded_slices,
    interval_coverage,
    group_into_lists,
    concat_ranges,
    find_run_offsets,
)
from vecmill.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    checkpoint_and_clean_shuffles,
    make_table_builder,
)
from vecmill.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    corpus,
    id_sort_keys,
    filter_documents,
    repeated,
    text_hash,
    sanitized_text,
)
from vecmill.llm.suffix_array import SENTINEL, SuffixArray, SuffixOrder
from vecmill.llm.words import ASCII_SEPARATORS, Words

_PARTS_PER_TASK = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the words in each document covered by an exact match with a window of ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Null and empty
    texts have no words in either input. Duplicate items count once. Items with a null id match but are not listed.

    Return one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` (as sorted strings),
    ``spans`` (zero-based, half-open ranges of matched words) and ``longest_match`` (``length`` and ``start`` of the
    longest match that begins with a window, with ties going to the earliest; null for an uncontaminated document).
    """
    require_positive(window_words=window_words)
    matches = _search_shards(
        corpus(docs, text_hash=text_hash()),
        benchmark,
        partial(_Shard.hits, window_words=window_words),
        "doc_id long, text_hash long, n_words long, hit array<int>, item_ids array<string>, length int, start int",
        part_bytes,
    )

    def union_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

    longest = max_by(struct("length", "start"), struct("length", -col("start")))
    merged = matches.groupBy(*DOCUMENT_KEY_COLUMNS, "n_words").agg(
        union_arrays("hit"),
        union_arrays("item_ids"),
        longest.alias("longest"),
        count_if("in_first_part").alias("copies"),
    )
    return repeated(merged, "copies").select(
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        array_compact("item_ids").alias("item_ids"),
        _spans(col("hit")).alias("spans"),
        when(F.size("hit") > 0, col("longest")).alias("longest_match"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving duplicates and all columns."""
    return filter_documents(
        docs,
        find_contamination(docs, benchmark, window_words),
        col("n_hit") == 0,
        once=False,
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact corpus match starting at each word of each benchmark item.

    Return ``item_id`` (as a string), ``item_start``, ``length`` (in words), ``doc_id`` and ``doc_start``. Ties go to
    the smallest id and start. Words that do not occur in the corpus produce no row.
    """
    schema = "item_id string, item_start int, length int, doc_id long, doc_start int"
    matches = _search_shards(
        corpus(docs), benchmark, _Shard.longest_matches, schema, part_bytes
    )
    best = F.min(struct(-col("length"), *id_sort_keys(), "doc_start", "length")).alias(
        "best"
    )
    grouped = matches.groupBy("item_id", "item_start").agg(best)
    return grouped.select(
        "item_id", "item_start", "best.length", "best.doc_id", "best.doc_start"
    )


class _BenchmarkItems(NamedTuple):
    """One part of the benchmark, with words dictionary-encoded against the part's own vocabulary."""

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray


def _serialize_items(items: pa.Table) -> bytes:
    """Tokenize items and pickle the ``_BenchmarkItems`` fields as a tuple, as tasks may be unable to import the class."""
    words = Words(items["text"].combine_chunks(), ASCII_SEPARATORS)
    return pickle.dumps(
        (
            pa.concat_arrays(items["item_id"].chunks),
            *words.vocabulary(),
            words.offsets,
            words.owners,
        )
    )


class _Shard:
    """Documents sorted by id, with their suffix array. Positions count words plus one sentinel after each text."""

    def __init__(self, block: pa.RecordBatch, items: _BenchmarkItems):
        self.block, self.items = block, items
        self.words = Words(self.block["text"], ASCII_SEPARATORS)
        codes = (
            pc.index_in(self.words.spaced, items.vocabulary)
            .fill_null(SENTINEL)
            .to_numpy()
        )
        corpus_codes = np.insert(codes, self.words.offsets[1:], SENTINEL)
        self.order = SuffixOrder(
            np.concatenate(
                (corpus_codes, np.insert(items.codes, items.offsets[1:], SENTINEL))
            )
        )
        self.index = SuffixArray(self.order, np.flatnonzero(corpus_codes != SENTINEL))
        self.doc_offsets = self.words.offsets + np.arange(len(block) + 1)
        self.test_suffixes = (
            len(corpus_codes) + np.arange(len(items.codes)) + items.owners
        )

    def longest_matches(self) -> Columns:
        lengths = self.index.longest_matches(self.test_suffixes)
        matched = np.flatnonzero(lengths)
        bounds = np.stack(
            self.index.occurrences(self.test_suffixes[matched], lengths[matched]),
            axis=1,
        )
        bounds, inverse = np.unique(bounds, axis=0, return_inverse=True)
        earliest = np.array(
            [self.index.positions[low:high].min() for low, high in bounds], np.int64
        )[inverse]
        doc_indices = self._documents_at(earliest)
        item_indices = self.items.owners[matched]
        return {
            "item_id": self.items.ids.take(item_indices),
            "item_start": matched - self.items.offsets[item_indices],
            "length": lengths[matched],
            "doc_id": self.block["doc_id"].take(doc_indices),
            "doc_start": earliest - self.doc_offsets[doc_indices],
        }

    def hits(self, window_words: int) -> Columns:
        widths = np.minimum(np.diff(self.items.offsets), window_words)[
            self.items.owners
        ]
        matched = np.flatnonzero(
            self.index.longest_matches(self.test_suffixes) >= widths
        )
        bounds = self.index.occurrences(self.test_suffixes[matched], widths[matched])
        # Deduplicate windows shared by several items so each is expanded into its occurrences only once.
        (lows, highs, widths), window_ids = np.unique(
            np.stack((*bounds, widths[matched])), axis=1, return_inverse=True
        )
        starts = self.index.positions[concat_ranges(lows, highs)]
        occurrence_windows = np.repeat(np.arange(len(lows)), highs - lows)
        doc_indices = self._documents_at(starts)
        num_docs = len(self.block)

        doc_windows = _distinct(
            pa.table({"window": occurrence_windows, "doc": doc_indices})
        )
        item_windows = _distinct(
            pa.table({"window": window_ids, "item": self.items.owners[matched]})
        )
        doc_items = _distinct(
            doc_windows.join(item_windows, "window", use_threads=False).select(
                ["doc", "item"]
            )
        ).sort_by("doc")

        hit_positions = np.flatnonzero(
            interval_coverage(
                starts, starts + widths[occurrence_windows], self.doc_offsets[-1]
            )
        )
        hit_docs = self._documents_at(hit_positions)
        return {
            **{name: self.block[name] for name in DOCUMENT_KEY_COLUMNS},
            "n_words": self.words.counts,
            "hit": group_into_lists(
                hit_positions - self.doc_offsets[hit_docs], hit_docs, num_docs
            ),
            "item_ids": group_into_lists(
                self.items.ids.take(doc_items["item"].to_numpy()),
                doc_items["doc"].to_numpy(),
                num_docs,
            ),
            **self._longest_quotes(starts, doc_indices),
        }

    def _longest_quotes(self, starts: np.ndarray, doc_indices: np.ndarray) -> Columns:
        lengths = SuffixArray(self.order, self.test_suffixes).longest_matches(starts)
        ranked = np.lexsort((starts, -lengths, doc_indices))
        best = ranked[find_run_offsets(doc_indices[ranked])[:-1]]
        length, start = np.zeros((2, len(self.block)), np.int64)
        length[doc_indices[best]], start[doc_indices[best]] = (
            lengths[best],
            starts[best] - self.doc_offsets[doc_indices[best]],
        )
        return {"length": length, "start": start}

    def _documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_offsets, positions, "right") - 1


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable[[_Shard], Columns],
    schema: str,
    part_bytes: int,
) -> DataFrame:
    """Apply ``search_fn`` to every (shard, benchmark part) pair and add an ``in_first_part`` column to the results."""
    require_positive(part_bytes=part_bytes)
    schema = f"{schema}, in_first_part boolean"
    build_table = make_table_builder(schema)
    parts = _partition_benchmark(benchmark, part_bytes)
    first_part = parts.agg(F.min("part")).first()[0]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, items, part in zip(
                batch["shard"], batch["items"], batch["part"].to_pylist()
            ):
                matches = search_fn(
                    _Shard(
                        pickle.loads(shard.as_buffer()),
                        _BenchmarkItems(*pickle.loads(items.as_buffer())),
                    )
                )
                in_first_part = np.full(len(matches["doc_id"]), part == first_part)
                yield from build_table(
                    {**matches, "in_first_part": in_first_part}
                ).to_batches()

    shards = map_blocks(
        docs,
        lambda block: {"shard": [pickle.dumps(block.sort_by("doc_id"))]},
        "shard binary",
    )
    # Each task reads all parts directly. A broadcast join would first collect them in a single process.
    pairs = shards.crossJoin(parts.coalesce(1).hint("shuffle_replicate_nl"))
    return checkpoint_and_clean_shuffles(pairs.mapInArrow(search_partition, schema))


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> DataFrame:
    """Split the benchmark into one or more rows of ``part`` and serialized ``items``, and checkpoint them.

    A part exceeds ``part_bytes`` only if it holds a single oversized item.
    """
    size = octet_length(concat_ws(" ", "item_id", "text"))
    empty_item = benchmark.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string"), lit("")
    )
    items = benchmark.select(col("item_id").cast("string"), sanitized_text()).toDF(
        "item_id", "text"
    )
    items = items.union(empty_item).withColumn("size", size)
    num_partitions = (
        items.agg(F.sum("size")).first()[0] // (_PARTS_PER_TASK * part_bytes) + 1
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered)
            for part in bounded_slices(table["size"].to_numpy(), part_bytes):
                yield pa.record_batch({"items": [_serialize_items(table[part])]})

    serialized = items.repartition(num_partitions).mapInArrow(
        serialize_partition, "items binary"
    )
    return checkpoint_and_clean_shuffles(
        serialized.withColumn("part", monotonically_increasing_id())
    )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _spans(positions: Column) -> Column:
    """Merge runs of consecutive word positions into half-open ranges. The input must be sorted."""
    starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
