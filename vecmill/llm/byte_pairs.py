"""Byte-level byte-pair encoding (BPE) and decoding. Merges run as Spark expressions over a constant rank table."""

import base64
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    ceil,
    char,
    col,
    concat,
    element_at,
    flatten,
    from_json,
    get,
    least,
    lit,
    octet_length,
    replace,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from vecmill.llm.arrays import lengths_to_offsets, to_struct_array
from vecmill.llm.blocks import BLOCK_BYTES, Columns, map_blocks, map_texts, text_slices
from vecmill.llm.documents import corpus
from vecmill.llm.lookups import most_frequent
from vecmill.llm.pre_tokens import split_words
from vecmill.llm.words import bytes_to_texts
from vecmill.operators.rows import with_column_evaluated_once

_COUNT_BLOCK_BYTES = 8 * BLOCK_BYTES
_MAX_CACHED_WORD_BYTES = 32
_SHORT_WORD_TOKENS = 32
_MERGES_PER_ROUND = 128


@dataclass(frozen=True)
class BytePairCode:
    """A trained BPE vocabulary. ``ranks`` maps each token to its id, which is also its merge rank."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str) -> "BytePairCode":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame, max_cached_words: int = 1_000_000) -> DataFrame:
        """Tokenize every input row, including those with null or duplicate ids. Null and empty texts have no tokens.

        The result has ``doc_id``, the token ``ids``, and ``packed``: the same ids as little-endian unsigned 32-bit
        integers, the format that training jobs memory-map from disk.

        The most frequent words of up to 32 bytes, at most ``max_cached_words`` of them, are encoded once and
        broadcast. The remaining words are encoded inline by the same expression, so the limit never affects the
        result. Neither texts nor ids are shuffled.
        """
        corpus_df = corpus(docs)
        rank_table = self._pair_subquery(docs.sparkSession).alias("pair_ranks")
        frequent_df = _frequent_words(corpus_df, max_cached_words).select(
            "word", rank_table
        )
        word_cache = frequent_df.select(
            "word", self._merged(col("word"), col("pair_ranks"))
        ).toArrow()
        runs = map_texts(
            col("text"),
            partial(
                _encode_known_words,
                shared=docs.sparkSession.sparkContext.broadcast(word_cache),
            ),
            "array<struct<ids: array<int>, packed: binary, word: string>>",
        )
        ids = flatten(
            zip_with("runs.ids", "rare", lambda cached, rare: array(cached, rare))
        )
        packed = zip_with(
            "runs.packed",
            "rare",
            lambda cached, rare: concat(cached, _pack_token_ids(rare)).cast("string"),
        )
        rare_ids = transform(
            "runs.word", lambda word: self._merged(word, col("pair_ranks"))
        )
        return (
            with_column_evaluated_once(corpus_df, "runs", runs)
            .select("doc_id", "runs", rank_table)
            .select("doc_id", "runs", rare_ids.alias("rare"))
            .select(
                "doc_id",
                flatten(ids).alias("ids"),
                _concat_bytes(packed).alias("packed"),
            )
        )

    def encode_word(self, word: Column) -> Column:
        """Encode a word's bytes as token ids by merging the lowest-ranked adjacent pair until no pair has a rank.

        The bytes are converted to ids up front, so each merge step looks up integers and builds no byte strings.
        """
        rank_table = _large_literal(
            self._ranks_by_pair, "array<map<string, int>>"
        ).cast("array<map<int, int>>")
        return self._merged(word, rank_table)

    def _merged(self, word: Column, pair_ranks: Column) -> Column:
        byte_ids = _large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )
        chars = split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        initial_ids = transform(chars, lambda byte: byte_ids[F.ascii(byte)])

        def encode_with(rank_table: Column) -> Column:
            return _apply_merges(
                initial_ids,
                lambda left, right: rank_table[left.bitwiseXOR(right)][left],
            )

        return (
            when(word == "", array())
            .otherwise(_let(pair_ranks, encode_with))
            .alias("ids")
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
        tokens = [b""] * self._size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        vocab = _large_literal(
            [base64.b64encode(piece).decode() for piece in tokens], "array<binary>"
        ).cast("array<string>")
        return _concat_bytes(
            transform(ids, lambda token_id: get(vocab, token_id))
        ).alias("decoded")

    @cached_property
    def _size(self) -> int:
        return max(self.ranks.values()) + 1

    @cached_property
    def _ranks_by_pair(self) -> list[dict[int, int] | None]:
        """The rank of every mergeable token pair, bucketed by the XOR of the two ids and keyed by the left id.

        Spark map lookups are linear scans, so the pairs are spread over many small maps with the common pairs first.
        """
        buckets: list[dict[int, int]] = [
            {} for _ in range(1 << (self._size - 1).bit_length())
        ]
        for token in sorted(self.ranks, key=self.ranks.get):
            for split_index in range(1, len(token)):
                left = self.ranks.get(token[:split_index])
                right = self.ranks.get(token[split_index:])
                if left is not None and right is not None:
                    buckets[left ^ right][left] = self.ranks[token]
        return [bucket or None for bucket in buckets]

    def _pair_subquery(self, spark: SparkSession) -> Column:
        """Return the pair ranks as a scalar subquery. A literal would add megabytes to every query plan string.

        A lambda cannot reference a subquery directly. Select it alongside plain columns and use it only once, so that
        the optimiser inlines it.
        """
        buckets = pa.array(
            [self._ranks_by_pair], pa.list_(pa.map_(pa.int32(), pa.int32()))
        )
        return spark.createDataFrame(pa.table({"buckets": buckets})).scalar()


def _large_literal(value: list, data_type: str) -> Column:
    """Pass a large constant to Spark as a single JSON string, which the optimiser constant-folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    # Plain indexing would recompute the data type of the whole body for every row.
    return element_at(transform(array(value), body), 1)


def _concat_bytes(chunks: Column) -> Column:
    """Concatenate byte strings, passed as strings because only those join in linear time. The casts are lossless."""
    return array_join(chunks, "").cast("binary")


def _pack_token_ids(ids: Column) -> Column:
    def pack_uint32(token_id: Column) -> Column:
        return concat(*(char(shiftright(token_id, shift)) for shift in (0, 8, 16, 24)))

    return F.encode(array_join(transform(ids, pack_uint32), ""), "ISO-8859-1")


def _apply_merges(
    initial_ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Apply BPE merges to a word. ``aggregate`` cannot exit early, so unneeded steps are skipped a round at a time."""

    def make_state(ids: Column, done: bool) -> Column:
        return struct(ids.alias("parts"), lit(done).alias("done"))

    def merge_best_pair(state: Column) -> Column:
        ids = state["parts"]

        def merge_lowest_rank(ranks: Column) -> Column:
            def merge_at(position: Column) -> Column:
                merged_ids = _merge_pair(ids, position, element_at(ranks, position))
                return when(position.isNull(), make_state(ids, True)).otherwise(
                    make_state(merged_ids, False)
                )

            return _let(array_position(ranks, array_min(ranks)).cast("int"), merge_at)

        return _let(
            zip_with(ids, F.slice(ids, 2, size(ids)), get_rank), merge_lowest_rank
        )

    def iterate(
        max_steps: Column, state: Column, step: Callable[[Column], Column]
    ) -> Column:
        iterations = array_repeat(lit(True), max_steps.cast("int"))
        return aggregate(
            iterations,
            state,
            lambda acc, _: when(acc["done"], acc).otherwise(step(acc)),
        )

    def run_round(state: Column) -> Column:
        return iterate(
            least(size(state["parts"]) - 1, lit(_MERGES_PER_ROUND)),
            state,
            merge_best_pair,
        )

    return _let(
        initial_ids,
        lambda ids: iterate(
            ceil(size(ids) / _MERGES_PER_ROUND), make_state(ids, False), run_round
        )["parts"],
    )


def _merge_pair(ids: Column, position: Column, merged_id: Column) -> Column:
    """Replace the pair starting at the 1-based ``position`` with ``merged_id``.

    In a long word, all later occurrences are replaced too, as subsequent steps would do anyway, so long runs need few
    steps. String replacement on the serialised ids does this left to right and without overlap.
    """
    first_merged = concat(
        F.slice(ids, 1, position - 1),
        array(merged_id),
        F.slice(ids, position + 2, size(ids)),
    )

    def to_string(token_ids: Column) -> Column:
        return concat(
            lit(" "), array_join(token_ids.cast("array<string>"), " , "), lit(" ")
        )

    all_merged = replace(
        to_string(ids),
        to_string(F.slice(ids, position, 2)),
        to_string(array(merged_id)),
    )
    is_short = size(ids) <= _SHORT_WORD_TOKENS
    return when(is_short, first_merged).otherwise(
        split(all_merged, ",").cast("array<int>")
    )


def _frequent_words(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words that are short enough to cache."""
    counts_df = (
        map_blocks(df, _count_words, "word string, count long", _COUNT_BLOCK_BYTES)
        .filter(octet_length("word") <= _MAX_CACHED_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    # Every task has to load the rank table and the number of words is bounded, so coalesce to one partition per core.
    return most_frequent(counts_df, "word", limit).coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )


def _count_words(block: pa.RecordBatch) -> Columns:
    texts = block["text"]
    words = pa.chunked_array(
        split_words(texts[text_slice])[0]
        for text_slice in text_slices(texts, BLOCK_BYTES)
    )
    return dict(zip(("word", "count"), pc.value_counts(words).flatten()))


def _encode_known_words(texts: pa.Array, shared: Broadcast) -> pa.Array:
    """Encode each text as runs: the ``ids`` of cached words, then one uncached ``word`` (empty in the last run)."""
    cached_words, cached_ids = shared.value.columns
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    block_vocab = encoded.dictionary.cast(pa.string())
    # Until the runs are split, an uncached word's placeholder is the bitwise complement of its index in block_vocab.
    indices = np.arange(len(block_vocab), dtype=np.int32)
    placeholders = pa.ListArray.from_arrays(
        np.arange(len(indices) + 1, dtype=np.int32), ~indices, cached_ids.type
    )
    cache_to_vocab = pc.index_in(cached_words, block_vocab)
    cache_hits = cached_ids.filter(cache_to_vocab.is_valid()).combine_chunks()
    source_indices = indices.copy()
    source_indices[cache_to_vocab.drop_null().to_numpy()] = len(indices) + np.arange(
        len(cache_hits)
    )
    ids_by_word = (
        pa.concat_arrays([placeholders, cache_hits])
        .take(source_indices)
        .take(encoded.indices)
    )
    tokens = ids_by_word.values.to_numpy()
    text_offsets = ids_by_word.offsets.to_numpy()[offsets]

    tokens = np.insert(tokens, text_offsets[1:], ~len(block_vocab))
    run_ends = np.flatnonzero(tokens < 0)
    resolved_ids = tokens[tokens >= 0]
    run_offsets = lengths_to_offsets(np.diff(run_ends, prepend=-1) - 1)
    runs = to_struct_array(
        ids=pa.ListArray.from_arrays(run_offsets, resolved_ids),
        packed=bytes_to_texts(
            resolved_ids.astype("<u4", copy=False), 4 * run_offsets
        ).view(pa.large_binary()),
        word=pa.concat_arrays([block_vocab, pa.array([""])]).take(~tokens[run_ends]),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(run_ends, text_offsets + np.arange(len(offsets))), runs
    )
