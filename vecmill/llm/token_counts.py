"""Exact token counting. Large documents are split into chunks, tokenized in parallel and aligned at the overlaps."""

import json
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    lead,
    map_keys,
    octet_length,
    posexplode_outer,
    when,
)
from tokenizers import Tokenizer

from vecmill.arguments import require_positive
from vecmill.llm.arrays import lengths_to_offsets, find_run_offsets
from vecmill.llm.blocks import (
    BLOCK_BYTES,
    map_texts,
    checkpoint_and_clean_shuffles,
    text_slices,
)
from vecmill.llm.documents import DOCUMENT_KEY_COLUMNS, corpus, repeated, text_hash
from vecmill.llm.pre_tokens import split_words
from vecmill.llm.words import SPACE, texts_to_bytes
from vecmill.operators.keys import broadcast_if_small

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest to code points from U+0100 in order.
_IS_PRINTABLE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xA1:0xAD, 0xAE:0x100])
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")
# Maximum number of characters the byte-level pre-tokenizer regex reads past a boundary to determine it.
_LOOKAHEAD = 3
_CHUNK_GROWTH_FACTOR = 16
_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"total": pa.int64(), "head": _BOUNDARY_MAP_TYPE, "tail": _BOUNDARY_MAP_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count the tokens in each document using a byte-level tokenizer loaded from a ``tokenizers`` JSON file.

    No special tokens are added, any that appear in the text count as one token each, and nothing is truncated or
    padded. Null and empty texts have zero tokens. The file is read on the driver, so executors do not need a copy.

    Texts longer than one chunk are split into overlapping chunks that are encoded independently. Adjacent chunks are
    spliced at a shared pre-token boundary far enough from the left chunk's end to be independent of the text after it.
    If the left chunk is aligned with the full-text tokenization, that boundary is valid. The right chunk is then also
    aligned, since the pre-tokenizer has no lookbehind and merges never cross a boundary. If any overlap has no such
    boundary, the text is retried with larger overlaps, eventually as a single chunk.

    Return one row per input row, including rows with null or duplicate IDs: ``doc_id``, ``n_bytes`` and ``n_tokens``.
    """
    require_positive(chunk_chars=chunk_chars, overlap_chars=overlap_chars)
    encoder = _Encoder(tokenizer_path)
    is_large = (octet_length("text") > chunk_chars + overlap_chars).eqNullSafe(True)
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    n_tokens = map_texts(col("text"), encoder.count, "long", 8 * BLOCK_BYTES).alias(
        "n_tokens"
    )
    count_dfs = [corpus(docs.filter(~is_large)).select("doc_id", n_bytes, n_tokens)]

    large_docs = pending = corpus(docs.filter(is_large)).select(
        "doc_id", text_hash(), n_bytes, "text"
    )
    while True:
        chunked_counts = checkpoint_and_clean_shuffles(
            _count_in_chunks(
                pending, encoder, max(chunk_chars, 2 * overlap_chars), overlap_chars
            )
        )
        count_dfs.append(
            repeated(chunked_counts.filter("n_tokens IS NOT NULL"), "copies").drop(
                "text_hash"
            )
        )
        failed = chunked_counts.filter("n_tokens IS NULL").select("text_hash")
        if not (num_failed := failed.count()):
            return reduce(DataFrame.unionByName, count_dfs)
        pending = large_docs.join(
            broadcast_if_small(failed.distinct(), at_most=num_failed),
            "text_hash",
            "left_semi",
        )
        overlap_chars *= _CHUNK_GROWTH_FACTOR


def _count_in_chunks(
    texts: DataFrame, encoder: "_Encoder", stride: int, overlap: int
) -> DataFrame:
    """Return each distinct row's token count (null if chunk alignment fails) and its number of ``copies``."""
    key_columns = [*DOCUMENT_KEY_COLUMNS, "n_bytes"]
    text_chunks = map_texts(
        col("text"),
        partial(_split_into_chunks, stride=stride, overlap=overlap),
        "array<string>",
    )
    encoded = map_texts(
        col("chunk"),
        partial(encoder.encode_chunks, stride=stride, overlap=overlap),
        "struct<total: long, head: map<long, long>, tail: map<long, long>>",
    )
    chunks = (
        texts.select(
            *key_columns, posexplode_outer(text_chunks).alias("place", "chunk")
        )
        .groupBy(*key_columns, "place", "chunk")
        .agg(F.count("*").alias("copies"))
        .select(*key_columns, "copies", "place", encoded.alias("own"))
        .withColumn(
            "next", lead("own").over(Window.partitionBy(*key_columns).orderBy("place"))
        )
        .withColumn("share", _net_chunk_token_count(col("own"), col("next")))
    )
    is_aligned = F.count("share") == F.count("*")
    return chunks.groupBy(*key_columns, "copies").agg(
        when(is_aligned, F.sum("share")).alias("n_tokens")
    )


def _net_chunk_token_count(chunk: Column, next_chunk: Column) -> Column:
    """Return the chunk's token count before the splice point minus the next chunk's, or null if they cannot align."""
    splice = array_min(
        array_intersect(map_keys(chunk["tail"]), map_keys(next_chunk["head"]))
    )
    return when(next_chunk.isNull(), chunk["total"]).otherwise(
        chunk["tail"][splice] - next_chunk["head"][splice]
    )


def _split_into_chunks(texts: pa.Array, stride: int, overlap: int) -> pa.Array:
    return pa.array(
        [
            text[start : start + stride + overlap]
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        for text in texts.to_pylist()
    )


class _Encoder:
    """Wraps a byte-level tokenizer and validates that it supports exact chunk splicing."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or config["model"].get("dropout")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                " " in token["content"]
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path} is not a plain byte-level tokenizer, so its chunks cannot be spliced exactly"
            )
        counting_config = config | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(counting_config))
        self._added_tokens = [token["content"] for token in added_tokens]
        self._unstable_chars = _LOOKAHEAD + max(map(len, self._added_tokens), default=0)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each full text, tokenizing each distinct pre-token only once."""
        splits = [
            split_words(texts[text_slice])
            for text_slice in text_slices(texts, BLOCK_BYTES)
        ]
        dict_encoded = pa.concat_arrays(
            [words for words, _ in splits]
        ).dictionary_encode()
        data, byte_offsets = texts_to_bytes(dict_encoded.dictionary)
        pre_tokens = (
            np.insert(_BYTE_TO_UNICODE[data], byte_offsets[1:], SPACE)
            .tobytes()
            .decode("utf-16-le")
            .split()
        )
        sizes = np.fromiter(
            map(len, map(self._tokenizer.model.tokenize, pre_tokens)),
            np.int32,
            len(pre_tokens),
        )
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(split_offsets) for _, split_offsets in splits])
        )
        counts = np.diff(
            lengths_to_offsets(sizes[dict_encoded.indices.to_numpy()])[offsets]
        )
        for token in self._added_tokens:
            for index in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                counts[index] = len(self._encode(texts[index].as_py()))
        return pa.array(counts)

    def encode_chunks(self, chunks: pa.Array, stride: int, overlap: int) -> pa.Array:
        """Return each chunk's ``total`` token count and, per overlap, a map from boundary offset to token index."""
        encoded = []
        for chunk in chunks.to_pylist():
            encoding = self._encode(chunk)
            token_indices = find_run_offsets(np.array(encoding.word_ids))[:-1]
            char_offsets = np.array([start for start, _ in encoding.offsets])[
                token_indices
            ]
            in_head = char_offsets < overlap
            in_tail = (char_offsets >= stride) & (
                char_offsets <= len(chunk) - self._unstable_chars
            )
            encoded.append(
                {
                    "total": len(encoding),
                    "head": list(zip(char_offsets[in_head], token_indices[in_head])),
                    "tail": list(
                        zip(char_offsets[in_tail] - stride, token_indices[in_tail])
                    ),
                }
            )
        return pa.array(encoded, _ENCODED_CHUNK_TYPE)

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)
