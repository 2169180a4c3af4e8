"""Tests for token counts against encoding each full text with the tokenizers library."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import row_multiset, documents, edge_case_rows
from vecmill.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "　",
    "\x1f",
    "'",
    "'ll",
    "l",
    "s",
    "word",
    "é",
    "数",
    "😀",
    "12",
    "!",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|end", "|>"]


def assert_counts_match(spark, tokenizer_dir, rows, **chunk_options):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    assert row_multiset(
        count_tokens(documents(spark, rows), path, **chunk_options),
        "doc_id",
        "n_bytes",
        "n_tokens",
    ) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )


def test_edge_case_counts_match_reference_tokenizer(spark, tokenizer_dir):
    long_text = "many words " * 7_000
    assert_counts_match(
        spark,
        tokenizer_dir,
        [
            *edge_case_rows(),
            (1, long_text),
            (1, long_text),
            (None, long_text),
            (2, "<|endoftext|>"),
        ],
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(10_000, 256), (48, 24), (37, 17), (5, 1)]
)
def test_chunk_boundaries_do_not_affect_counts(
    spark, tokenizer_dir, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 200))))
        for doc_id in range(400)
    ]
    assert_counts_match(
        spark, tokenizer_dir, rows, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )


def test_chunk_overlap_expands_to_cover_long_words(spark, tokenizer_dir):
    rows = [
        (1, f"{'some words ' * 300}{'ab' * 100} {'more words ' * 300}"),
        (2, "abc" * 1_000),
        (3, " " * 1_500),
    ]
    assert_counts_match(spark, tokenizer_dir, rows, chunk_chars=100, overlap_chars=32)


def test_unicode_counts_match_reference_tokenizer(spark, tokenizer_dir):
    code_points = [*range(0, 0xD800, 5), *range(0xE000, 0x34000, 23)]
    assert_counts_match(
        spark,
        tokenizer_dir,
        [
            (code_point, f"{chr(code_point)}'s  {chr(code_point)}1")
            for code_point in code_points
        ],
    )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), f"{tokenizer_dir}/word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    assert_counts_match(spark, tokenizer_dir, [])
