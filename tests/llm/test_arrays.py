"""Test the array helpers and word splitter against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import extract_words
from vecmill.llm.arrays import (
    TimeMajorLayout,
    bounded_slices,
    factorize_hashes,
    lengths_to_offsets,
)
from vecmill.llm.words import ASCII_SEPARATORS, Words

SIZES = st.lists(st.integers(0, 9), max_size=12)


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x1caZé数.0\0", max_size=12), max_size=6))
def test_word_splitting_matches_regex(texts):
    array = pa.array(["cut off", *texts])[1:]
    for words, pattern in [
        (Words(array), r"[^\x20\x09-\x0D]+"),
        (Words(array, ASCII_SEPARATORS), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ]:
        actual = [word[:-1] for word in words.spaced.to_pylist()]
        assert [
            actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ] == [extract_words(text, pattern) for text in texts]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=20) | st.integers(1, 20).map("a".__mul__),
        max_size=30,
    )
)
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = Words(pa.array([" ".join(words)])).hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_factorize_hashes_assigns_codes_in_sorted_order(values):
    codes, num_distinct = factorize_hashes(np.array(values, np.int64))
    assert (codes.tolist(), num_distinct) == (
        [sorted(set(values)).index(value) for value in values],
        len(set(values)),
    )


def test_shingle_hashes_depend_only_on_words_and_order():
    original, reordered, reformatted = Words(
        pa.array(["a b c", "b a c", "A  b\nC"])
    ).shingles(3)[::3]
    assert original == reformatted != reordered


@settings(deadline=None)
@given(SIZES, st.integers(1, 12))
def test_bounded_slices_cover_all_items_within_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in bounded_slices(np.array(sizes, int), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(len(batch) == 1 or sum(batch) <= limit for batch in batches)


@settings(deadline=None)
@given(SIZES)
def test_time_major_layout_supports_per_sequence_recurrence(lengths):
    layout = TimeMajorLayout(lengths_to_offsets(lengths))
    values = np.ones(sum(lengths), int)
    for previous, current in layout.steps:
        values[current] += values[previous]
    assert values[layout.inverse].tolist() == [
        position + 1 for length in lengths for position in range(length)
    ]
