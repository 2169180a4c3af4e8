"""Tests for compact windows and repeated passage removal against a brute-force Python reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, generate_text, extract_words
from vecmill.llm import repeated_passages
from vecmill.llm.block_store import BlockStore, BlockLayout
from vecmill.llm.compact_windows import compact_windows
from vecmill.llm.passage_matching import PassageMatcher
from vecmill.llm.rare_shingles import EXCERPT_SCHEMA
from vecmill.llm.repeated_passages import remove_repeated_passages
from vecmill.llm.words import mix64


def remove_passages_and_collect(spark, rows, *options):
    return {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), *options).collect()
    }


def removed(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(0, 40), st.integers(1, 8))
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(
    values, split_index, min_width
):
    tokens = np.array(values, np.uint64)
    split_index = min(split_index, len(values))
    text_bounds = [(0, split_index), (split_index, len(values))]
    windows = compact_windows(tokens, *np.array(text_bounds).T, min_width, functions=1)
    hashes = mix64(tokens ^ mix64(np.ones(1, np.uint64)))
    for text_start, text_end in text_bounds:
        for start in range(text_start, text_end):
            for stop in range(start + min_width, text_end + 1):
                contains_span = (windows.left <= start) & (start <= windows.centre)
                contains_span &= (windows.centre < stop) & (stop <= windows.right)
                assert windows.hash[contains_span].tolist() == [
                    hashes[start:stop].min()
                ]
    assert (windows.right - windows.left >= min_width).all()


def test_window_keys_are_uniformly_distributed():
    block = pa.record_batch(
        {"doc_id": [1, 2], "text": [generate_text(1, 20_000), generate_text(2, 20_000)]}
    )
    bucket_counts = np.bincount(
        PassageMatcher().first_windows(block)[0] >> 59, minlength=16
    )
    assert bucket_counts.max() < 1.2 * bucket_counts.mean()


@pytest.mark.parametrize("layout", [BlockLayout(), BlockLayout(2_000, 4)])
def test_removes_only_later_occurrences(spark, layout):
    passage = generate_text(100, 50)
    original_words = generate_text(101, 300).split()
    edited_words = [
        *original_words[:100],
        "changed",
        *original_words[101:200],
        "inserted",
        *original_words[200:],
    ]
    rows = [
        (n, f"{generate_text(n, 30)} <{n}\n{passage}\n{n}> {generate_text(200 + n, 9)}")
        for n in range(30)
    ]
    rows += [
        (40, " ".join(original_words)),
        (41, " ".join(edited_words).upper()),
        (42, generate_text(42, 500)),
    ]
    rows += [
        (
            43,
            f"{generate_text(43, 40)} {' '.join(original_words[:30])} {generate_text(44, 40)}",
        ),
        (45, f"{generate_text(45, 60)} " * 2),
    ]
    results = remove_passages_and_collect(spark, rows, PassageMatcher(), layout)

    for doc_id, text in rows[1:30]:
        assert (results[doc_id].passages, results[doc_id].text) == (
            [(31, 81, 0)],
            text.replace(passage, ""),
        )
    assert (
        results[0].n_shared_words,
        results[0].n_removed_words,
        results[1].n_removed_words,
    ) == (50, 0, 50)
    assert (
        removed(results[41]) >= set(range(301)) - {200}
        and results[41].passages[0].source_id == 40
    )
    assert all(
        results[doc_id].text == dict(rows)[doc_id] for doc_id in (0, 40, 42, 43, 45)
    )


def test_finds_all_exact_duplicates_when_all_shingles_are_common(spark):
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("ab", k=40))) for doc_id in range(60)]
    exact_results = remove_passages_and_collect(
        spark, rows, PassageMatcher(12, 12, 1.0, 4)
    )
    seen = set()
    fuzzy_results = remove_passages_and_collect(
        spark, rows, PassageMatcher(12, 5, 1.0, 4), BlockLayout(500)
    )
    for doc_id, text in rows:
        passages = [tuple(text.split()[start : start + 12]) for start in range(29)]
        expected = {
            start + offset
            for start, passage in enumerate(passages)
            if passage in seen
            for offset in range(12)
        }
        assert (
            removed(exact_results[doc_id]) == expected
            and removed(fuzzy_results[doc_id]) >= expected
        )
        seen.update(passages)


def test_removes_near_duplicates_with_high_recall_and_no_false_positives(spark):
    rng, rows = random.Random(1), []
    for source_id in range(12):
        original_words = generate_text(source_id, 150).split()
        edited_words = [
            f"edit{pos}" if rng.random() < 0.025 else word
            for pos, word in enumerate(original_words)
        ]
        rows += [
            (source_id, " ".join(original_words)),
            (100 + source_id, " ".join(edited_words)),
        ]
    results = remove_passages_and_collect(spark, rows)
    texts = dict(rows)
    removed_count = 0
    expected_count = 0

    def get_shingle_sets(doc_id):
        words = extract_words(texts[doc_id])
        return [
            {tuple(words[pos : pos + 5]) for pos in range(start, start + 46)}
            for start in range(101)
        ]

    for source_id in range(12):
        candidates = get_shingle_sets(source_id)
        has_match = [
            any(
                len(shingles & candidate) >= 0.8 * len(shingles | candidate)
                for candidate in candidates
            )
            for shingles in get_shingle_sets(100 + source_id)
        ]
        expected = {
            start + offset
            for start in np.flatnonzero(has_match)
            for offset in range(50)
        }
        assert (
            removed(results[100 + source_id]) <= expected
            and not results[source_id].passages
        )
        removed_count = removed_count + results[100 + source_id].n_removed_words
        expected_count = expected_count + len(expected)
    assert removed_count > 0.9 * expected_count > 0


def brute_force_repeated_words(rows):
    """Return repeated word positions per document.

    Compares each passage with every passage in earlier documents and trims matches to their shared shingles.
    """
    seen, repeated_positions = [], {}
    for doc_id, text in sorted(rows):
        words, repeated_positions[doc_id] = extract_words(text), set()
        passages = [
            [tuple(words[pos : pos + 5]) for pos in range(start, start + 46)]
            for start in range(len(words) - 49)
        ]
        for start, shingles in enumerate(passages):
            for candidate in seen:
                if (
                    len(candidate.intersection(shingles))
                    / len(candidate.union(shingles))
                    >= 0.8
                ):
                    shared_positions = [
                        start + offset
                        for offset, shingle in enumerate(shingles)
                        if shingle in candidate
                    ]
                    repeated_positions[doc_id].update(
                        range(shared_positions[0], shared_positions[-1] + 5)
                    )
        seen += map(set, passages)
    return repeated_positions


@pytest.mark.parametrize("in_small_parts", [False, True])
def test_chained_edits_match_previous_revision(spark, monkeypatch, in_small_parts):
    if in_small_parts:
        monkeypatch.setattr(repeated_passages, "_SOURCES_PER_SALT", 2)
        monkeypatch.setattr(repeated_passages, "_WINDOWS_PER_GROUP", 50)
    rows = []
    for chain_id in range(30):
        words = generate_text(chain_id, 50).split()
        for revision, edit_pos in enumerate((None, 10, 30, 20, 40)):
            words = [
                f"edit{revision}" if pos == edit_pos else word
                for pos, word in enumerate(words)
            ]
            rows.append((100 * revision + chain_id, " ".join(words)))
    results = remove_passages_and_collect(
        spark,
        rows,
        PassageMatcher(),
        BlockLayout(4_000) if in_small_parts else BlockLayout(),
    )
    assert {
        doc_id: removed(row) for doc_id, row in results.items()
    } == brute_force_repeated_words(rows)
    assert all(
        results[doc_id].passages == [(0, 50, doc_id - 100)]
        for doc_id, _ in rows
        if doc_id >= 100
    )


def test_finds_shifted_and_periodic_passages(spark):
    words = generate_text(1, 53).split()
    periodic_words = generate_text(2, 20).split() * 4
    rows = [
        (1, words[:50]),
        (2, words[3:]),
        (3, periodic_words[:50]),
        (4, [*periodic_words[7:56], "other"]),
    ]
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    actual = {
        doc_id: removed(row)
        for doc_id, row in remove_passages_and_collect(spark, rows).items()
    }
    assert actual == brute_force_repeated_words(rows) and actual[2] and actual[4]


def test_heavily_edited_copies_are_pruned_before_search_shuffle(spark):
    searched_word_count = spark.sparkContext.accumulator(0)

    class CountingMatcher(PassageMatcher):
        def search(self, windows):
            searched_word_count.add(
                sum(len(passage.split()) for passage in windows["passage"].to_pylist())
            )
            return super().search(windows)

    words = generate_text(1, 200).split()
    rows = [
        (
            n,
            " ".join(
                word if pos % 23 else f"edit{n}" for pos, word in enumerate(words)
            ),
        )
        for n in range(4)
    ]
    assert {
        doc_id: row.text
        for doc_id, row in remove_passages_and_collect(
            spark, rows, CountingMatcher()
        ).items()
    } == dict(rows)
    assert searched_word_count.value == 0


def test_hot_keys_are_searched_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_SOURCES_PER_SALT", 30)
    monkeypatch.setattr(repeated_passages, "_WINDOWS_PER_GROUP", 15)

    class BoundedMatcher(PassageMatcher):
        def search(self, windows):
            if np.unique(windows["key"].to_numpy(), return_counts=True)[1].max() > 120:
                raise MemoryError("too many windows of one key")
            return super().search(windows)

    words = generate_text(1, 50).split()
    edited_once, edited_twice = (
        [f"edit{pos}" if pos in edit_positions else w for pos, w in enumerate(words)]
        for edit_positions in ([10], [10, 30])
    )
    rows = list(enumerate(map(" ".join, [words, edited_once, *[edited_twice] * 150])))
    results = remove_passages_and_collect(spark, rows, BoundedMatcher(hash_functions=1))
    assert (
        all(results[doc_id].n_removed_words == 50 for doc_id, _ in rows[1:])
        and not results[0].passages
    )


def build_windows(texts):
    """Build windows covering every passage in the texts, all with the same key and flagged as both open and source."""
    common_fields = {"key": 1, "block": 0, "is_open": True, "is_source": True}
    return pa.Table.from_pylist(
        [
            {
                **common_fields,
                "row": row,
                "source_id": row,
                "start": start,
                "passage": " ".join(words[start : start + 95]),
            }
            for row, words in enumerate(texts)
            for start in range(0, len(words) - 49, 46)
        ]
    )


def test_comparison_count_is_independent_of_periodic_text_length():
    comparison_counts = []
    pattern = generate_text(1, 30).split()

    class CountingMatcher(PassageMatcher):
        def _matches_in(self, text, positions, windows):
            comparison_counts[-1] += len(positions)
            return super()._matches_in(text, positions, windows)

    for repetitions in (10, 40):
        comparison_counts.append(0)
        edited_words = ["edit", *pattern[1:]] * repetitions
        matches = CountingMatcher().search(
            build_windows([pattern * repetitions, edited_words, edited_words])
        )
        assert sorted(matches["passage"]) == list(range(len(edited_words) - 49))
        assert set(
            zip(matches["row"], matches["source_row"], matches["source_passage"])
        ) == {(2, 1, 0)}
    assert comparison_counts[0] == comparison_counts[1]


@pytest.mark.parametrize("layout", [BlockLayout(), BlockLayout(1_500, 3)])
def test_rare_shingle_search_finds_earliest_match_for_unresolved_passages(
    spark, layout
):
    rng, texts = random.Random(2), []
    for _ in range(40):
        period = rng.choice((2, 12, 30, 44, 100))
        words = (generate_text(period, period).split() * 60)[rng.randrange(20) :][
            : rng.randint(50, 110)
        ]
        texts.append(
            [rng.choice("xy") if rng.random() < 0.02 else word for word in words]
        )
    expected, seen = [], []
    for row, words in enumerate(texts):
        passages = [
            [tuple(words[pos : pos + 5]) for pos in range(start, start + 46)]
            for start in range(len(words) - 49)
        ]
        for start, shingles in enumerate(passages):
            for source_id, source_start, candidate in seen:
                if (
                    len(candidate.intersection(shingles))
                    / len(candidate.union(shingles))
                    >= 0.8
                ):
                    shared_offsets = [
                        offset
                        for offset, shingle in enumerate(shingles)
                        if shingle in candidate
                    ]
                    expected.append(
                        (
                            row,
                            start + shared_offsets[0],
                            start + shared_offsets[-1] + 5,
                            source_id,
                            source_start + shared_offsets[0],
                        )
                    )
                    break
        seen += [(row, start, set(shingles)) for start, shingles in enumerate(passages)]

    rows = [
        (row, " ".join(words), 0, row, 0, b"\1" * (len(words) - 49))
        for row, words in enumerate(texts)
    ]
    excerpts = BlockStore(spark.createDataFrame(rows, EXCERPT_SCHEMA), layout)
    matches_df = repeated_passages._match_unresolved_passages(
        excerpts, PassageMatcher()
    )
    assert sorted(
        matches_df.select("row", "start", "end", "source_id", "source_start").collect()
    ) == sorted(expected)


def test_edge_case_rows_keep_text_unless_duplicated(spark):
    rows = [*edge_case_rows(), (1, "la " * 3_000), (2, "la " * 60)]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, text or "") for doc_id, text in dict.fromkeys(rows) if doc_id != 2
    ] + [(908, ""), (2, " ")]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert remove_passages_and_collect(spark, []) == {}
