"""Test suffix arrays and benchmark decontamination against a brute-force Python scan."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    row_multiset,
    documents,
    id_order,
    edge_case_rows,
    generate_text,
    extract_words,
)
from vecmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from vecmill.llm.suffix_array import SENTINEL, SuffixArray, SuffixOrder

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION_WORDS = generate_text(1, 30).split()
ITEMS = [
    (1, " ".join(QUESTION_WORDS)),
    (1, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:18])),
    (2, "Two, words!"),
    (3, None),
    (4, "?!"),
    (5, "la " * 14),
    (None, "nameless item"),
]
ROWS = [
    *edge_case_rows(),
    (
        1,
        f"{generate_text(2, 40)} {', '.join(QUESTION_WORDS).upper()} {generate_text(3, 9)}",
    ),
    (2, " ".join(QUESTION_WORDS[:9])),
    (3, " ".join(QUESTION_WORDS[9:19])),
    (4, " ".join([*QUESTION_WORDS[:11], "break", *QUESTION_WORDS[18:]])),
    (5, "la " * 40),
    (6, "a nameless item"),
    (None, "two words"),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def common_prefix_length(first, second):
    return len(os.path.commonprefix([first, second]))


def brute_force_contamination(text, items):
    words = extract_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    matches = []
    for item_id, item in (
        (item_id, extract_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        ngram_size = min(10, len(item))
        for start in range(len(item) - ngram_size + 1 if item else 0):
            for pos in (pos for pos, word in enumerate(words) if word == item[start]):
                if (
                    length := common_prefix_length(
                        words[pos : pos + len(item)], item[start:]
                    )
                ) >= ngram_size:
                    hit_positions |= set(range(pos, pos + ngram_size))
                    matched_ids |= {item_id} - {None}
                    matches.append((-length, pos))
    longest_match = (-min(matches)[0], min(matches)[1]) if matches else None
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids)),
        sorted(hit_positions),
        longest_match,
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(SENTINEL, 2), max_size=40),
    st.lists(st.integers(0, 2), min_size=1, max_size=12),
)
def test_binary_search_finds_every_longest_match(training, test):
    symbols = np.array([*training, SENTINEL, *test, SENTINEL])
    index = SuffixArray(
        SuffixOrder(symbols), np.flatnonzero(symbols[: len(training)] != SENTINEL)
    )
    query_positions = len(training) + 1 + np.arange(len(test))
    lengths = index.longest_matches(query_positions)
    for start, (length, low, high) in enumerate(
        zip(lengths, *index.occurrences(query_positions, lengths))
    ):
        lcps = [
            common_prefix_length(training[pos:], test[start:])
            for pos in range(len(training))
        ]
        assert length == max(lcps, default=0)
        assert not length or sorted(index.positions[low:high]) == [
            pos for pos, n in enumerate(lcps) if n == length
        ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force_for_any_shard_size(spark, part_bytes):
    actual = find_contamination(
        documents(spark, ROWS), benchmark(spark, ITEMS), part_bytes=part_bytes
    ).collect()

    def to_reference_format(row):
        hits = [pos for span in row.spans for pos in range(*span)]
        return row.doc_id, (
            row.n_words,
            row.n_hit,
            row.item_ids,
            hits,
            row.longest_match and tuple(row.longest_match),
        )

    expected = [
        (doc_id, brute_force_contamination(text, ITEMS)) for doc_id, text in ROWS
    ]
    assert sorted(map(to_reference_format, actual), key=repr) == sorted(
        expected, key=repr
    )
    assert {row.doc_id for row in actual if row.n_hit} == {1, 3, 4, 5, 6, 904, None}


def test_corpus_is_scanned_once_with_multiple_benchmark_shards(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(i, generate_text(i, 20)) for i in range(30)]
    docs = documents(spark, items).select("doc_id", "text")
    result_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark(spark, items),
        part_bytes=300,
    )
    assert sorted(result_df.select("doc_id", "item_ids").collect()) == [
        (i, [str(i)]) for i in range(30)
    ]
    assert rows_read.value == len(items)


def test_finds_longest_match_and_first_location_for_each_benchmark_suffix(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=25))) for doc_id in [None, *range(12)]
    ]
    items = [(item_id, " ".join(rng.choices("abcd", k=15))) for item_id in range(3)]
    expected = []
    for item_id, item in items:
        for start in range(15):
            neg_length, _, pos, doc_id = min(
                (
                    -common_prefix_length(text.split()[pos:], item.split()[start:]),
                    id_order(doc_id),
                    pos,
                    doc_id,
                )
                for doc_id, text in rows
                for pos in range(25)
            )
            expected += [(str(item_id), start, -neg_length, doc_id, pos)] * (
                neg_length < 0
            )
    assert (
        sorted(
            longest_matches(documents(spark, rows), benchmark(spark, items)).collect()
        )
        == expected
    )


def test_drop_contaminated_keeps_only_clean_rows(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, ITEMS))
    assert clean_df.columns == docs.columns
    expected_df = documents(
        spark, [row for row in ROWS if not brute_force_contamination(row[1], ITEMS)[1]]
    )
    assert row_multiset(clean_df, "doc_id", "text") == row_multiset(
        expected_df, "doc_id", "text"
    )


def test_empty_inputs_produce_no_matches(spark):
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, ITEMS)).collect() == []
    )
    assert (
        longest_matches(
            documents(spark, [(1, None)]), benchmark(spark, ITEMS)
        ).collect()
        == []
    )
