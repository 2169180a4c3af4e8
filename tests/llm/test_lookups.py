"""Test selecting the most frequent keys up to a limit."""

import pytest

from vecmill.llm.lookups import most_frequent


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, ""), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_most_frequent_respects_limit_without_splitting_ties(spark, limit, expected):
    counts_df = spark.createDataFrame(
        [("a", 900), ("b", 5), ("c", 5), ("d", 1)], "word string, count long"
    )
    assert sorted(
        word for (word,) in most_frequent(counts_df, "word", limit).collect()
    ) == list(expected)
