"""Test exact deduplication against a pure Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import row_multiset, documents, id_order, edge_case_rows
from vecmill.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)

ROWS = [
    *edge_case_rows(),
    *((doc_id, "a stock text" + " " * (doc_id % 3)) for doc_id in range(300)),
    (400, "é a"),
    (401, "éa "),
    (402, "É a"),
    (403, "é a"),
    (None, "é a"),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))):
        groups[re.sub("[\x20\x09-\x0d]", "", row[1] or "").encode()].append(row)
    return groups


def colliding(_content):
    return b"all collide"


@pytest.mark.parametrize(
    ("salts", "digest", "salted_digests"),
    [
        (1024, sha256, 1_000),
        (2, sha256, 1_000),
        (2, sha256, 1),
        (3, colliding, 1_000),
        (3, colliding, 0),
    ],
)
def test_groups_by_content_regardless_of_salting_and_hash_collisions(
    spark, salts, digest, salted_digests
):
    result_df = find_exact_duplicates(
        documents(spark, ROWS).repartition(7), salts, digest, salted_digests
    )
    assert row_multiset(
        result_df, "doc_id", "keep_id", "group_size", "kept", "digest"
    ) == Counter(
        (doc_id, members[0][0], len(members), rank == 0, digest(content))
        for content, members in expected_duplicate_groups(ROWS).items()
        for rank, (doc_id, _) in enumerate(members)
    )


def test_keeps_longest_text_in_code_points_and_breaks_ties_by_smallest_id(spark):
    actual = find_exact_duplicates(
        documents(spark, [(3, "😀 a"), (2, "😀a\n"), (1, "😀a")])
    ).collect()
    assert {(row.keep_id, row.digest) for row in actual} == {
        (2, hashlib.sha256("😀a".encode()).digest())
    }


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        members[0] for members in expected_duplicate_groups(ROWS).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
