"""Tests for SimHash near-duplicate grouping against an all-pairs Python reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    row_multiset,
    documents,
    id_order,
    edge_case_rows,
    generate_text,
    extract_words,
)
from vecmill.llm.components import connected_components
from vecmill.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
)

UINT64_MASK = 2**64 - 1
ROWS = [
    *edge_case_rows(),
    *(
        (doc_id, f"{generate_text(doc_id % 3, 900)} edit{doc_id}")
        for doc_id in range(45)
    ),
    (50, "a b c d"),
    (51, "A  b\nC d "),
]


def to_int64(value):
    return int(np.uint64(value).view(np.int64))


def reference_simhash(text):
    words = extract_words(text)
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
        ],
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_any_bit_difference_within_distance_is_ignored_by_some_mask(distance):
    masks = covering_masks(distance)
    assert len(masks) == 2 ** (distance + 1) - 1
    for bits in combinations(range(64), distance):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("max_broadcast_rows", [1_000, -1], ids=["broadcast", "salted"])
def test_fingerprints_and_components_match_brute_force(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("vecmill.operators.keys.MAX_BROADCAST_ROWS", max_broadcast_rows)
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    components = group_by_hamming_distance(fingerprints, 2)
    assert max(map(len, components.values())) > 2

    def get_component_id(fingerprint):
        return min(
            (
                row[0]
                for row, row_fingerprint in zip(ROWS, fingerprints)
                if row_fingerprint in components[fingerprint]
            ),
            key=id_order,
        )

    docs_df = documents(spark, ROWS)
    assert row_multiset(
        find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    ) == Counter(
        (doc_id, fingerprint, get_component_id(fingerprint))
        for (doc_id, _), fingerprint in zip(ROWS, fingerprints)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (get_component_id(min(members)),) for members in set(components.values())
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 256), (2, 16), (3, 64)])
def test_splitting_oversized_buckets_preserves_components(spark, distance, bucket_size):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        to_int64(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(36, 64), 4))
        )
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, bucket_size).collect()
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(2).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[151:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [
        (node, min(component))
        for node, component in reference_components(nodes, edges).items()
        if node != min(component)
    ]
    assert sorted(
        connected_components(edges_df, links_per_task=80).collect()
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
