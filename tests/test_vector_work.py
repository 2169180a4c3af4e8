"""Tests for vector search and ML operators on synthetic data, forcing the large-input code paths."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import NAME_EMBEDDING, row_multiset, cosine, create_df
from vecmill.operators.cells import Cells
from vecmill.operators.classification import fit_centroids, measure_accuracy, predict
from vecmill.operators.clustering import fit_clusters
from vecmill.operators.projection import Projection, fit_projection
from vecmill.operators.quantization import quantize, dequantize
from vecmill.operators.related import find_related
from vecmill.operators.search import top_matches
from vecmill.plans.vector_index import build_index, search_index

VECTOR_SCHEMA = "id long, vector array<float>"


def random_vectors(count, dim, seed, topics=None):
    """Generate Gaussian random vectors, optionally clustered around ``topics`` centroids."""
    matrix = np.random.default_rng(seed).normal(size=(count, dim))
    if topics:
        matrix = (
            matrix / 4
            + np.random.default_rng(99).normal(size=(topics, dim))[
                np.arange(count) % topics
            ]
        )
    return matrix.astype(np.float32).astype(np.float64)


def vectors(spark, matrix):
    return create_df(spark, VECTOR_SCHEMA, list(enumerate(np.asarray(matrix).tolist())))


def cosine_similarities(left, right):
    left, right = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (left, right)
    )
    return left @ right.T


@pytest.mark.parametrize(
    "max_broadcast_queries", [0, 100], ids=["in blocks", "broadcast"]
)
def test_exact_search_equals_brute_force(spark, max_broadcast_queries):
    matrix = random_vectors(60, 6, seed=0)
    query_matrix = random_vectors(9, 6, seed=1)
    matrix[10:40], matrix[40] = query_matrix[0], 8 * query_matrix[0]
    candidates = [(key, key % 3, vector.tolist()) for key, vector in enumerate(matrix)]
    groups = [[0, 1, 2], [1], [2, 7], [7], []] * 2
    queries = [
        (query_id, groups[query_id], vector.tolist())
        for query_id, vector in enumerate(query_matrix)
    ]
    hits_df = top_matches(
        create_df(
            spark, "query_id long, groups array<long>, vector array<float>", queries
        ),
        create_df(
            spark,
            "id long, group long, vector array<float>",
            candidates + candidates[10:12] * 20,
        ).repartition(4),
        k=4,
        max_broadcast_queries=max_broadcast_queries,
        block_rows=3,
    )
    expected = {}
    for query_id, query_groups, _ in queries:
        scored = [
            (-round(cosine(query_matrix[query_id], matrix[key]), 9), key)
            for key in range(60)
            if key % 3 in query_groups
        ]
        expected |= {
            (query_id, rank, key, -score): 1
            for rank, (score, key) in enumerate(sorted(scored)[:4], 1)
        }
    assert row_multiset(hits_df) == expected


@pytest.mark.parametrize(
    ("count", "topics"),
    [(2500, None), (2500, 40), (25_000, 40)],
    ids=["no structure", "topics", "many vectors"],
)
def test_index_adapts_probe_count_to_data_distribution(spark, tmp_path, count, topics):
    matrix = random_vectors(count, 32, 0, topics)
    query_matrix = random_vectors(50, 32, 1, topics)
    build_index(vectors(spark, matrix), str(tmp_path))
    hits = search_index(
        spark,
        str(tmp_path),
        vectors(spark, query_matrix).withColumnRenamed("id", "query_id"),
    ).collect()
    tenth_best = np.sort(cosine_similarities(query_matrix, matrix))[:, -10]
    assert len(hits) == 500
    assert (
        np.mean([hit.cosine >= tenth_best[hit.query_id] - 1e-6 for hit in hits]) >= 0.95
    )
    [level] = Cells.from_frame(spark.read.parquet(f"{tmp_path}/cells")).levels
    assert (level.breadth <= level.count / 5) == bool(topics)


def test_multilevel_index_has_exact_cell_sizes_and_maintains_recall(spark, tmp_path):
    matrix = random_vectors(1500, 16, 0, topics=30)
    query_matrix = random_vectors(50, 16, 1, topics=30)
    build_index(vectors(spark, matrix), str(tmp_path), fan_out=12)
    hits = search_index(
        spark,
        str(tmp_path),
        vectors(spark, query_matrix).withColumnRenamed("id", "query_id"),
    ).collect()
    tenth_best = np.sort(cosine_similarities(query_matrix, matrix))[:, -10]
    assert (
        len(hits) == 500
        and np.mean([hit.cosine >= tenth_best[hit.query_id] - 1e-6 for hit in hits])
        >= 0.95
    )
    _, leaf_level = Cells.from_frame(spark.read.parquet(f"{tmp_path}/cells")).levels
    assert row_multiset(leaf_level.cells, "cell", "size") == row_multiset(
        spark.read.parquet(f"{tmp_path}/vectors").groupBy("cell").count()
    )


def test_search_returns_k_hits_with_duplicate_centroids(spark, tmp_path):
    matrix = (
        random_vectors(6, 16, seed=0)[np.arange(600) % 6]
        * np.linspace(0.1, 9, 600)[:, None]
    )
    build_index(vectors(spark, matrix), str(tmp_path))
    hits_df = search_index(
        spark,
        str(tmp_path),
        vectors(spark, matrix[:60]).withColumnRenamed("id", "query_id"),
        k=150,
    )
    assert row_multiset(hits_df.select("query_id", "id").distinct(), "query_id") == {
        (key,): 150 for key in range(60)
    }


def test_find_related_handles_skew_from_duplicate_vectors(spark):
    matrix = random_vectors(900, 16, 0, topics=20)
    matrix[300:600] = matrix[300]
    df = vectors(spark, matrix)
    hits = find_related(df.union(df.filter("id < 50")), k=5, block_rows=64).collect()
    exact_cosines = cosine_similarities(matrix, matrix)
    np.fill_diagonal(exact_cosines, -2)
    fifth_best = np.sort(exact_cosines)[:, -5]
    assert len(hits) == len({(hit.id, hit.related_id) for hit in hits}) == 4500
    assert {(hit.id, hit.hit_rank) for hit in hits} == {
        (key, rank) for key in range(900) for rank in range(1, 6)
    }
    assert [hit.cosine for hit in hits] == pytest.approx(
        [exact_cosines[hit.id, hit.related_id] for hit in hits], abs=1e-8
    )
    assert np.mean([hit.cosine >= fifth_best[hit.id] - 1e-6 for hit in hits]) >= 0.9


def test_find_related_returns_k_hits_when_vectors_differ_only_in_magnitude(spark):
    matrix = (
        random_vectors(30, 16, seed=0)[np.arange(600) % 30]
        * np.linspace(0.1, 9, 600)[:, None]
    ).astype(np.float32)
    hits = find_related(vectors(spark, matrix), k=5).collect()
    assert len({(hit.id, hit.related_id) for hit in hits}) == 3000
    assert np.mean([hit.id % 30 == hit.related_id % 30 for hit in hits]) >= 0.9


@pytest.mark.parametrize("count", [1, 4])
def test_find_related_returns_all_pairs_with_fewer_than_k_rows(spark, count):
    hits_df = find_related(vectors(spark, random_vectors(count, 4, seed=0)), k=5)
    assert row_multiset(hits_df, "id", "related_id") == {
        (a, b): 1 for a in range(count) for b in range(count) if a != b
    }


def test_fewer_distinct_vectors_than_clusters(spark):
    df = vectors(spark, [[1.0, 2.0], [1.0, 2.0], [-3.0, 0.5]])
    clustering = fit_clusters(df, k=16, dim=2)
    assert row_multiset(clustering.to_frame(spark), "size", "centre") == {
        (2, (1.0, 2.0)): 1,
        (1, (-3.0, 0.5)): 1,
    }
    assert row_multiset(clustering.assign(df), "squared_distance") == {(0.0,): 3}


def test_outliers_form_singleton_clusters(spark):
    matrix = random_vectors(20_000, 4, seed=0)
    matrix[:2] = 10_000 * np.eye(2, 4)
    assert sorted(fit_clusters(vectors(spark, matrix), k=3, dim=4).sizes) == [
        1,
        1,
        19_998,
    ]


def test_quantized_vectors_can_be_restored(spark):
    df = create_df(
        spark,
        "id long, name_embedding_vector array<float>",
        [(1, [-254.0, 100.9] + [0.0] * 6)],
    )
    restored_df = quantize(df, NAME_EMBEDDING, "id").select(
        dequantize(col("codes"), col("step_size"))
    )
    assert restored_df.first()[0] == [-254.0, 100.0] + [0.0] * 6


def test_saved_projection_applies_to_new_vectors(spark, table):
    train_df = vectors(
        spark, [[100 + 3.0 * step, 100 + 4.0 * step, 7.0] for step in (-1, 0, 1)]
    )
    table.replace(fit_projection(train_df, size=2, dim=3).to_frame(spark))
    new_df = vectors(spark, [[106.0, 108.0, 9.0]])
    reduced = new_df.select(
        Projection.from_frame(table.read()).reduce(col("vector"))
    ).first()[0]
    assert np.abs(reduced).tolist() == pytest.approx([10, 0], abs=1e-6)


@pytest.mark.parametrize(
    "max_broadcast_labels", [0, 100], ids=["in blocks", "broadcast"]
)
def test_predict_selects_nearest_centroid_and_breaks_ties_by_label(
    spark, max_broadcast_labels
):
    schema = f"{VECTOR_SCHEMA}, label string"
    train_rows = [(1, [9.0, 0.0], "b"), (2, [0.0, 1.0], "a"), (3, [1.0, 1.0], None)]
    train_rows += [(4, [1.0, 0.0], "z"), (5, [-1.0, 0.0], "z")]
    test_df = create_df(
        spark,
        schema,
        [(6, [1.0, 0.1], "b"), (7, [1.0, 1.0], "b"), (8, [0.0, 5.0], "a")],
    )
    predictions_df = predict(
        test_df,
        fit_centroids(create_df(spark, schema, train_rows)),
        max_broadcast_labels,
    )
    assert row_multiset(predictions_df, "id", "predicted") == {
        (6, "b"): 1,
        (7, "a"): 1,
        (8, "a"): 1,
    }
    assert row_multiset(measure_accuracy(predictions_df)) == {(3, 2, 2 / 3): 1}


@pytest.mark.parametrize(
    "max_broadcast_labels", [0, 100], ids=["in blocks", "broadcast"]
)
def test_near_ties_resolve_consistently_with_and_without_broadcast(
    spark, max_broadcast_labels
):
    centroids_df = create_df(
        spark,
        "label string, mean array<double>",
        [("a", [1.0, 1e-6]), ("b", [1.0, 0.0])],
    )
    assert row_multiset(
        predict(vectors(spark, [[1.0, 0.0]]), centroids_df, max_broadcast_labels)
    ) == {(0, "a"): 1}
