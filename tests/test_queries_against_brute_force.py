"""Compare queries that have no SQL equivalent with Python reference implementations on typical and edge-case data."""

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    row_multiset,
    cosine,
    hashed,
    is_valid,
    read_table_rows,
    get_usable_vectors,
)
from vecmill.queries import dead_letters, formats, learning, profiling, refresh, search

COLUMNS = ("col1", "col2")


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow().to_pylist()


@pytest.fixture
def source(data_dir):
    return read_table_rows(data_dir, "source_rows")


@pytest.fixture
def stored(data_dir):
    return get_usable_vectors(
        read_table_rows(data_dir, "target_rows"), "id", "col2_embedding_vector"
    )


def try_parse_json(text):
    """Return the parsed JSON value in a single-element list, or an empty list if parsing fails."""
    try:
        return [json.loads(text)]
    except (TypeError, ValueError):
        return []


def has_text(text):
    return text not in (None, "", "None")


def test_workload_estimates_are_within_tolerance(run, source):
    estimates = {
        row["source_column"]: row for row in run(profiling.estimate_text_workload)
    }
    for column in COLUMNS:
        texts = [row[column] for row in source if has_text(row[column])]
        lengths = np.array([len(text) for text in texts])
        assert estimates[column]["text_count"] == len(texts)
        assert estimates[column]["distinct_texts"] == pytest.approx(
            len(set(texts)), rel=0.05
        )
        for percentile in (50, 90, 99):
            length = estimates[column][f"p{percentile}_chars"]
            assert length in lengths
            assert (
                np.mean(lengths < length) - 0.005
                <= percentile / 100
                <= np.mean(lengths <= length) + 0.005
            )


def test_frequent_text_counts_are_within_error_bounds(run, source):
    rows = run(profiling.frequent_texts)
    for column in COLUMNS:
        counts = Counter(row[column] for row in source if row[column] is not None)
        estimates = {
            row["text_value"]: row["uses"]
            for row in rows
            if row["source_column"] == column
        }
        max_error = counts.total() / 1000
        assert {
            text for text, count in counts.items() if count >= 2 * max_error
        } <= estimates.keys()
        assert all(
            counts[text] >= max_error and abs(counts[text] - estimate) <= max_error
            for text, estimate in estimates.items()
        )


def test_exported_vectors_round_trip(run, data_dir):
    exported = {
        (row["delivery_id"], row["source_column"]): row
        for row in run(formats.export_vector_text)
    }
    outputs = read_table_rows(data_dir, "model_outputs")
    assert len(exported) == 2 * len(outputs)
    for output in outputs:
        for column in COLUMNS:
            row, vector = (
                exported[output["delivery_id"], column],
                output[f"{column}_embedding"],
            )
            assert row["id"] == output["id"]
            if vector is None:
                assert (row["vector_text"], row["element_count"]) == (None, None)
                continue
            assert row["element_count"] == len(vector)
            assert row["vector_text"].count(", ") == max(len(vector) - 1, 0)
            parsed_vector = np.array(json.loads(row["vector_text"]), np.float32)
            np.testing.assert_array_equal(parsed_vector, np.array(vector, np.float32))


def test_import_accepts_only_complete_finite_vectors(run, data_dir):
    imported = {row["text_id"]: row for row in run(formats.import_vector_text)}
    for input_row in read_table_rows(data_dir, "vector_texts"):
        elements = next(
            (
                value
                for value in try_parse_json(input_row["vector_text"])
                if isinstance(value, list)
            ),
            [],
        )
        with np.errstate(over="ignore"):
            vector = [
                float(np.float32(x)) if type(x) in (int, float) else None
                for x in elements
            ]
        status = (
            "absent"
            if input_row["vector_text"] is None
            else "ok" if is_valid(vector) else "rejected"
        )
        row = imported.pop(input_row["text_id"])
        assert (row["status"], row["embedding"]) == (
            status,
            vector if status == "ok" else None,
        )
        assert bool(row["error_message"]) == (status == "rejected")
    assert not imported


def test_json_is_normalized(run, source):
    actual = {
        row["id"]: (row["is_valid"], row["normalized"])
        for row in run(formats.normalize_json)
    }
    for row in source:
        normalized = [json.dumps(value) for value in try_parse_json(row["attrs"])]
        expected = (
            (None, None)
            if row["attrs"] is None
            else (True, normalized[0]) if normalized else (False, None)
        )
        assert actual.pop(row["id"]) == expected
    assert not actual


def test_dead_letters_preserve_all_values(run, data_dir):
    def to_stored_record(row):
        return row | {
            name: str(row[name])
            for name in ("revenue", "founded", "updated_at")
            if row[name] is not None
        }

    staged_rows = read_table_rows(data_dir, "staged_rows")
    expected = [
        to_stored_record(row)
        for row in staged_rows
        if row["id"] is None or (row["employees"] or 0) < 0
    ]
    documents = run(dead_letters.write_dead_letters)
    assert all(
        document.pop("error_message") and document.pop("record_count") == 1
        for document in documents
    )
    assert sorted(map(repr, documents)) == sorted(map(repr, expected))


def test_export_records_are_conformed_to_schema_and_embedded(run, data_dir):
    def int_or_none(value, bits):
        return (
            value
            if type(value) is int
            and value in range(-(2 ** (bits - 1)), 2 ** (bits - 1))
            else None
        )

    expected = Counter()
    for line in read_table_rows(data_dir, "export_lines"):
        values = [
            item
            for value in try_parse_json(line["line_text"])
            for item in (value if type(value) is list else [value])
        ]
        for record in (value for value in values if type(value) is dict):
            texts = [
                str(record[name]) if type(record.get(name)) in (str, int) else None
                for name in COLUMNS
            ]
            key = int_or_none(record.get("id"), 64)
            employees = int_or_none(record.get("employees"), 32)
            expected[
                line["line_id"],
                key,
                *texts,
                employees,
                *(hashed(text, 768) for text in texts),
            ] += 1
    rows = run(refresh.embed_export_files)
    assert (
        Counter(
            tuple(tuple(v) if type(v) is list else v for v in row.values())
            for row in rows
        )
        == expected
    )


def test_file_and_table_sources_return_same_rows(spark, small_data, tmp_path):
    lines = [
        row["line_text"] or "" for row in read_table_rows(small_data, "export_lines")
    ]
    (tmp_path / "export.jsonl").write_text("\n".join(lines))
    from_files_df = refresh.embed_export_files(
        spark, small_data, export_path=str(tmp_path / "export.jsonl")
    )
    assert row_multiset(from_files_df) == row_multiset(
        refresh.embed_export_files(spark, small_data).drop("line_id")
    )

    for row in read_table_rows(small_data, "error_files"):
        (tmp_path / row["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / row["file_path"]).write_text(row["file_text"] or "")
    from_files_df = dead_letters.read_dead_letters(
        spark, small_data, error_path=str(tmp_path / "errors")
    )
    assert row_multiset(from_files_df.drop("file_path")) == row_multiset(
        dead_letters.read_dead_letters(spark, small_data).drop("file_path")
    )


def test_embed_table_command_reports_row_and_vector_counts(run, source):
    [report] = run(refresh.embed_table_command)
    valid_rows = [row for row in source if (row["employees"] or 0) >= 0]
    assert re.search(r"\d{4}(-\d\d){5}$", report.pop("job_name"))
    assert report == {
        "target_table": "enriched_test",
        "rows_read": len(source),
        "rows_written": len(valid_rows),
        "rows_rejected": len(source) - len(valid_rows),
        **{
            f"{column}_vectors": sum(has_text(row[column]) for row in valid_rows)
            for column in COLUMNS
        },
    }


def check_hits_and_get_precision(
    rows, query_id_column, hit_id_column, queries, candidates, k, finds_itself
):
    """Validate each query's ranked hits and return the fraction that are among the exact ``k`` nearest neighbours."""
    hits_by_query, in_top_k = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row["hit_rank"]):
        hits_by_query[row[query_id_column]].append(row)
    assert hits_by_query.keys() == queries.keys()
    for query_id, hits in hits_by_query.items():
        exact_scores = {
            key: cosine(queries[query_id], vector)
            for key, vector in candidates.items()
            if finds_itself or key != query_id
        }
        assert [row["hit_rank"] for row in hits] == list(range(1, k + 1))
        assert len({row[hit_id_column] for row in hits}) == k
        assert [row["cosine"] for row in hits] == pytest.approx(
            [exact_scores[row[hit_id_column]] for row in hits], abs=1e-9
        )
        assert hits == sorted(
            hits, key=lambda row: (-row["cosine"], row[hit_id_column])
        )
        in_top_k += [
            row["cosine"] >= sorted(exact_scores.values())[-k] - 1e-6 for row in hits
        ]
    return np.mean(in_top_k)


def test_indexed_search_meets_precision_threshold(run, data_dir, stored):
    probes = get_usable_vectors(
        read_table_rows(data_dir, "search_probes"), "probe_id", "probe_vector"
    )
    rows = run(search.nearest_rows_indexed)
    assert (
        check_hits_and_get_precision(
            rows, "probe_id", "id", probes, stored, 10, finds_itself=True
        )
        >= 0.9
    )


def test_related_rows_meet_precision_threshold(run, stored):
    rows = run(search.related_rows)
    assert (
        check_hits_and_get_precision(
            rows, "id", "related_id", stored, stored, 5, finds_itself=False
        )
        >= 0.9
    )


def test_cluster_inertia_is_comparable_to_reference_k_means(run, stored):
    rows = sorted(run(learning.cluster_vectors), key=lambda row: row["id"])
    assert [row["id"] for row in rows] == list(stored)
    matrix = np.array(list(stored.values()))
    clusters = np.array([row["cluster_id"] for row in rows])
    assert set(clusters) <= set(range(16))
    assert len(np.unique(np.column_stack([matrix, clusters]), axis=0)) == len(
        np.unique(matrix, axis=0)
    )

    def squared_centroid_distances(labels):
        return [
            np.square(vector - matrix[labels == label].mean(axis=0)).sum()
            for vector, label in zip(matrix, labels)
        ]

    assert [row["squared_distance"] for row in rows] == pytest.approx(
        squared_centroid_distances(clusters), abs=1e-9
    )
    centroids = np.array(
        list({vector.tobytes(): vector for vector in matrix}.values())[:16]
    )
    for _ in range(10):
        reference_clusters = (
            np.square(matrix[:, None] - centroids).sum(axis=2).argmin(axis=1)
        )
        for cluster in set(reference_clusters):
            centroids[cluster] = matrix[reference_clusters == cluster].mean(axis=0)
    assert (
        sum(squared_centroid_distances(clusters))
        <= 1.1 * sum(squared_centroid_distances(reference_clusters)) + 1e-9
    )


def test_reduced_vectors_match_reference_pca(run, stored):
    reduced = np.array(
        [
            row["reduced"]
            for row in sorted(run(learning.reduce_vectors), key=lambda row: row["id"])
        ]
    )
    matrix = np.array(list(stored.values()))
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    expected = np.zeros((len(matrix), 64))
    expected[:, : len(singular_values)] = (left_vectors * singular_values)[:, :64]
    np.testing.assert_allclose(
        np.square(reduced).sum(axis=0), np.square(expected).sum(axis=0), atol=1e-5
    )
    np.testing.assert_allclose(reduced @ reduced.T, expected @ expected.T, atol=1e-5)


def test_quantization_error_is_within_half_a_step(run, data_dir):
    vectors = {
        (row["id"], column): np.array(row[f"{column}_embedding_vector"])
        for row in read_table_rows(data_dir, "target_rows")
        for column in COLUMNS
        if is_valid(row[f"{column}_embedding_vector"])
    }
    for row in run(learning.quantize_vectors):
        vector = vectors.pop((row["id"], row["source_column"]))
        codes = np.array(row["codes"])
        assert row["step_size"] == pytest.approx(np.abs(vector).max() / 127)
        assert np.abs(codes).max() == (127 if vector.any() else 0)
        assert (
            np.abs(codes * row["step_size"] - vector).max() <= 0.501 * row["step_size"]
        )
    assert not vectors


def test_categories_are_predicted_from_training_rows_only(run, data_dir, stored):
    labels = {
        row["id"]: row["category"] for row in read_table_rows(data_dir, "target_rows")
    }
    splits = {
        key: "unlabelled" if labels[key] is None else "train" if key % 5 else "test"
        for key in stored
    }
    training_vectors = defaultdict(list)
    for key in (key for key in stored if splits[key] == "train"):
        training_vectors[labels[key]].append(stored[key])
    centroids = {
        label: np.mean(training_vectors[label], axis=0)
        for label in sorted(training_vectors)
    }
    expected = {
        (
            key,
            splits[key],
            labels[key],
            max(centroids, key=lambda label: cosine(centroids[label], vector)),
        )
        for key, vector in stored.items()
    }
    assert Counter(
        tuple(row.values()) for row in run(learning.predict_category)
    ) == Counter(expected)


def test_held_out_predictions_meet_accuracy_threshold(spark, medium_data):
    held_out = (
        learning.predict_category(spark, medium_data)
        .filter("row_use = 'test'")
        .collect()
    )
    assert np.mean([row.category == row.predicted_category for row in held_out]) >= 0.75
