"""Tests for the corpus queries and pipeline, using the provided datasets and synthetic cases."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import sha2

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import row_multiset, documents, edge_case_rows, generate_text
from tests.llm.test_toxicity import make_post
from vecmill.llm import queries


def held_out_accuracy(
    scores_df, labels_df, prediction_col, label_col, num_folds, held_out_fold
):
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out
        == (zlib.crc32(str(row.doc_id).encode()) % num_folds == held_out_fold)
        for row in rows
    )
    is_correct = [row[prediction_col] == row[label_col] for row in rows if row.held_out]
    return sum(is_correct) / len(is_correct)


def write_corpus(spark, output_dir, doc_rows, label_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_exact_copy_groups_match_reference_sql(spark, medium_data):
    assert_same_rows(
        queries.exact_copy_groups(spark, medium_data),
        run_sql(queries.EXACT_COPY_GROUPS_SQL, medium_data),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_labels(spark, medium_data, query, label):
    labels_df = queries.read_table(spark, medium_data, "labels")
    assert (
        held_out_accuracy(
            query(spark, medium_data), labels_df, "predicted", label, 3, 1
        )
        > 0.95
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, small_data):
    docs_df = queries.read_table(spark, small_data, "documents")
    assert (
        held_out_accuracy(
            queries.document_languages(spark, small_data),
            docs_df,
            "lang_pred",
            "lang",
            4,
            2,
        )
        > 0.95
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, small_data):
    rows = queries.language_model_scores(spark, small_data).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_bpe_round_trip_is_lossless_and_token_counts_match(
    spark, small_data, tokenizer_dir
):
    encoded_rows = queries.byte_pair_round_trip(
        spark, small_data, tokenizer_dir
    ).collect()
    count_rows = queries.token_counts(spark, small_data, tokenizer_dir).collect()
    digests = dict(
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", sha2("text", 256))
        .collect()
    )
    assert {row.doc_id: row.decoded_sha256 for row in encoded_rows} == digests
    assert {
        row.doc_id: (row.n_tokens, row.n_tokens > 1024) for row in encoded_rows
    } == {row.doc_id: (row.n_tokens, row.over_limit) for row in count_rows}


def test_benchmark_overlap_reports_digest_of_matched_item_ids(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(1, "x, Y z"), (2, None)],
        [],
        [(9, "x y"), (10, "y z"), (11, "z x")],
    )
    assert sorted(
        row[:6] for row in queries.benchmark_overlap(spark, data_dir).collect()
    ) == [
        (1, 3, 3, 2, hashlib.sha256(b"10,9").hexdigest(), True),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), False),
    ]
    assert queries.near_copy_groups(spark, data_dir).filter("doc_id = 2").collect() == [
        (2, "0" * 16, 2)
    ]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    question = generate_text(2_000, 15)
    long_text = generate_text(2_001, 20_000)
    rows = [*edge_case_rows(), *((doc_id, make_post(doc_id)) for doc_id in range(160))]
    rows += [
        (500, make_post(1).replace(" ", "")),
        (501, long_text),
        (502, f"{long_text} more"),
        (503, f"{make_post(301)} {question}"),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 4 == 0)) for n in range(120)],
        [(1, question)],
    )
    dropped_ids_by_stage = [
        list(range(0, 160, 4)),
        [500, 900, 901, 908, None],
        [502],
        [503],
    ]

    docs_df = queries.read_table(spark, data_dir, "documents")
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        filtered_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered_df.schema == docs_df.schema
        assert row_multiset(docs_df, "doc_id") - row_multiset(
            filtered_df, "doc_id"
        ) == Counter((doc_id,) for doc_id in dropped_ids), name
        docs_df = filtered_df
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert row_multiset(encoded_df, "doc_id", "decoded_sha256") == row_multiset(
        docs_df, "doc_id", sha2("text", 256)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
