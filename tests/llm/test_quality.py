"""Test the line-level quality CRF against brute-force label enumeration and on held-out data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, generate_text
from vecmill.llm.arrays import TimeMajorLayout, lengths_to_offsets
from vecmill.llm.quality import QualityModel, forward_backward


def sentence(seed):
    return generate_text(seed, random.Random(seed).randint(8, 30)).capitalize() + "."


def junk(seed):
    """Generate a synthetic, deliberately garbled line."""
    words = generate_text(seed, 25).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{words[0]} " * 25,
    ][seed % 4]


def page(doc_id):
    """Generate a four-line document. Every third document is low quality, with two junk lines."""
    generators = [sentence, junk, junk, sentence] if doc_id % 3 == 0 else [sentence] * 4
    return "\n".join(
        generate(7 * doc_id + i)
        for i, generate in enumerate(random.Random(doc_id).sample(generators, 4))
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(i, int(i % 3 > 0)) for i in range(150)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    return QualityModel.fit(
        documents(spark, [(i, page(i)) for i in range(150)]), labels(spark, label_rows)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.floats(-6, 6), min_size=1, max_size=6), min_size=1, max_size=4
    ),
    st.floats(-3, 3),
)
def test_forward_backward_marginals_match_brute_force(chains, coupling):
    expected = []
    for logits in chains:
        labellings = np.array(list(product((0, 1), repeat=len(logits))))
        weights = np.exp(
            labellings @ logits + coupling * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected.extend(weights @ labellings / weights.sum())
    layout = TimeMajorLayout(lengths_to_offsets([len(logits) for logits in chains]))
    np.testing.assert_allclose(
        forward_backward(np.concatenate(chains), coupling, layout), expected, atol=1e-9
    )


def test_classifies_held_out_documents_and_lines(spark, model):
    predictions = model.score(
        documents(spark, [(i, page(i)) for i in range(200, 290)])
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 3 > 0) for row in predictions)
    lines = [
        pair
        for row in predictions
        for pair in zip(page(row.doc_id).split("\n"), row.line_scores, strict=True)
    ]
    assert (
        np.mean([(score >= 0.5) == line.endswith(".") for line, score in lines]) > 0.8
    )
    for row in predictions:
        line_lengths = [len(line) + 1 for line in page(row.doc_id).split("\n")]
        assert row.good_share == pytest.approx(
            np.average(row.line_scores, weights=line_lengths), abs=1e-6
        )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (1, "\n" * 5_000)]
    predictions = model.score(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert len({row.score for row in predictions if row.doc_id in (900, 901)}) == 1
    assert model.score(documents(spark, [])).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, model):
    docs = documents(spark, [*edge_case_rows(), *((i, page(i)) for i in range(150))])
    labels_df = labels(spark, [(i, int(i % 3 > 0)) for i in range(1_000)])
    first, second = (
        QualityModel.fit(docs.repartition(n), labels_df, max_docs=40, max_lines=90)
        for n in (1, 5)
    )
    np.testing.assert_allclose(first.weights, second.weights)
    assert 0 < np.linalg.norm(first.weights) < np.linalg.norm(model.weights)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "Some text."), (2, None)])
    assert [
        row.score
        for row in QualityModel.fit(docs, labels(spark, [])).score(docs).collect()
    ] == [0.5, 0.5]
