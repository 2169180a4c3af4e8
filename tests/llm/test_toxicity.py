"""Tests for the Kneser-Ney toxicity classifier: agreement with the textbook formula and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import row_multiset, documents, edge_case_rows, generate_text
from vecmill.llm.toxicity import DISCOUNT, THRESHOLD, ToxicityModel, kneser_ney


def make_post(seed):
    """Generate a post. Every fourth seed adds synthetic insults: one common term and rare terms sharing a stem."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(40, 200)).split()
    for _ in range((2 + len(words) // 50) * (seed % 4 == 0)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Gribwax,", f"zumbf{rng.randrange(10_000)}"]),
        )
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [*edge_case_rows(), *((doc_id, make_post(doc_id)) for doc_id in range(240))]
    rows += [(doc_id, f"{make_post(0)} {doc_id}") for doc_id in range(1_000, 1_400, 4)]
    label_rows = [
        (doc_id, int(doc_id % 4 == 0))
        for doc_id, _ in rows
        if doc_id is not None and not 900 <= doc_id < 1_000
    ]
    return ToxicityModel.fit(
        documents(spark, rows),
        labels(spark, [*label_rows, (900, 0), (1, 0), (2, None), (None, 1)]),
    )


def test_probabilities_match_formula_and_sum_to_one():
    counts = np.random.default_rng(0).poisson(0.7, (2, 5, 5)).astype(float)
    counts[0, 2], counts[1, :, 3] = 0, 0

    def smooth(token_counts, token, lower_order_prob):
        if not sum(token_counts):
            return lower_order_prob
        return (
            max(token_counts[token] - DISCOUNT, 0)
            + DISCOUNT * np.count_nonzero(token_counts) * lower_order_prob
        ) / sum(token_counts)

    observed_bigrams = np.flatnonzero(counts.any(axis=0))
    actual = (
        kneser_ney(observed_bigrams, counts.reshape(2, -1)[:, observed_bigrams], 5)
        .probabilities(np.arange(25))
        .reshape(counts.shape)
    )
    for label, context, token in np.ndindex(counts.shape):
        pooled_prob = smooth(
            np.count_nonzero(counts[0] + counts[1], axis=0), token, 1 / 5
        )
        continuation_prob = smooth(
            np.count_nonzero(counts[label], axis=0), token, pooled_prob
        )
        token_counts = (
            counts[label, context]
            if counts[label, context].any()
            else counts[0, context] + counts[1, context]
        )
        assert actual[label, context, token] == pytest.approx(
            smooth(token_counts, token, continuation_prob)
        )
    np.testing.assert_allclose(actual.sum(axis=2), 1)
    assert actual.min() > 0


def test_classifies_held_out_posts_despite_toxic_near_duplicates_in_training(
    spark, model
):
    scored_rows = model.score(
        documents(spark, [(doc_id, make_post(doc_id)) for doc_id in range(300, 420)])
    ).collect()
    assert all((row.score >= THRESHOLD) == (row.doc_id % 4 == 0) for row in scored_rows)
    assert all(term.startswith(("gri", "zum")) for term in model.terms.to_pylist())


def test_learns_every_insult_in_large_vocabulary(spark):
    # Use random letter sequences as synthetic insults.
    rng = random.Random(0)
    insults = ["".join(rng.choices("qxzjwvkfh", k=9)) for _ in range(800)]

    def make_text(seed, extra_words):
        words = generate_text(seed, 60).split() + extra_words
        rng.shuffle(words)
        return " ".join(words)

    rows = [
        (doc_id, make_text(doc_id, insults[doc_id // 2 % 40 :: 40] * (doc_id % 2)))
        for doc_id in range(3_200)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows),
        labels(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows]),
    )
    assert {f"{insult} " for insult in insults} <= set(model.terms.to_pylist())
    held_out = [
        (doc_id, make_text(5_000 + doc_id, [insult] * 20))
        for doc_id, insult in enumerate(insults)
    ]
    assert (
        min(row.score for row in model.score(documents(spark, held_out)).collect())
        >= THRESHOLD
    )


def test_scores_depend_on_insult_density_not_text_length(spark, model):
    rows = [
        (1, make_post(400)),
        (2, f"{make_post(400)} " * 30),
        (3, f"{make_post(400)} {generate_text(1, 20_000)}"),
        (4, "a zumbfish"),
    ]
    scores = dict(
        model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert (
        scores[1] == pytest.approx(scores[2], abs=0.05)
        and scores[3] < 0.5 < THRESHOLD < scores[4]
    )


def test_drop_toxic_preserves_columns_and_non_toxic_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [*edge_case_rows(), (1, make_post(400)), (None, make_post(404))]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and row_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(edge_case_rows())
    assert row_multiset(model.score(docs_df).filter("score = 0"), "doc_id") == Counter(
        [(900,), (901,), (902,), (None,)]
    )


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_falls_back_to_class_prior_without_discriminative_terms(
    spark, known, expected
):
    docs_df = documents(spark, [(1, "some text"), (2, "other text")])
    scores = ToxicityModel.fit(docs_df, labels(spark, known)).score(docs_df).collect()
    assert [row.score for row in scores] == pytest.approx([expected] * 2, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        ToxicityModel.fit(docs_df, labels(spark, [(1, 1)]))
        .drop_toxic(docs_df)
        .collect()
        == []
    )
