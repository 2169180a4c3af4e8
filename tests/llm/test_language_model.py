"""Test the deleted-interpolation language model against pure Python n-gram counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, edge_case_rows, generate_text, extract_words
from vecmill.llm.block_store import BlockLayout
from vecmill.llm.language_model import InterpolatedNgramModel

BEGIN, END = " begin", " end"


def is_training(doc_id):
    return doc_id is not None and doc_id % 5 != 0


def fit_model(spark, rows, **options):
    return InterpolatedNgramModel(
        documents(spark, rows), col("doc_id") % 5 != 0, **options
    )


def ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + extract_words(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceNgramCounts:
    def __init__(self, texts, order):
        self.ngrams = Counter(
            ngram[i:]
            for text in texts
            for ngram in ngrams(text, order)
            for i in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())
        self.different = sum(len(ngram) == 1 for ngram in self.ngrams)

    def estimates(self, ngram, vocab_size):
        """Return the weight bucket and the uniform and per-order probabilities for the n-gram's last token."""
        suffixes = [ngram[i:] for i in reversed(range(len(ngram)))]
        levels = [
            sum(self.contexts[suffix[:-1]] >= 3**exponent for exponent in range(15))
            for suffix in suffixes[1:]
        ]
        probs = [
            self.ngrams[suffix] / max(self.contexts[suffix[:-1]], 1)
            for suffix in suffixes
        ]
        return sum(level * 16**i for i, level in enumerate(levels)), [
            1 / (vocab_size + 1),
            *probs,
        ]


@pytest.mark.parametrize(
    ("order", "layout"),
    [(3, BlockLayout()), (2, BlockLayout(600, 3)), (1, BlockLayout())],
)
def test_scores_match_reference_implementation(spark, order, layout):
    rows = [
        *edge_case_rows(),
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(40)),
    ]
    model = fit_model(spark, rows, order=order, layout=layout)
    counts = ReferenceNgramCounts(
        [text for doc_id, text in rows if is_training(doc_id)], order
    )
    assert model.totals[1:] == (counts.contexts[()], counts.different)

    def score_document(doc_id, text):
        doc_ngrams = ngrams(text, order)
        freqs = [counts.ngrams[ngram[-1:]] for ngram in doc_ngrams]
        base_score = sum(
            math.log10((n + 0.1) / (counts.contexts[()] + 0.1 * (counts.different + 1)))
            for n in freqs
        )
        events = [counts.estimates(ngram, counts.different) for ngram in doc_ngrams]
        score = sum(
            math.log10(model.weights[bucket] @ estimates)
            for bucket, estimates in events
        )
        return (
            doc_id,
            is_training(doc_id),
            len(doc_ngrams),
            sum(map(bool, freqs)),
            base_score,
            score,
        )

    def sort_key(row):
        return repr(row[:4]), row[4]

    actual = sorted((row[:6] for row in model.scores().collect()), key=sort_key)
    assert actual == [
        pytest.approx(row)
        for row in sorted((score_document(*row) for row in rows), key=sort_key)
    ]


def test_weights_match_exact_em_on_leave_one_out_likelihood(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40, vocabulary=30)} {generate_text(doc_id % 4, 10)}",
        )
        for doc_id in range(50)
    ]
    model = fit_model(spark, rows)
    training_texts = [text for doc_id, text in rows if is_training(doc_id)]
    events = defaultdict(list)
    leave_one_out_scores = Counter()
    for i, text in enumerate(training_texts):
        leave_one_out_counts = ReferenceNgramCounts(
            training_texts[:i] + training_texts[i + 1 :], 3
        )
        for ngram in ngrams(text, 3):
            bucket, estimates = leave_one_out_counts.estimates(
                ngram, model.totals.different_tokens
            )
            events[bucket].append(estimates)
            leave_one_out_scores[text] += math.log10(model.weights[bucket] @ estimates)

    assert len(events) > 5
    for bucket, estimates in events.items():
        estimates = np.array(estimates)
        weights = np.full(4, 0.25)
        for _ in range(500):
            weights = (estimates * weights / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        loss = (
            np.log(estimates @ weights).sum()
            - np.log(estimates @ model.weights[bucket]).sum()
        )
        assert loss < 1 + 0.002 * len(estimates)
    np.testing.assert_allclose(model.weights.sum(axis=1), 1)
    scores = model.scores().collect()
    assert sum(row.score - row.base_score for row in scores if not row.is_training) > 0
    expected = [
        leave_one_out_scores.get(dict(rows)[row.doc_id], row.score) for row in scores
    ]
    assert [row.deleted_score for row in scores] == pytest.approx(expected)


def test_scores_are_finite_with_little_or_no_training_data(spark):
    untrained_scores = (
        fit_model(spark, [(0, "a b"), (5, None)], order=2).scores().collect()
    )
    assert [(row.n_known, row.base_score, row.score) for row in untrained_scores] == [
        (0, 0, 0)
    ] * 2
    single_doc_scores = (
        fit_model(spark, [(0, "a b"), (1, "a")], order=2).scores().collect()
    )
    assert all(-10 < row.score < 0 for row in single_doc_scores)
    assert fit_model(spark, [], order=2).scores().collect() == []
