"""Test language identification against brute-force path enumeration and on held-out data."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, generate_text
from vecmill.llm.arrays import TimeMajorLayout, lengths_to_offsets
from vecmill.llm.languages import MAX_LANGUAGES, LanguageIdentifier, viterbi

# Synthetic languages, each with its own alphabet.
LETTERS = {
    "north": "etaoinshrdlu",
    "south": "aeiouçñlmrst",
    "east": "оеаинтсрвл",
    "isle": "αεοιτνσρ",
}
SCORES = st.lists(st.tuples(*[st.integers(-9, 0)] * 3), max_size=5)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 200, alphabet), language)
        for language, alphabet in LETTERS.items()
        for seed in range(10)
    ]
    rows += [
        (1, generate_text(1, 200, "qwxz"), None),
        (2, None, "north"),
        (3, "123", "numbers"),
    ]
    return LanguageIdentifier.fit(documents(spark, rows, ", lang string"))


def identify(spark, identifier, text, **options):
    return identifier.identify(documents(spark, [(1, text)]), **options).first()


@settings(deadline=None)
@given(st.lists(SCORES, min_size=1, max_size=4), st.integers(0, 8))
def test_viterbi_finds_optimal_path(sequences, penalty):
    def score_path(emissions, path):
        return sum(
            scores[label] for scores, label in zip(emissions, path)
        ) - penalty * np.count_nonzero(np.diff(path))

    offsets = lengths_to_offsets([len(emissions) for emissions in sequences])
    labels = viterbi(
        np.array(sum(sequences, []), np.float32).reshape(-1, 3).T,
        penalty,
        TimeMajorLayout(offsets),
    )
    for emissions, start, end in zip(sequences, offsets, offsets[1:]):
        best_score = max(
            score_path(emissions, path)
            for path in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, labels[start:end]) == best_score


def test_identifies_held_out_texts_with_unseen_words(spark, identifier):
    languages = list(LETTERS)
    rows = [
        (
            doc_id,
            generate_text(doc_id, 12, LETTERS[languages[doc_id % 4]][::-1]).upper(),
        )
        for doc_id in range(60)
    ]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert identifier.languages == sorted(LETTERS)
    assert all(
        row.language == languages[row.doc_id % 4] and row.score > 0.9
        for row in predictions
    )


def test_multilingual_text_is_segmented_into_spans(spark, identifier):
    segments = [
        (lang, generate_text(77, n, LETTERS[lang]))
        for lang, n in [("south", 20), ("east", 60), ("north", 20)]
    ]
    text = " 😀 1 ".join(segment for _, segment in segments)
    prediction = identify(spark, identifier, text)
    assert [
        (span.language, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.language == "east" and 0.5 < prediction.score < 0.7


def test_high_penalty_prevents_language_switch_unless_script_changes(spark, identifier):
    text = " ".join(
        generate_text(5, n, LETTERS[lang])
        for lang, n in [("north", 40), ("south", 10), ("isle", 1)]
    )
    spans = identify(spark, identifier, text, switch_penalty=5_000).spans
    assert [span.language for span in spans] == ["north", "isle"]


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*edge_case_rows(), (1, "12 + 3 = ½ 😀"), (2, "数据")]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.language == "und") for row in predictions
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.language == "und") == (row.score == 0)
        for row in predictions
    )


def test_empty_tables(spark, identifier):
    assert identifier.identify(documents(spark, [])).collect() == []
    untrained = LanguageIdentifier.fit(documents(spark, [], ", lang string"))
    assert identify(spark, untrained, "some text") == (1, "und", 0.0, [])


def test_fit_rejects_too_many_languages(spark):
    rows = [(doc_id, "text", str(doc_id)) for doc_id in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="different values"):
        LanguageIdentifier.fit(documents(spark, rows, ", lang string"))
