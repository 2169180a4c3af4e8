"""Language identification, including segmentation of mixed-language texts."""

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vecmill.functions.names import named
from vecmill.llm.arrays import (
    TimeMajorLayout,
    group_into_lists,
    lengths_to_offsets,
    find_run_offsets,
    to_struct_array,
)
from vecmill.llm.blocks import BLOCK_BYTES, Columns, map_blocks, map_texts
from vecmill.llm.documents import corpus
from vecmill.llm.scripts import NUM_SCRIPTS, lookup_script_ids
from vecmill.llm.words import SPACE, Words, texts_to_bytes

UNDETERMINED = "und"
# The model takes 512 KiB per language and is copied to every task.
MAX_LANGUAGES = 256

_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.01
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e6
_LANGUAGES_PER_BLOCK = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier holding hashed character n-gram log-probabilities and allowed scripts for each of ``languages``."""

    languages: list[str]
    gram_scores: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, language: str = "lang") -> "LanguageIdentifier":
        """Fit the model on script and character n-gram counts from documents whose ``language`` column is not null."""
        label = named(language).cast("string")
        labelled = docs.filter(label.isNotNull())
        if labelled.select(label).distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"{language} has more than {MAX_LANGUAGES} different values"
            )
        feature_counts = (
            map_blocks(
                corpus(labelled, language=label),
                _count_features,
                "language string, feature int, count long",
            )
            .groupBy("language", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = pc.unique(feature_counts["language"]).sort()
        counts = np.zeros((len(languages), _BUCKETS + NUM_SCRIPTS))
        language_indices = pc.index_in(feature_counts["language"], languages).to_numpy()
        counts[language_indices, feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
        ngram_freqs, script_freqs = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(counts, [_BUCKETS])
        )

        # Smooth relative frequencies rather than counts so low-resource languages get no advantage on unseen n-grams.
        background_freqs = (ngram_freqs.sum(axis=0) + 1 / _BUCKETS) / (
            len(languages) + 1
        )
        ngram_scores = np.log(
            (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING * background_freqs
        ).astype(np.float32)
        allowed_scripts = script_freqs >= np.minimum(
            _MIN_SCRIPT_SHARE, script_freqs.max(axis=0, initial=0)
        )
        return cls(languages.to_pylist(), ngram_scores, allowed_scripts)

    def identify(self, docs: DataFrame, switch_penalty: float = 15.0) -> DataFrame:
        """Label each word using Viterbi decoding, with a cost of ``switch_penalty`` nats per language switch.

        A word's candidates are the languages that use its script, or all languages if none does. Return one row per
        input row, including null and duplicate ids: ``doc_id``, the ``language`` with the most letters (ties are broken
        alphabetically), a ``score`` (its fraction of the letters times its probability on those letters) and ``spans``,
        each with a ``language`` and a half-open range from ``start`` to ``end`` in zero-based code points.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        if switch_penalty < 0:
            raise ValueError(
                f"switch_penalty must not be negative, not {switch_penalty}"
            )
        prediction = map_texts(
            col("text"),
            partial(self._identify, switch_penalty=switch_penalty),
            "struct<language: string, score: double, spans: array<struct<language: string, start: int, end: int>>>",
            BLOCK_BYTES
            * _LANGUAGES_PER_BLOCK
            // max(len(self.languages), _LANGUAGES_PER_BLOCK),
        )
        return (
            corpus(docs)
            .select("doc_id", prediction.alias("found"))
            .select("doc_id", "found.*")
        )

    def _identify(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        num_docs = len(texts)
        num_languages = len(self.languages)
        if not num_languages:
            return pa.array(
                [{"language": UNDETERMINED, "score": 0.0, "spans": []}] * num_docs
            )
        words = Words(texts)
        vocabulary, codes = words.vocabulary()
        spellings = _Spellings(vocabulary)
        word_indices = np.flatnonzero(spellings.letters[codes])
        codes = codes[word_indices]
        doc_indices = words.owners[word_indices]
        scores = self._word_scores(spellings).take(codes, axis=1)
        labels = viterbi(
            scores,
            switch_penalty,
            TimeMajorLayout(np.searchsorted(word_indices, words.offsets)),
        )

        run_offsets = find_run_offsets(doc_indices, labels)
        first_words = run_offsets[:-1]
        last_words = run_offsets[1:] - 1
        doc_indices = doc_indices[first_words]
        labels = labels[first_words]
        letter_counts = np.zeros((num_docs, num_languages))
        np.add.at(
            letter_counts,
            (doc_indices, labels),
            np.add.reduceat(spellings.letters[codes], first_words),
        )
        primary_labels = letter_counts.argmax(axis=1)
        logits = np.zeros((num_docs, num_languages))
        is_primary = labels == primary_labels[doc_indices]
        np.add.at(
            logits,
            doc_indices[is_primary],
            np.add.reduceat(scores, first_words, axis=1, dtype=np.float64).T[
                is_primary
            ],
        )
        probability = np.exp(
            logits[np.arange(num_docs), primary_labels]
            - np.logaddexp.reduce(logits, axis=1)
        )

        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        byte_offsets = np.stack(
            (
                words.text_offsets[doc_indices],
                words.starts[word_indices[first_words]],
                words.ends[word_indices[last_words]],
            )
        )
        doc_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        names = pa.array([*self.languages, UNDETERMINED])
        spans = to_struct_array(
            language=names.take(labels),
            start=starts - doc_starts,
            end=ends - doc_starts,
        )
        return to_struct_array(
            language=names.take(
                np.where(letter_counts.any(axis=1), primary_labels, num_languages)
            ),
            score=probability
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            spans=group_into_lists(spans, doc_indices, num_docs),
        )

    def _word_scores(self, spellings: "_Spellings") -> np.ndarray:
        """Score each word in each language. Sums are scaled down because each letter appears in n-grams of every length."""
        num_words = len(spellings.letters)
        sums = [
            np.bincount(spellings.gram_words, scores[spellings.grams], num_words)
            for scores in self.gram_scores
        ]
        return np.where(
            self.scripts[:, spellings.scripts],
            np.maximum(
                (sums - np.max(sums, axis=0)) / _NGRAM_LENGTH, _EXCLUDED_SCORE / 2
            ),
            _EXCLUDED_SCORE,
        ).astype(np.float32)


def viterbi(
    scores: np.ndarray, switch_penalty: float, layout: TimeMajorLayout
) -> np.ndarray:
    """Return the word labels that maximize total score minus a penalty per switch. ``scores`` has one row per label."""
    path_scores = scores.take(layout.order, axis=1)
    for prev, current in layout.steps:
        prev_scores = path_scores[:, prev]
        path_scores[:, current] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )
    labels = path_scores.argmax(axis=0)
    positions = np.arange(path_scores.shape[1])
    within_penalty = path_scores >= path_scores.max(axis=0) - switch_penalty
    for prev, current in reversed(layout.steps):
        np.copyto(
            labels[prev],
            labels[current],
            where=within_penalty[labels[current], positions[prev]],
        )
    return labels[layout.inverse]


class _Spellings:
    """Character features of space-terminated words: letter counts (``letters``), dominant ``scripts`` and n-grams.

    N-grams consist of lowercased letters and marks, and may start or end with a boundary, which is any other
    character. ``grams`` holds their hash buckets and ``gram_words`` the index of the word each belongs to.
    """

    def __init__(self, words: pa.Array):
        text = " " + texts_to_bytes(words)[0].tobytes().decode().lower()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        word_indices = lengths_to_offsets(code_points[:-1] == SPACE) - 1
        alphabet = np.flatnonzero(np.bincount(code_points))
        categories, scripts = np.zeros((2, alphabet[-1] + 1), np.uint8)
        categories[alphabet] = [
            ord(unicodedata.category(chr(code_point))[0]) for code_point in alphabet
        ]
        unique_scripts, scripts[alphabet] = np.unique(
            lookup_script_ids(alphabet), return_inverse=True
        )

        categories = categories[code_points]
        is_letter = categories == ord("L")
        bin_keys = (word_indices * len(unique_scripts) + scripts[code_points])[
            is_letter
        ]
        script_counts = np.bincount(
            bin_keys, minlength=len(words) * len(unique_scripts)
        ).reshape(len(words), len(unique_scripts))
        self.letters = script_counts.sum(axis=1)
        self.scripts = unique_scripts[script_counts.argmax(axis=1)]

        is_word_char = is_letter | (categories == ord("M"))
        symbols = np.where(is_word_char, code_points, np.uint32(SPACE))
        hashes = np.zeros_like(symbols)
        valid = is_word_char
        grams = []
        gram_words = []
        for length in range(1, _NGRAM_LENGTH + 1):
            hashes = (np.roll(hashes ^ hashes >> 15, 1) + symbols) * np.uint32(
                0x9E3779B1
            )
            grams.append(hashes[valid] >> 32 - _BUCKET_BITS)
            gram_words.append(word_indices[valid])
            valid = (
                is_word_char | np.roll(is_word_char, 1)
                if length == 1
                else np.roll(valid & is_word_char, 1)
            )
        self.grams = np.concatenate(grams, dtype=np.int64)
        self.gram_words = np.concatenate(gram_words)


def _count_features(block: pa.RecordBatch) -> Columns:
    """Count character n-grams and words per script for each language in a block."""
    languages = pc.unique(block["language"])
    features = []
    counts = []
    for language in languages:
        vocabulary, codes = Words(
            block["text"].filter(pc.equal(block["language"], language))
        ).vocabulary()
        spellings = _Spellings(vocabulary)
        word_counts = np.bincount(codes) * (spellings.letters > 0)
        ngram_counts = np.bincount(
            spellings.grams, word_counts[spellings.gram_words], _BUCKETS
        )
        feature_counts = np.concatenate(
            (ngram_counts, np.bincount(spellings.scripts, word_counts, NUM_SCRIPTS))
        )
        features.append(np.flatnonzero(feature_counts))
        counts.append(feature_counts[features[-1]])
    return {
        "language": languages.take(
            np.repeat(np.arange(len(languages)), list(map(len, features)))
        ),
        "feature": np.concatenate(features),
        "count": np.concatenate(counts),
    }
