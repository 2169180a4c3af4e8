"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic documents respectively."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, xxhash64

from vecmill.llm.arrays import concat_ranges, to_struct_array
from vecmill.llm.blocks import (
    Columns,
    map_blocks,
    map_texts,
    checkpoint_and_clean_shuffles,
)
from vecmill.llm.class_terms import (
    select_discriminative_terms,
    lookup_term_ids,
    tokenize_words,
)
from vecmill.llm.documents import (
    corpus,
    sample_labelled_documents,
    get_sample_partition_count,
    sanitized_text,
)
from vecmill.llm.logistic import fit_logits, sigmoid
from vecmill.llm.words import mix64
from vecmill.operators.rows import repartition_for_parallelism

THRESHOLD = 0.7
DISCOUNT = 0.75

_SHINGLE_WORDS = 5
_RIDGE = 1e-4
_SCORE_TYPE = "struct<score: double, toxic_log_likelihood: double, ordinary_log_likelihood: double>"


@dataclass(frozen=True)
class BigramModels:
    """Sparse per-class bigram models that store only the observed bigrams.

    A bigram's id is ``context * vocab_size + token``. ``pairs`` holds the sorted ids, followed by a larger sentinel.
    The other arrays have one row per class: ``kept`` is the discounted probability of each bigram, ``spared`` is the
    backoff weight of each context, and ``continuations`` is the continuation probability of each token.
    """

    pairs: np.ndarray
    kept: np.ndarray
    spared: np.ndarray
    continuations: np.ndarray

    def probabilities(self, bigram_ids: np.ndarray) -> np.ndarray:
        """Return P(token | context) for each bigram, with one row per class."""
        contexts, tokens = np.divmod(bigram_ids, self.continuations.shape[1])
        indices = np.searchsorted(self.pairs, bigram_ids)
        discounted = np.where(
            self.pairs[indices] == bigram_ids, self.kept[:, indices], 0
        )
        return discounted + self.spared[:, contexts] * self.continuations[:, tokens]


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class bigram models with a logistic calibration that maps their log-likelihood ratio to a probability.

    The vocabulary is ``terms`` plus an out-of-vocabulary token and a text boundary token. P(word | token) is the same
    in both classes, so it cancels out. Class 1 in ``bigrams`` is the toxic class.
    """

    terms: pa.Array
    bigrams: BigramModels
    slope: float = 0.0
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_docs: int = 20_000,
    ) -> "ToxicityModel":
        """Train on at most ``max_docs`` documents labelled 1 (toxic) or 0, dropping near-duplicates from the sample.

        Counts are aggregated in Spark, and only the sample's distinct bigrams are collected and sent to tasks.
        If no term is discriminative, every text scores the fraction of toxic labels, or 0.5 if there are no labels.
        """
        sample = sample_labelled_documents(docs, labels, label, max_docs)
        sample = checkpoint_and_clean_shuffles(
            _deduplicate_sample(sample).coalesce(
                get_sample_partition_count(docs, max_docs)
            )
        )
        terms = select_discriminative_terms(sample)
        bigram_counts = (
            map_blocks(
                sample, partial(_count_bigrams, terms=terms), "cell long, count long"
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        vocab_size = len(terms) + 2
        classes, bigram_ids = np.divmod(bigram_counts["cell"].to_numpy(), vocab_size**2)
        unique_ids, indices = np.unique(bigram_ids, return_inverse=True)
        counts = np.zeros((2, len(unique_ids)))
        counts[classes, indices] = bigram_counts["count"].to_numpy()
        if not len(terms):
            counts[:] = counts.sum(axis=0)
        return cls(terms, kneser_ney(unique_ids, counts, vocab_size))._calibrated(
            sample
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, including rows with null or duplicate ids.

        Return ``doc_id``, the per-token ``toxic_log_likelihood`` and ``ordinary_log_likelihood``, and ``score``, the
        toxicity probability derived from their difference. Null texts and texts without words score 0.
        """
        scored = corpus(docs).select(
            "doc_id", self._verdict(col("text")).alias("verdict")
        )
        return scored.select("doc_id", "verdict.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
        return repartition_for_parallelism(docs).filter(
            self._verdict(sanitized_text())["score"] < threshold
        )

    def _verdict(self, text: Column) -> Column:
        return map_texts(text, self._judge, _SCORE_TYPE)

    def _judge(self, texts: pa.Array) -> pa.Array:
        bigram_ids, offsets = _bigrams(texts, self.terms)
        lengths = np.diff(offsets)
        encoded = pa.array(bigram_ids).dictionary_encode()
        ordinary_ll, toxic_ll = (
            np.add.reduceat(log_probs[encoded.indices.to_numpy()], offsets[:-1])
            / lengths
            for log_probs in np.log(
                self.bigrams.probabilities(encoded.dictionary.to_numpy())
            )
        )
        score = np.where(
            lengths > 1, sigmoid(self.bias + self.slope * (toxic_ll - ordinary_ll)), 0
        )
        return to_struct_array(
            score=score,
            toxic_log_likelihood=toxic_ll,
            ordinary_log_likelihood=ordinary_ll,
        )

    def _calibrated(self, sample: DataFrame) -> "ToxicityModel":
        scored = sample.select(
            "label", self._verdict(col("text")).alias("verdict")
        ).select("label", "verdict.*")
        margin = (col("toxic_log_likelihood") - col("ordinary_log_likelihood")).alias(
            "margin"
        )
        table = (
            scored.select(margin, "label")
            .toArrow()
            .sort_by([("margin", "ascending"), ("label", "ascending")])
        )
        features = np.column_stack((table["margin"].to_numpy(), np.ones(len(table))))
        slope, bias = fit_logits(
            features.dot,
            lambda _: features,
            table["label"].to_numpy(),
            np.zeros(2),
            _RIDGE,
        )
        return replace(self, slope=slope, bias=bias)


def kneser_ney(
    bigram_ids: np.ndarray, counts: np.ndarray, vocab_size: int
) -> BigramModels:
    """Build interpolated Kneser-Ney models from the per-class ``counts`` of the sorted ``bigram_ids``.

    Each context backs off to the class's continuation counts, the number of distinct tokens that precede a token.
    Those back off to the continuation counts pooled across classes, and then to a uniform distribution, so a bigram
    unseen in one class still has a nonzero probability there. A context unseen in a class falls back to the pooled
    bigram counts, so the token that follows it does not bias the score towards that class.
    """
    contexts, tokens = np.divmod(bigram_ids, vocab_size)

    def sum_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(groups, row, vocab_size) for row in values])

    pooled_continuations = _apply_discount(
        np.bincount(tokens, counts.any(axis=0), vocab_size), 1 / vocab_size
    )
    continuations = _apply_discount(sum_by(tokens, counts > 0), pooled_continuations)
    filled_counts = np.where(
        sum_by(contexts, counts)[:, contexts] > 0, counts, counts.sum(axis=0)
    )
    probs = (
        np.maximum(filled_counts - DISCOUNT, 0)
        / np.maximum(sum_by(contexts, filled_counts), 1)[:, contexts]
    )
    backoff = 1 - sum_by(contexts, probs)
    return BigramModels(
        np.append(bigram_ids, vocab_size**2),
        np.pad(probs, ((0, 0), (0, 1))),
        backoff,
        continuations,
    )


def _apply_discount(
    counts: np.ndarray, backoff_probs: np.ndarray | float
) -> np.ndarray:
    discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * backoff_probs


def _bigrams(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram ids of all texts as a flat array, and the offsets of each text in that array."""
    words = tokenize_words(texts)
    boundary_id = len(terms) + 1
    tokens = np.insert(
        lookup_term_ids(words, terms).astype(np.int64), words.offsets[1:], boundary_id
    )
    return np.roll(tokens, 1) * (boundary_id + 1) + tokens, words.offsets + np.arange(
        len(texts) + 1
    )


def _count_bigrams(block: pa.RecordBatch, terms: pa.Array) -> Columns:
    keys, offsets = _bigrams(block["text"], terms)
    labels = np.repeat(block["label"].to_numpy().astype(np.int64), np.diff(offsets))
    keys, counts = np.unique(labels * (len(terms) + 2) ** 2 + keys, return_counts=True)
    return {"cell": keys, "count": counts}


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash value, so that a heavily duplicated document does not skew its class."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        starts = words.offsets[:-1]
        indices = concat_ranges(
            starts, np.maximum(words.offsets[1:] - _SHINGLE_WORDS + 1, starts)
        )
        minhashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            minhashes,
            words.owners[indices],
            mix64(words.shingles(_SHINGLE_WORDS)[indices]).view(np.int64),
        )
        return pa.array(minhashes, mask=words.counts < _SHINGLE_WORDS)

    dedup_key = coalesce(
        map_texts(col("text"), compute_minhashes, "long"), xxhash64("text")
    )
    grouped = sample.withColumn("family", dedup_key).groupBy("family", "label")
    return grouped.agg(min_by("text", "doc_id").alias("text")).drop("family")
