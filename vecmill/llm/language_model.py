"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980)."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vecmill.llm.arrays import factorize_hashes, offsets_to_segment_ids
from vecmill.llm.block_store import (
    BlockStore,
    BlockLayout,
    unpack_responses,
    hashes_to_keys,
)
from vecmill.llm.blocks import Columns, map_texts, checkpoint_and_clean_shuffles
from vecmill.llm.documents import corpus
from vecmill.llm.words import Words, extend, mix64

MAX_ORDER = 5
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Sentinel hashes for start-of-text padding and the end-of-text token.
_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# A context's frequency level is the number of these thresholds that its count reaches.
_LEVEL_COUNTS = 3 ** np.arange(15)
_LEVELS = len(_LEVEL_COUNTS) + 1
# Held-out tokens are binned by each estimate's ratio to the largest, quantized to this many steps of a factor sqrt(2).
# The last step is reserved for an estimate of zero.
_RATIO_STEPS = 64
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7


class TrainingTotals(NamedTuple):
    """Document, token and distinct token counts for the training set."""

    documents: int
    tokens: int
    different_tokens: int


class InterpolatedNgramModel:
    """An n-gram model that is trained on the documents where ``is_training`` is true and scores all documents.

    Texts are split on ASCII whitespace, A-Z is lowercased and an end-of-text token is appended, so a null or empty
    text is a single token. A token's probability interpolates a uniform estimate (over the training vocabulary plus
    one unknown token) with the maximum-likelihood estimates of orders 1 to ``order``. The interpolation ``weights``
    have one row per context frequency bucket. They are fitted by expectation-maximization on leave-one-out counts:
    each training document is removed from the counts in turn and predicted from the rest.

    All n-grams are counted by 63-bit hash without pruning, and the counts remain distributed across the cluster.
    Duplicate rows are all counted. With no training data, every token is unknown and has probability 1.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        layout: BlockLayout = BlockLayout(),
    ):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
        normalized = corpus(docs, is_training=is_training.eqNullSafe(True))
        self.order = order
        self._store = BlockStore(normalized, layout)
        # Process orders sequentially so only one order's lookup requests are on disk at a time.
        counts = [
            checkpoint_and_clean_shuffles(
                self._store.look_up(
                    partial(_count_block_ngrams, length=length),
                    partial(_sum_block_counts, mark_known=length == 1),
                )
            ).withColumn("length", lit(length))
            for length in range(1, order + 1)
        ]
        self._counts = reduce(DataFrame.unionByName, counts)

        n_tokens = map_texts(
            col("text"), lambda texts: pa.array(Words(texts).counts + 1), "long"
        )
        total_docs, total_tokens = (
            normalized.filter("is_training").agg(count("*"), F.sum(n_tokens)).first()
        )
        self.totals = TrainingTotals(
            total_docs, total_tokens or 0, counts[0].agg(F.sum("total")).first()[0] or 0
        )
        self.weights = self._learn_weights()

    def scores(self) -> DataFrame:
        """Return one row per input row, including rows with null or duplicate ids.

        The columns are ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's
        log10 probability under an add-0.1 unigram model (``base_score``) and under this model (``score``). The model
        has seen its training documents, so to compare them with other documents use ``deleted_score``, the
        leave-one-out score that excludes a document's own counts.
        """
        return self._store.combine(
            self._counts,
            partial(
                _score_block, order=self.order, totals=self.totals, weights=self.weights
            ),
            "doc_id long, is_training boolean, n_tokens long, n_known long,"
            " base_score double, score double, deleted_score double",
        )

    def _learn_weights(self) -> np.ndarray:
        order = self.order
        held_out = self._store.combine(
            self._counts,
            partial(_held_out_counts, order=order, totals=self.totals),
            "bucket long, ratios long, tokens long",
        )

        def fit_bucket(group: pa.Table) -> pa.Table:
            group = group.sort_by("ratios")
            bucket_id = group["bucket"][0].as_py()
            weights = _fit_bucket_weights(
                group["ratios"].to_numpy(),
                group["tokens"].to_numpy(),
                _uniform_weights(order)[bucket_id],
            )
            return pa.table({"bucket": [bucket_id], "weights": [weights]})

        fitted = (
            held_out.groupBy("bucket", "ratios")
            .agg(F.sum("tokens").alias("tokens"))
            .groupBy("bucket")
            .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        )
        weights = _uniform_weights(order)
        for bucket, bucket_weights in checkpoint_and_clean_shuffles(fitted).collect():
            weights[bucket] = bucket_weights
        return weights


class _BlockTokens:
    """A tokenized block of documents."""

    def __init__(self, block: pa.RecordBatch):
        words = Words(block["text"])
        self._hashes = np.insert(words.hashes, words.offsets[1:], _END)
        self.lengths = words.counts + 1
        self.offsets = words.offsets + np.arange(len(block) + 1)
        self.owners = offsets_to_segment_ids(self.offsets)
        self.is_training = np.repeat(
            block["is_training"].to_numpy(zero_copy_only=False), self.lengths
        )

    def before(self, values: np.ndarray, fill_value: int | np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngram_keys(self) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each token, for n = 1, 2, ..."""
        hashes = self._hashes
        while True:
            yield hashes_to_keys(hashes)
            hashes = extend(self.before(hashes, _BEGIN), self._hashes)

    def ngram_counts(
        self, packets: pa.Table, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the training count and block-local id of each token's n-gram."""
        for length, keys in enumerate(islice(self.ngram_keys(), order), 1):
            ngram_ids, num_unique = factorize_hashes(keys)
            request_indices, responses = unpack_responses(
                packets.filter(pc.equal(packets["length"], length))
            )
            counts = np.zeros(num_unique, np.int64)
            counts[request_indices] = responses[0]
            yield counts[ngram_ids], ngram_ids

    def estimates(
        self, counts: list[np.ndarray], totals: TrainingTotals
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and probability estimates, with a uniform row followed by one row per order."""
        estimates = np.empty((len(counts) + 1, len(self.owners)))
        estimates[0] = 1 / (totals.different_tokens + 1)
        estimates[1] = np.where(
            totals.tokens > 0, counts[0] / np.maximum(totals.tokens, 1), estimates[0]
        )
        buckets = np.zeros(len(self.owners), np.int64)
        for length in range(2, len(counts) + 1):
            context_counts = self.before(counts[length - 2], totals.documents)
            estimates[length] = counts[length - 1] / np.maximum(context_counts, 1)
            buckets += np.searchsorted(
                _LEVEL_COUNTS, context_counts, "right"
            ) * _LEVELS ** (length - 2)
        return buckets, estimates

    def deleted_estimates(
        self,
        ngram_counts: Iterable[tuple[np.ndarray, np.ndarray]],
        totals: TrainingTotals,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return leave-one-out ``estimates``, subtracting each document's own counts from ``ngram_counts``."""
        counts = []
        for global_counts, ngram_ids in ngram_counts:
            # Most n-grams are singletons, whose leave-one-out count is zero, so only recount the recurring ones.
            recurring = np.flatnonzero((global_counts > 1) & self.is_training)
            doc_ngram_keys = (self.owners[recurring] << 32 | ngram_ids[recurring]).view(
                np.uint64
            )
            codes, _ = factorize_hashes(mix64(doc_ngram_keys).view(np.int64))
            counts.append(np.where(self.is_training, 0, global_counts))
            counts[-1][recurring] = global_counts[recurring] - np.bincount(codes)[codes]
        remaining_totals = totals._replace(
            documents=totals.documents - self.is_training[self.offsets[:-1]],
            tokens=totals.tokens - self.is_training * self.lengths[self.owners],
        )
        return self.estimates(counts, remaining_totals)


def _count_block_ngrams(block: pa.RecordBatch, length: int) -> np.ndarray:
    """Return a block's sorted n-gram keys and their counts in its training documents."""
    tokens = _BlockTokens(block)
    keys = next(islice(tokens.ngram_keys(), length - 1, None))
    unique_keys, counts = np.unique(keys, return_counts=True)
    non_training_keys, non_training_counts = np.unique(
        keys[~tokens.is_training], return_counts=True
    )
    counts[np.searchsorted(unique_keys, non_training_keys)] -= non_training_counts
    return np.stack((unique_keys, counts))


def _sum_block_counts(
    questions: np.ndarray, _blocks: np.ndarray, mark_known: bool
) -> tuple[slice, np.ndarray]:
    """Return each requested key's count summed over all blocks.

    With ``mark_known``, also flag one response per key seen in training, so the flags sum to the distinct key count.
    """
    key_ids, num_unique = factorize_hashes(questions[0])
    sums = np.bincount(key_ids, questions[1]).astype(np.int64)
    responses = [sums[key_ids]]
    if mark_known:
        indices = np.arange(len(key_ids))
        representatives = np.empty(num_unique, np.int64)
        representatives[key_ids] = indices
        responses.append((representatives[key_ids] == indices) & (responses[0] > 0))
    return slice(None), np.stack(responses)


def _held_out_counts(
    _number: int,
    block: pa.RecordBatch,
    packets: pa.Table,
    order: int,
    totals: TrainingTotals,
) -> Columns:
    """Count training tokens by bucket and quantized leave-one-out estimates."""
    tokens = _BlockTokens(block)
    bin_keys, estimates = tokens.deleted_estimates(
        tokens.ngram_counts(packets, order), totals
    )

    max_estimate = estimates.max(axis=0)
    for estimate in estimates:
        ratio = np.maximum(
            (estimate / max_estimate).astype(np.float32), 2 ** (1 - _RATIO_STEPS / 2)
        )
        bin_keys = (
            bin_keys * _RATIO_STEPS
            + np.rint(-2 * np.log2(ratio)).astype(np.int64)
            + (estimate == 0)
        )
    bin_keys, frequencies = np.unique(bin_keys[tokens.is_training], return_counts=True)
    buckets, ratios = np.divmod(bin_keys, _RATIO_STEPS ** (order + 1))
    return {"bucket": buckets, "ratios": ratios, "tokens": frequencies}


def _uniform_weights(order: int) -> np.ndarray:
    """Return per-bucket weights that are uniform over the estimates whose context was seen, and zero elsewhere."""
    levels = (
        np.arange(_LEVELS ** (order - 1))[:, None]
        // _LEVELS ** np.arange(order - 1)
        % _LEVELS
    )
    usable = np.hstack((np.ones((len(levels), 2)), levels > 0))
    return usable / usable.sum(axis=1, keepdims=True)


def _fit_bucket_weights(
    ratios: np.ndarray, frequencies: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run expectation-maximization for one bucket. ``prior`` is a one-token pseudocount that keeps usable weights nonzero."""
    steps = np.stack(np.unravel_index(ratios, [_RATIO_STEPS] * len(prior)), axis=1)
    estimates = np.where(steps == _RATIO_STEPS - 1, 0, 2 ** (-steps / 2))
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * ((frequencies / (estimates @ weights)) @ estimates) + prior
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _score_block(
    _number: int,
    block: pa.RecordBatch,
    packets: pa.Table,
    order: int,
    totals: TrainingTotals,
    weights: np.ndarray,
) -> Columns:
    tokens = _BlockTokens(block)
    ngram_counts = list(tokens.ngram_counts(packets, order))
    counts = [global_counts for global_counts, _ in ngram_counts]
    baseline_probs = (counts[0] + BASE_SMOOTHING) / (
        totals.tokens + BASE_SMOOTHING * (totals.different_tokens + 1)
    )
    starts = tokens.offsets[:-1]

    def log_probability(buckets: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        interpolated = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        return np.add.reduceat(np.log10(interpolated), starts)

    return {
        "doc_id": block["doc_id"],
        "is_training": block["is_training"],
        "n_tokens": tokens.lengths,
        "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(baseline_probs), starts),
        "score": log_probability(*tokens.estimates(counts, totals)),
        "deleted_score": log_probability(
            *tokens.deleted_estimates(ngram_counts, totals)
        ),
    }
