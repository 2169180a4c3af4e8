"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from vecmill.arguments import require_positive
from vecmill.llm.arrays import (
    TimeMajorLayout,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
)
from vecmill.llm.blocks import BLOCK_BYTES, map_texts, checkpoint_and_clean_shuffles
from vecmill.llm.documents import corpus, sample_labelled_documents
from vecmill.llm.line_features import (
    NUM_LINE_FEATURES,
    LineFeatures,
    extract_line_features,
)
from vecmill.llm.logistic import fit_logits, sigmoid

# Each line is scored on its own features, those of the previous and next lines, and an intercept.
_NUM_WEIGHTS = 3 * NUM_LINE_FEATURES + 1
# Downweight neighbouring lines so the model prefers a line's own features when they explain the document labels.
_NEIGHBOUR_SCALE = 0.25
# Prior: zero line weights, a weak preference for equal adjacent labels, and a decision boundary at a share of 0.5.
_PRIOR = np.concatenate((np.zeros(_NUM_WEIGHTS), [1.0, 10.0, 0.0]))
_RIDGE = 0.1
_FINITE_DIFFERENCE_STEP = 1e-5
_LINE_BLOCK_BYTES = BLOCK_BYTES // 8


@dataclass(frozen=True)
class QualityModel:
    """A CRF over the lines of a document, with a logistic layer that maps its marginals to a document score.

    ``weights`` give the log-odds that a line is good, and ``coupling`` is the transition score for adjacent lines with
    the same label. A document's log-odds are ``bias + slope * (good_share - 1/2)``.
    """

    weights: np.ndarray
    coupling: float
    slope: float
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_docs: int = 10_000,
        max_lines: int = 150_000,
    ) -> "QualityModel":
        """Fit the model to document-level labels, 1 for good and 0 for bad. Line labels are latent.

        The sample has at most ``max_docs`` whole documents and ``max_lines`` lines in total. Features are computed
        in Spark and collected to the driver. Without any labels, every document scores 0.5.
        """
        require_positive(max_lines=max_lines)
        lines, targets = _collect_lines(
            sample_labelled_documents(docs, labels, label, max_docs), max_lines
        )
        chains = _Chains(lines)

        def build_model(parameters: np.ndarray) -> "QualityModel":
            return cls(parameters[:_NUM_WEIGHTS], *parameters[_NUM_WEIGHTS:])

        def compute_logits(parameters: np.ndarray) -> np.ndarray:
            model = build_model(parameters)
            return model._logits(
                chains.good_shares(
                    chains.marginals(chains.features @ model.weights, model.coupling)
                )
            )

        return build_model(
            fit_logits(
                compute_logits,
                lambda parameters: build_model(parameters)._jacobian(chains),
                targets,
                _PRIOR,
                _RIDGE,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, including null and duplicate ids. Null or empty text is treated as one blank line.

        Returns ``doc_id``, ``line_scores`` (the probability that each line is good), ``good_share`` (their mean,
        weighted by line length) and ``score`` (the probability that the document is good, which rises with that share).
        """
        data_type = (
            "struct<score: double, good_share: double, line_scores: array<float>>"
        )
        prediction = map_texts(col("text"), self._judge, data_type, _LINE_BLOCK_BYTES)
        return (
            corpus(docs)
            .select("doc_id", prediction.alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        chains = _Chains(lines)
        marginals = chains.marginals(chains.features @ self.weights, self.coupling)
        shares = chains.good_shares(marginals)
        line_scores = pa.ListArray.from_arrays(
            lines.offsets, marginals.astype(np.float32)
        )
        return to_struct_array(
            score=sigmoid(self._logits(shares)),
            good_share=shares,
            line_scores=line_scores,
        )

    def _logits(self, shares: np.ndarray) -> np.ndarray:
        return self.bias + self.slope * (shares - 0.5)

    def _jacobian(self, chains: "_Chains") -> np.ndarray:
        """Return the Jacobian of the document log-odds with respect to the parameters.

        The derivative of one line's marginal with respect to another's log-odds is the covariance of their labels. This
        is symmetric, so one extra pass with the log-odds perturbed by the line weights gives the share's full gradient.
        """
        log_odds = chains.features @ self.weights
        marginals = chains.marginals(log_odds, self.coupling)
        shares = chains.good_shares(marginals)
        grad_log_odds = (
            chains.marginals(
                log_odds + _FINITE_DIFFERENCE_STEP * chains.line_weights, self.coupling
            )
            - marginals
        ) / _FINITE_DIFFERENCE_STEP
        grad_weights = np.add.reduceat(
            chains.features * grad_log_odds[:, None], chains.starts
        )
        grad_coupling = (
            chains.good_shares(
                chains.marginals(log_odds, self.coupling + _FINITE_DIFFERENCE_STEP)
            )
            - shares
        ) / _FINITE_DIFFERENCE_STEP
        return np.column_stack(
            (
                self.slope * grad_weights,
                self.slope * grad_coupling,
                shares - 0.5,
                np.ones_like(shares),
            )
        )


class _Chains:
    """CRF inputs for a batch of documents, with one chain of lines per document."""

    def __init__(self, lines: LineFeatures):
        self.starts = lines.offsets[:-1]
        previous_features, next_features = (
            _NEIGHBOUR_SCALE * np.roll(lines.features, shift, axis=0)
            for shift in (1, -1)
        )
        previous_features[self.starts], next_features[lines.offsets[1:] - 1] = 0, 0
        self.features = np.column_stack(
            (
                lines.features,
                previous_features,
                next_features,
                np.ones(len(lines.sizes)),
            )
        )
        self.line_weights = (
            lines.sizes
            / np.add.reduceat(lines.sizes, self.starts)[
                offsets_to_segment_ids(lines.offsets)
            ]
        )
        self._lockstep = TimeMajorLayout(lines.offsets)

    def marginals(self, log_odds: np.ndarray, coupling: float) -> np.ndarray:
        return forward_backward(log_odds, coupling, self._lockstep)

    def good_shares(self, marginals: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.add.reduceat(marginals * self.line_weights, self.starts), 1
        )


def forward_backward(
    log_odds: np.ndarray, coupling: float, layout: TimeMajorLayout
) -> np.ndarray:
    """Return the marginal probability of label 1 for each node of the binary chains, given the unary log-odds."""

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + coupling, 0) - np.logaddexp(belief, coupling)

    log_odds = log_odds[layout.order]
    forward, backward = np.zeros((2, len(log_odds)))
    for previous, current in layout.steps:
        forward[current] = compute_message(forward[previous] + log_odds[previous])
    for previous, current in reversed(layout.steps):
        backward[previous] = compute_message(backward[current] + log_odds[current])
    return sigmoid(forward + log_odds + backward)[layout.inverse]


def _collect_lines(
    sample: DataFrame, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    """Collect line features and labels for as many documents as fit in ``max_lines``, ordered by ``doc_id`` hash."""

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        return to_struct_array(
            features=pa.ListArray.from_arrays(
                lines.offsets * NUM_LINE_FEATURES, lines.features.ravel()
            ),
            sizes=pa.ListArray.from_arrays(lines.offsets, lines.sizes),
        )

    lines = map_texts(
        col("text"),
        extract_features,
        "struct<features: array<float>, sizes: array<long>>",
        _LINE_BLOCK_BYTES,
    )
    features_df = checkpoint_and_clean_shuffles(
        sample.select(xxhash64("doc_id").alias("draw"), "label", lines.alias("lines"))
    )
    features_df = features_df.select("draw", "label", "lines.*").filter(
        size("sizes") <= max_lines
    )
    line_counts = sorted(features_df.select("draw", size("sizes")).collect())
    num_selected = np.searchsorted(
        np.cumsum([count for _, count in line_counts]), max_lines, "right"
    )
    if num_selected < len(line_counts):
        features_df = features_df.filter(col("draw") < line_counts[num_selected].draw)

    table = features_df.toArrow().sort_by("draw")
    features = table["features"].combine_chunks()
    sizes = table["sizes"].combine_chunks()
    return (
        LineFeatures(
            features.flatten().to_numpy().reshape(-1, NUM_LINE_FEATURES),
            sizes.flatten().to_numpy(),
            lengths_to_offsets(sizes.value_lengths().to_numpy()),
        ),
        table["label"].to_numpy(),
    )
