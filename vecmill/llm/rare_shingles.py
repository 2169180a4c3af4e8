"""Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): select a small set of join keys for passage matching.

Shingles are ordered globally by ascending document frequency. If a match can lack at most ``n`` of a passage's
shingles, their first common shingle is among the passage's first ``n + 1``. The join keys are the shingles in this
prefix that also occur in another document. Most unmatched passages therefore have no key, and their text is never
shuffled.

Each step operates on a block of excerpts. An excerpt is a run of consecutive passages beginning at word ``start`` of
the document at ``block`` and ``row``. ``open`` holds one byte per passage, set to 1 if the passage is unresolved,
meaning that it still needs a match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vecmill.llm.arrays import (
    interval_coverage,
    factorize_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_indices,
    find_run_offsets,
)
from vecmill.llm.block_store import unpack_responses, hashes_to_keys
from vecmill.llm.blocks import Columns
from vecmill.llm.passage_matching import PassageMatcher
from vecmill.llm.words import Words, texts_to_bytes, extend, mix64

EXCERPT_SCHEMA = "doc_id long, text string, block long, row int, start int, open binary"
WINDOW_SCHEMA = "key long, is_open boolean, block long, row int, start int, end int"

_RANKING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class RareShingleSelector:
    """Selects each passage's rarest shingles as join keys, using the thresholds of ``matcher``."""

    matcher: PassageMatcher

    def counts(self, excerpts: pa.RecordBatch) -> np.ndarray:
        """Return each distinct shingle's key, document frequency, and whether it occurs in a passage with repeats."""
        return self._count(excerpts, Words(excerpts["text"]))[0]

    @staticmethod
    def totals(
        counts: np.ndarray, _blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and summed counts of the shingles that occur in multiple blocks."""
        shingle_ids, _ = factorize_hashes(counts[0])
        shared_indices = np.flatnonzero(np.bincount(shingle_ids)[shingle_ids] > 1)
        sums = [
            np.bincount(shingle_ids, field)[shingle_ids[shared_indices]]
            for field in counts[1:]
        ]
        return shared_indices, np.stack(sums).astype(np.int64)

    def windows(
        self, block_number: int, excerpts: pa.RecordBatch, responses: pa.Table
    ) -> Columns:
        """Return the word span of each run of passages with the same join key and ``is_open`` flag."""
        words = Words(excerpts["text"])
        width = self.matcher.width
        counts, shingle_ids, set_sizes = self._count(excerpts, words)
        if len(responses):
            request_indices, global_counts = unpack_responses(responses)
            counts[1:, request_indices] = global_counts
        passages = concat_ranges(
            words.offsets[:-1], words.offsets[1:] - self.matcher.passage_words + 1
        )
        is_open = np.zeros(len(words), bool)
        is_open[passages] = texts_to_bytes(excerpts["open"])[0]
        keys, starts, stops = self._keyed_runs(
            counts, shingle_ids, passages, set_sizes[passages], is_open
        )

        # Repetitive text keeps the same keys across all repetitions, so split runs at the maximum window width.
        num_splits = (stops - starts - 1) // width + 1
        keys = np.repeat(keys, num_splits)
        starts = np.repeat(starts, num_splits)
        starts += width * concat_ranges(np.zeros_like(num_splits), num_splits)
        stops = np.minimum(np.repeat(stops, num_splits), starts + width)

        # Deduplicate identical windows: only the first is needed as a source.
        digests = keys.view(np.uint64)
        lengths = stops - starts + width - 1
        hashes = counts[0].view(np.uint64)[shingle_ids]
        for offset in range(lengths.max(initial=0)):
            digests = np.where(
                offset < lengths,
                extend(digests, hashes.take(starts + offset, mode="clip")),
                digests,
            )
        keep_mask = is_open[starts]
        keep_mask[np.unique(digests, return_index=True)[1]] = True
        starts, rows = starts[keep_mask], words.owners[starts[keep_mask]]
        return {
            "key": keys[keep_mask],
            "is_open": is_open[starts],
            "block": np.full(len(rows), block_number),
            "row": rows,
            "start": starts - words.offsets[rows],
            "end": stops[keep_mask]
            - words.offsets[rows]
            + self.matcher.passage_words
            - 1,
        }

    def _keyed_runs(
        self,
        counts: np.ndarray,
        shingle_ids: np.ndarray,
        passages: np.ndarray,
        set_sizes: np.ndarray,
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Return the key, start and stop of each run. Runs with the same key are ordered by position."""
        keys, doc_freqs, in_repeats = counts
        width = self.matcher.width

        def count_per_passage(shingle_mask: np.ndarray) -> np.ndarray:
            cumulative = lengths_to_offsets(shingle_mask[shingle_ids])
            return cumulative[passages + width] - cumulative[passages]

        # Matching a passage without repeated shingles requires a larger overlap, which shortens the prefix.
        min_overlap = self.matcher.least_common(set_sizes, 1)
        min_overlap = np.where(
            count_per_passage(in_repeats > 0) >= min_overlap,
            min_overlap,
            self.matcher.least_common(set_sizes, width),
        )
        can_match = (
            np.minimum(count_per_passage(doc_freqs > 1), set_sizes) >= min_overlap
        )
        passages, prefix_lengths = (
            passages[can_match],
            (set_sizes - min_overlap + 1)[can_match],
        )

        order = np.argsort(doc_freqs, kind="stable")
        ranks = np.empty(len(keys), np.int32)
        ranks[order] = np.arange(len(keys))
        min_shared_rank = np.count_nonzero(doc_freqs == 1)
        rank_windows = np.lib.stride_tricks.sliding_window_view(
            ranks[shingle_ids], width
        )
        results = [np.zeros((3, 0), np.int64)]
        for batch_start in range(0, len(passages), _RANKING_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _RANKING_BATCH_SIZE)
            sorted_ranks = np.sort(rank_windows[passages[batch]], axis=1)
            is_new = np.diff(sorted_ranks, axis=1, prepend=np.int32(-1)) > 0
            is_key = (
                is_new
                & (is_new.cumsum(axis=1, dtype=np.int32) <= prefix_lengths[batch, None])
                & (sorted_ranks >= min_shared_rank)
            )
            pairs = np.sort(
                sorted_ranks[is_key].astype(np.int64) << 32
                | np.repeat(passages[batch], is_key.sum(axis=1))
            )
            starts = pairs & 0xFFFFFFFF
            runs = find_run_offsets(pairs - np.arange(len(pairs)), is_open[starts])
            results.append(
                np.stack(
                    (
                        keys[order[pairs[runs[:-1]] >> 32]],
                        starts[runs[:-1]],
                        starts[runs[1:] - 1] + 1,
                    )
                )
            )
        return np.hstack(results)

    def _count(
        self, excerpts: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the counts sorted by key, plus the shingle ID and the passage's shingle set size at each word."""
        width = self.matcher.width
        positions = concat_ranges(
            words.offsets[:-1], words.offsets[1:] - self.matcher.shingle_words + 1
        )
        keys = hashes_to_keys(mix64(words.shingles(self.matcher.shingle_words)))
        shingle_ids = np.zeros(len(words), np.int64)
        shingle_ids[positions], num_distinct = factorize_hashes(keys[positions])
        sorted_pairs = np.sort(shingle_ids[positions] << 32 | positions)
        sorted_ids = sorted_pairs >> 32
        positions = sorted_pairs & 0xFFFFFFFF

        repeat_indices = np.flatnonzero(np.diff(sorted_pairs) < width)
        starts = np.maximum(positions[repeat_indices + 1] - width + 1, 0)
        stops = positions[repeat_indices] + 1
        set_sizes = width - interval_coverage(starts, stops, len(words))
        in_repeats = np.zeros(num_distinct, np.int64)
        in_repeats[
            sorted_ids[
                interval_coverage(
                    starts, np.minimum(stops + width - 1, len(words)), len(words)
                )[positions]
                > 0
            ]
        ] = 1

        doc_indices = run_start_indices(
            excerpts["block"].to_numpy(), excerpts["row"].to_numpy()
        )[words.owners[positions]]
        doc_freqs = np.bincount(
            sorted_ids[find_run_offsets(sorted_ids, doc_indices)[:-1]]
        )
        return (
            np.stack(
                (
                    keys[positions[find_run_offsets(sorted_ids)[:-1]]],
                    doc_freqs,
                    in_repeats,
                )
            ),
            shingle_ids,
            set_sizes,
        )
