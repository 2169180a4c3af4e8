"""Per-block stages for finding passages that duplicate or nearly duplicate text in earlier documents.

Positions in rows are zero-based word offsets within a document. A passage is identified by the offset of its first
word, and a row with ``start`` and ``stop`` represents all passages that start in that half-open interval.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from vecmill.arguments import require_positive
from vecmill.llm.arrays import (
    bounded_slices,
    interval_coverage,
    factorize_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_indices,
    find_run_offsets,
    to_struct_array,
)
from vecmill.llm.block_store import (
    unpack_responses,
    hashes_to_keys,
    pack_records,
    unpack_records,
)
from vecmill.llm.blocks import Columns, text_slices
from vecmill.llm.compact_windows import compact_windows
from vecmill.llm.words import Words, mix64

SPAN_TYPE = "struct<block: long, row: int, start: int, end: int>"
CANDIDATE_SCHEMA = f"block long, span {SPAN_TYPE}, starts array<int>, packet binary"
MATCH_SCHEMA = (
    "block long, row int, start int, end int, is_open boolean,"
    " source_block long, source_row int, source_start int, source_id long"
)
PASSAGE_MATCH_SCHEMA = (
    "block long, row int, passage int, start int, end int,"
    " source_block long, source_row int, source_passage int, source_id long"
)

_MAX_ID = np.iinfo(np.int64).max
_MISS_RATE = 0.005
_COMPARISON_BATCH_SIZE = 4096
_PAIRING_BATCH_SIZE = 1 << 18
_FETCH_BATCH_BYTES = 2 << 20


class _ShingledWindows(NamedTuple):
    """Shingle ids for a batch of windows, with the distinct shingle count of each passage in ``sizes``.

    ``gaps`` is the distance to each shingle's previous occurrence in its window, capped at the passage width.
    """

    words: Words
    shingles: np.ndarray
    sizes: np.ndarray
    gaps: np.ndarray


@dataclass(frozen=True)
class PassageMatcher:
    """Match passages of ``passage_words`` words whose shingle sets meet the Jaccard ``similarity`` threshold."""

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 8

    def __post_init__(self):
        require_positive(
            shingle_words=self.shingle_words, hash_functions=self.hash_functions
        )
        if self.passage_words < self.shingle_words or not 0 < self.similarity <= 1:
            raise ValueError(
                "a passage must hold a shingle, and the similarity must be above 0 and at most 1"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1

    @property
    def min_votes(self) -> int:
        """The number of min-hashes a candidate must share, targeting at most 0.5% false negatives at the threshold."""
        n, p = self.hash_functions, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= _MISS_RATE for cdf in accumulate(binomial_pmf)))

    def least_common(self, sizes: np.ndarray, min_size: int) -> np.ndarray:
        """Return the minimum overlap for shingle sets of the given ``sizes`` to match one of at least ``min_size``."""
        min_union = np.maximum(sizes, (sizes + min_size) / (1 + self.similarity))
        return np.ceil(self.similarity * min_union * (1 - 1e-9)).astype(np.int64)

    def first_windows(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the block's first window per min-hash: key, ``doc_id``, row, centre and extent on both sides."""
        keys, _, locations = self._windows(Words(block["text"]))
        _, first_indices = _factorize_keys(keys)
        doc_ids = block["doc_id"].fill_null(_MAX_ID).to_numpy()
        return np.vstack(
            (
                keys[first_indices],
                doc_ids[locations[0, first_indices]],
                locations.take(first_indices, axis=1),
            )
        )

    @staticmethod
    def earliest_windows(
        windows: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each block's first window to the earliest one in the corpus with the same min-hash, unless identical."""
        group_ids, _ = factorize_hashes(windows[0])
        duplicates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        ranked = duplicates[
            np.lexsort(
                (block_ids[duplicates], windows[1, duplicates], group_ids[duplicates])
            )
        ]
        earliest = ranked[run_start_indices(group_ids[ranked])]
        is_later = ranked != earliest
        return ranked[is_later], np.vstack(
            (block_ids[earliest[is_later]], windows[2:, earliest[is_later]])
        )

    def candidates(
        self, block_id: int, block: pa.RecordBatch, packets: pa.Table
    ) -> Columns:
        """Generate candidates by joining each window's interval with its earliest source's, across all hash functions.

        A candidate is a run of passages that share enough min-hashes with earlier text, aligned with one source.
        Each row has a source ``span`` and the ``starts`` of its candidates as word offsets in the block. The last row
        has only a ``packet``, which encodes the passage ranges of each window in those runs and of its source window.
        """
        words = Words(block["text"])
        centres, query, source = self._paired_windows(block_id, words, packets)
        window_starts = centres - query[3]
        window_stops = centres - query[4] + 1
        eligible = np.flatnonzero(
            interval_coverage(window_starts, window_stops, len(words)) >= self.min_votes
        )
        lows = np.searchsorted(eligible, centres - np.minimum(query[3], source[3]))
        highs = np.searchsorted(
            eligible, centres - np.maximum(query[4], source[4]), "right"
        )
        is_candidate = (lows < highs) & (source[:2] != query[:2]).any(axis=0)
        alignments = np.vstack((query[1], source[:2], source[2] - centres))[
            :, is_candidate
        ]
        alignments, starts, stops = _merge_intervals(
            alignments,
            eligible[lows[is_candidate]],
            eligible[highs[is_candidate] - 1] + 1,
        )

        spans = np.vstack(
            (
                alignments[1:3],
                alignments[3] + starts,
                alignments[3] + stops + self.passage_words - 1,
            )
        )
        order = np.lexsort(spans)
        runs = find_run_offsets(*spans[:, order])
        source_block, row, start, end = spans[:, order[runs[:-1]]]

        pairs = np.vstack(
            (
                window_starts,
                window_stops - window_starts,
                source[:2],
                source[2] - source[3],
                source[3] - source[4] + 1,
            )
        )
        pairs = pairs[
            :,
            np.searchsorted(eligible, window_starts)
            < np.searchsorted(eligible, window_stops),
        ]
        pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
        packet = (
            pack_records(pairs, zstandard.ZstdCompressor(level=1))
            if pairs.size
            else None
        )
        return {
            "block": np.full(len(runs), block_id),
            "span": _pad_with_nulls(
                to_struct_array(block=source_block, row=row, start=start, end=end),
                len(runs),
            ),
            "starts": _pad_with_nulls(
                pa.ListArray.from_arrays(runs.astype(np.int32), starts[order]),
                len(runs),
            ),
            "packet": pa.concat_arrays(
                [pa.nulls(len(row), pa.binary()), pa.array([packet], pa.binary())]
            ),
        }

    def verify(
        self, block_id: int, block: pa.RecordBatch, candidates: pa.Table
    ) -> Columns:
        """Verify candidates against the ``passage`` text fetched from their source and return the matching spans.

        A candidate that matches no earliest window may still match a later one, so the result also includes the spans
        that ``search`` needs, as rows with a non-null ``is_open`` and no source.
        """
        words = Words(block["text"])
        shingles = words.shingles(self.shingle_words)
        packets = candidates.select(["packet"]).drop_null()
        pairs = unpack_records(packets) if len(packets) else np.zeros((6, 0), np.int64)
        fetched = candidates.filter(pc.is_valid(candidates["passage"]))
        is_unmatched = (
            interval_coverage(pairs[0], pairs[0] + pairs[1], len(words))
            >= self.min_votes
        )
        is_distinct = is_unmatched.copy()

        matches = [np.zeros((4, 0), np.int64)]
        for source_shingles, rows, offsets, query_pos, source_pos in self._lined_up(
            fetched
        ):
            is_match, is_equal = self._compare(
                shingles, query_pos, source_shingles, source_pos
            )
            is_distinct[query_pos[is_equal]] = False
            rows = rows[is_match]
            offsets = offsets[is_match]
            query_pos = query_pos[is_match]
            source_pos = source_pos[is_match]
            is_unmatched[query_pos] = False

            # The outermost matching passages extend a few words beyond the duplicated text, so trim those words.
            runs = find_run_offsets(
                rows, offsets, query_pos - np.arange(len(query_pos))
            )
            first, last = runs[:-1], runs[1:] - 1
            left_trim = self._shared(
                shingles, query_pos[first], source_shingles, source_pos[first]
            ).argmax(axis=1)
            right_trim = self._shared(
                shingles, query_pos[last], source_shingles, source_pos[last]
            )[:, ::-1].argmax(axis=1)
            ends = query_pos[last] + self.passage_words - right_trim
            matches.append(
                np.stack(
                    (rows[first], offsets[first], query_pos[first] + left_trim, ends)
                )
            )

        rows, offsets, starts, ends = np.hstack(matches)
        matched = fetched.select(["span", "source_id"]).take(rows).flatten()
        locations = _locate_positions(block_id, words, starts)
        source_columns = {
            "source_block": matched["span.block"],
            "source_row": matched["span.row"],
            "source_start": matched["span.start"].to_numpy() + starts - offsets,
            "source_id": matched["source_id"],
        }
        verified = pa.table(
            {**locations, "end": locations["start"] + ends - starts, **source_columns}
        )
        pending = pa.table(
            self._spans_to_search(block_id, words, pairs, is_distinct, is_unmatched)
        )
        combined = pa.concat_tables([verified, pending], promote_options="default")
        return dict(zip(combined.column_names, combined.columns))

    def search(self, windows: pa.Table) -> Columns:
        """Find the earliest match for each passage in the ``is_open`` windows, among all sources with the same key.

        The ``passage`` column holds a window's text. A window may have both ``is_open`` and ``is_source`` set.
        """
        windows = windows.sort_by(
            [
                (name, "ascending")
                for name in ("key", "source_id", "block", "row", "start")
            ]
        )
        keys, block_ids, rows, starts, is_open, is_source = (
            windows[name].to_numpy()
            for name in ("key", "block", "row", "start", "is_open", "is_source")
        )
        words = Words(windows["passage"].combine_chunks())
        num_windows = len(windows)
        shingles, _ = factorize_hashes(
            words.shingles(self.shingle_words).view(np.int64) ^ keys[words.owners]
        )
        window_starts = words.offsets[:-1]
        window_stops = words.offsets[1:] - self.passage_words + 1
        positions = concat_ranges(window_starts, window_stops + self.width - 1)
        positions = np.sort(shingles[positions] << 32 | positions) & 0xFFFFFFFF
        shingle_ids = shingles[positions]
        window_ids = words.owners[positions]
        doc_starts = run_start_indices(keys, block_ids, rows)
        first_occurrence = run_start_indices(shingle_ids)
        first_in_doc = run_start_indices(shingle_ids, doc_starts[window_ids])

        deltas = np.diff(positions)
        repeats = np.flatnonzero(
            (np.diff(shingle_ids) == 0)
            & (np.diff(window_ids) == 0)
            & (deltas < self.width)
        )
        gaps = np.full(len(words), self.width)
        gaps[positions[repeats + 1]] = deltas[repeats]
        repeat_counts = interval_coverage(
            np.maximum(positions[repeats + 1] - self.width + 1, 0),
            positions[repeats] + 1,
            len(words),
        )
        shingled = _ShingledWindows(words, shingles, self.width - repeat_counts, gaps)
        has_repeats = np.bincount(window_ids[repeats], minlength=num_windows) > 0

        # Passages with the same shingle set, such as rotations of a repeated phrase, have the same matches, so
        # deduplicate them. Keep the first as the source and the last, which has the most earlier documents, as the query.
        digests = self._set_digests(
            mix64(shingles.view(np.uint64) + 1),
            positions[repeats],
            positions[repeats + 1],
        )
        sources = concat_ranges(window_starts[is_source], window_stops[is_source])
        sources = sources[_factorize_keys(digests[sources])[1]]
        is_source = np.bincount(words.owners[sources], minlength=num_windows) > 0
        queries = concat_ranges(window_starts[is_open], window_stops[is_open])[::-1]
        group_ids, last_indices = _factorize_keys(digests[queries])
        passages = np.sort(queries[last_indices])
        earliest_match = np.full(len(words), len(words))

        # A larger source set requires a larger overlap, which prunes far more pairs.
        key_starts = run_start_indices(keys)
        min_sizes = np.full(num_windows, self.width)
        np.minimum.at(
            min_sizes, key_starts[words.owners[sources]], shingled.sizes[sources]
        )
        min_sizes = min_sizes[key_starts[words.owners[passages]]]
        for window_mask, min_size in (
            (~has_repeats, self.width),
            (has_repeats, min_sizes),
        ):
            is_indexed = (is_source & window_mask)[window_ids]
            postings = window_ids[is_indexed]
            offsets = lengths_to_offsets(is_indexed)
            posting_starts, frequencies = np.zeros((2, len(words)), np.int64)
            posting_starts[positions], frequencies[positions] = (
                offsets[first_occurrence],
                offsets[first_in_doc] - offsets[first_occurrence],
            )
            sizes = shingled.sizes[passages]
            cumulative_hits = lengths_to_offsets(frequencies > 0)
            min_overlap = self.least_common(sizes, min_size)
            eligible = np.flatnonzero(
                np.minimum(
                    cumulative_hits[passages + self.width] - cumulative_hits[passages],
                    sizes,
                )
                >= min_overlap
            )
            for batch_start in range(0, len(eligible), _COMPARISON_BATCH_SIZE):
                batch = eligible[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
                query_pos, prefix = self._rarest(
                    shingled, passages[batch], min_overlap[batch], frequencies
                )
                self._try_in_order(
                    shingled,
                    postings,
                    np.stack(
                        (
                            query_pos,
                            posting_starts[prefix],
                            posting_starts[prefix] + frequencies[prefix],
                        )
                    ),
                    earliest_match,
                )

        source_pos = earliest_match[queries[last_indices]][group_ids]
        is_earlier = source_pos < window_starts[doc_starts[words.owners[queries]]]
        query_pos = queries[is_earlier]
        source_pos = source_pos[is_earlier]
        query_windows = words.owners[query_pos]
        source_windows = words.owners[source_pos]
        is_shared = self._shared(shingles, query_pos, shingles, source_pos)
        passage_starts = (
            starts[query_windows] + query_pos - window_starts[query_windows]
        )
        return {
            "block": block_ids[query_windows],
            "row": rows[query_windows],
            "passage": passage_starts,
            "start": passage_starts + is_shared.argmax(axis=1),
            "end": passage_starts
            + self.passage_words
            - is_shared[:, ::-1].argmax(axis=1),
            "source_block": block_ids[source_windows],
            "source_row": rows[source_windows],
            "source_passage": starts[source_windows]
            + source_pos
            - window_starts[source_windows],
            "source_id": windows["source_id"].take(source_windows),
        }

    def _lined_up(self, fetched: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of aligned pairs: source shingles, rows, candidate starts, and query and source positions."""
        passages = fetched["passage"].combine_chunks()
        starts = fetched["starts"].combine_chunks()
        for text_batch in text_slices(passages, _FETCH_BATCH_BYTES):
            source_words = Words(passages[text_batch])
            candidate_starts = starts[text_batch].flatten().to_numpy()
            source_shingles = source_words.shingles(self.shingle_words)
            rows = offsets_to_segment_ids(starts[text_batch].offsets.to_numpy())
            lengths = source_words.counts[rows] - self.passage_words + 1
            for batch in bounded_slices(lengths, _PAIRING_BATCH_SIZE):
                pair_rows = np.repeat(rows[batch], lengths[batch])
                offsets = np.repeat(candidate_starts[batch], lengths[batch])
                steps = concat_ranges(np.zeros_like(lengths[batch]), lengths[batch])
                yield source_shingles, text_batch.start + pair_rows, offsets, offsets + steps, source_words.offsets[
                    pair_rows
                ] + steps

    def _set_digests(
        self, hashes: np.ndarray, previous_pos: np.ndarray, repeat_pos: np.ndarray
    ) -> np.ndarray:
        """Sum each passage's distinct hashes. The hashes at ``repeat_pos`` last occurred at ``previous_pos``."""
        prefix_sums = np.cumsum(np.pad(hashes, (1, self.width - 1)))
        corrections = np.zeros(len(hashes), np.uint64)
        np.add.at(
            corrections, np.maximum(repeat_pos - self.width + 1, 0), hashes[repeat_pos]
        )
        np.subtract.at(corrections, previous_pos + 1, hashes[repeat_pos])
        return (
            prefix_sums[self.width :]
            - prefix_sums[: -self.width]
            - np.cumsum(corrections)
        ).view(np.int64)

    def _rarest(
        self,
        shingled: _ShingledWindows,
        query_pos: np.ndarray,
        min_overlap: np.ndarray,
        frequencies: np.ndarray,
    ) -> np.ndarray:
        """Select each passage's rarest shingles for prefix filtering, and return their passages and positions.

        The prefix has one more shingle than a match can be missing, so every match contains at least one of them.
        """
        positions = query_pos[:, None] + np.arange(self.width)
        is_first = shingled.gaps[positions] > np.arange(self.width)
        ranked = np.sort(
            np.where(is_first, frequencies[positions], len(frequencies)) << 32
            | positions,
            axis=1,
        )
        rows, ranks = np.nonzero(
            np.arange(self.width) <= (shingled.sizes[query_pos] - min_overlap)[:, None]
        )
        return np.stack((query_pos[rows], ranked[rows, ranks] & 0xFFFFFFFF))

    def _try_in_order(
        self,
        shingled: _ShingledWindows,
        postings: np.ndarray,
        cursors: np.ndarray,
        earliest_match: np.ndarray,
    ) -> None:
        """Scan ranges of the windows in ``postings`` in growing batches, stopping at each passage's first match.

        Each cursor holds a passage and a range of ``postings``. Updates ``earliest_match`` in place.
        """
        step = 1
        while True:
            cursors = cursors[:, cursors[1] < cursors[2]]
            cursors = cursors[
                :,
                shingled.words.offsets[postings[cursors[1]] + 1]
                <= earliest_match[cursors[0]],
            ]
            if not cursors.size:
                return
            passages, lows, highs = cursors
            stops = np.minimum(highs, lows + step)
            pairs = _sorted_unique(
                np.repeat(passages, stops - lows) << 32
                | postings[concat_ranges(lows, stops)]
            )
            for batch_start in range(0, len(pairs), _COMPARISON_BATCH_SIZE):
                batch = pairs[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
                np.minimum.at(
                    earliest_match,
                    *self._matches_in(shingled, batch >> 32, batch & 0xFFFFFFFF),
                )
            cursors[1], step = stops, max(
                1, min(2 * step, _PAIRING_BATCH_SIZE // len(lows))
            )

    def _matches_in(
        self, shingled: _ShingledWindows, query_pos: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each query with all passages in its paired window. Return the matching query and source positions."""
        words = shingled.words
        window_starts = shingled.words.offsets[window_ids]
        offsets = np.arange(2 * self.width - 1)[:, None]
        positions = window_starts + offsets
        source_shingles = shingled.shingles.take(positions, mode="clip").astype(
            np.int32
        )
        is_shared = np.zeros(positions.shape, bool)
        for query_shingles in shingled.shingles[
            query_pos + offsets[: self.width]
        ].astype(np.int32):
            is_shared |= source_shingles == query_shingles
        # Count a shared shingle only in passages that do not also contain its previous occurrence.
        entry_indices = np.maximum(
            offsets - shingled.gaps.take(positions, mode="clip") + 1, 0
        ) * len(query_pos) + np.arange(len(query_pos))
        entry_counts = np.bincount(
            entry_indices[is_shared], minlength=is_shared.size
        ).reshape(is_shared.shape)
        overlap = (entry_counts[: self.width] - is_shared[: self.width]).cumsum(
            axis=0
        ) + is_shared[: self.width]
        shifts, pairs = np.nonzero(
            offsets[: self.width] <= words.counts[window_ids] - self.passage_words
        )
        query_pos = query_pos[pairs]
        source_pos = window_starts[pairs] + shifts
        overlap = overlap[shifts, pairs]
        is_match = (
            overlap / (shingled.sizes[query_pos] + shingled.sizes[source_pos] - overlap)
            >= self.similarity
        )
        return query_pos[is_match], source_pos[is_match]

    def _spans_to_search(
        self,
        block_id: int,
        words: Words,
        pairs: np.ndarray,
        is_distinct: np.ndarray,
        is_unmatched: np.ndarray,
    ) -> Columns:
        """Return the spans of the distinct passages and of the earliest source windows of unresolved passages.

        A passage is unresolved (``is_open``) if it is unmatched and shares a min-hash with an earlier document. An
        exact duplicate of an earlier passage is not needed as a source, since the earlier one has the same matches.
        """
        window_starts, lengths, *source = pairs[
            :, (pairs[2] != block_id) | (pairs[3] != words.owners[pairs[0]])
        ]
        is_open = is_unmatched & (
            interval_coverage(window_starts, window_starts + lengths, len(words)) > 0
        )
        cumulative_open = lengths_to_offsets(is_open)
        source = np.stack(source)[
            :, cumulative_open[window_starts + lengths] > cumulative_open[window_starts]
        ]
        earliest = np.vstack(
            _merge_intervals(source[:2], source[2], source[2] + source[3])
        )

        runs = find_run_offsets(is_distinct, is_open)
        starts = runs[:-1][is_distinct[runs[:-1]]]
        stops = runs[1:][is_distinct[runs[:-1]]]
        locations = _locate_positions(block_id, words, starts)
        block, row, start, stop = np.hstack(
            ((*locations.values(), locations["start"] + stops - starts), earliest)
        )
        return {
            "block": block,
            "row": row,
            "start": start,
            "end": stop + self.passage_words - 1,
            "is_open": np.append(is_open[starts], np.zeros(earliest.shape[1], bool)),
        }

    def _paired_windows(
        self, block_id: int, words: Words, packets: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Pair later windows with their key's earliest one. Return their centres and both sides' block and location."""
        keys, centres, locations = self._windows(words)
        group_ids, first_indices = _factorize_keys(keys)
        request_indices, responses = (
            unpack_responses(packets)
            if len(packets)
            else (group_ids[:0], np.zeros((5, 0), np.int64))
        )
        response_indices = np.full(len(first_indices), -1)
        response_indices[request_indices] = np.arange(len(request_indices))
        first_indices = first_indices[group_ids]
        response_indices = response_indices[group_ids]
        duplicates = np.flatnonzero(
            (response_indices >= 0) | (first_indices != np.arange(len(keys)))
        )
        block_ids = np.full(len(duplicates), block_id)
        response_indices = response_indices[duplicates]
        earliest = np.vstack(
            (block_ids, locations.take(first_indices[duplicates], axis=1))
        )
        earliest[:, response_indices >= 0] = responses[
            :, response_indices[response_indices >= 0]
        ]
        return (
            centres[duplicates],
            np.vstack((block_ids, locations.take(duplicates, axis=1))),
            earliest,
        )

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows' keys, their centres in the block, and their locations.

        A location is the row, the centre in that document, and the distances back to the first and last passage starts.
        """
        doc_starts = words.offsets[:-1]
        doc_stops = words.offsets[1:] - self.shingle_words + 1
        windows = compact_windows(
            words.shingles(self.shingle_words),
            doc_starts,
            doc_stops,
            self.width,
            self.hash_functions,
        )
        centres, (starts, stops) = windows.centre, windows.starts(self.width)
        rows = words.owners[centres]
        locations = np.stack(
            (rows, centres - doc_starts[rows], centres - starts, centres - stops + 1)
        )
        # Min-hashes cluster near zero, so rehash them to avoid skew across key ranges.
        return hashes_to_keys(mix64(windows.hash)), centres, locations

    def _compare(
        self,
        query_shingles: np.ndarray,
        query_pos: np.ndarray,
        source_shingles: np.ndarray,
        source_pos: np.ndarray,
    ) -> np.ndarray:
        """Return masks of the passage pairs that meet the similarity threshold and of those that are identical."""
        is_match, is_equal = np.ones((2, len(query_pos)), bool)
        for batch, left, right in self._pairs(
            query_shingles, query_pos, source_shingles, source_pos
        ):
            unequal = np.flatnonzero((left != right).any(axis=1))
            left, right = left[unequal], right[unequal]
            union = _count_distinct_per_row(np.hstack((left, right)))
            overlap = (
                _count_distinct_per_row(left) + _count_distinct_per_row(right) - union
            )
            is_match[batch.start + unequal] = overlap / union >= self.similarity
            is_equal[batch.start + unequal] = False
        return np.stack((is_match, is_equal))

    def _shared(
        self,
        query_shingles: np.ndarray,
        query_pos: np.ndarray,
        source_shingles: np.ndarray,
        source_pos: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the shingles in each query passage that also occur in its source passage."""
        is_shared = np.zeros((len(query_pos), self.width), bool)
        for batch, left, right in self._pairs(
            query_shingles, query_pos, source_shingles, source_pos
        ):
            for shingle in right.T:
                is_shared[batch] |= left == shingle[:, None]
        return is_shared

    def _pairs(
        self,
        query_shingles: np.ndarray,
        query_pos: np.ndarray,
        source_shingles: np.ndarray,
        source_pos: np.ndarray,
    ):
        """Yield the slice and the query and source shingle matrices for each batch of passage pairs."""
        window_view = np.lib.stride_tricks.sliding_window_view
        for start in range(0, len(query_pos), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            yield batch, window_view(query_shingles, self.width)[
                query_pos[batch]
            ], window_view(source_shingles, self.width)[source_pos[batch]]


def _merge_intervals(
    group_keys: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals that have the same values in all rows of ``group_keys``."""
    order = np.lexsort((starts, *group_keys))
    group_keys, group_offsets = (
        group_keys[:, order],
        offsets_to_segment_ids(find_run_offsets(*group_keys[:, order])) << 32,
    )
    starts = starts[order] + group_offsets
    max_stops = np.maximum.accumulate(stops[order] + group_offsets)
    runs = find_run_offsets(np.cumsum(starts > np.roll(max_stops, 1)))
    return (
        group_keys[:, runs[:-1]],
        (starts - group_offsets)[runs[:-1]],
        (max_stops - group_offsets)[runs[1:] - 1],
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id for each key, and the index of each distinct key's first occurrence."""
    group_ids, num_groups = factorize_hashes(keys)
    first_indices = np.full(num_groups, len(keys))
    np.minimum.at(first_indices, group_ids, np.arange(len(keys)))
    return group_ids, first_indices


def _count_distinct_per_row(matrix: np.ndarray) -> np.ndarray:
    ordered = np.sort(matrix, axis=1)
    return 1 + (ordered[:, 1:] != ordered[:, :-1]).sum(axis=1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[find_run_offsets(ordered)[:-1]]


def _locate_positions(
    block_id: int, words: Words, positions: np.ndarray
) -> dict[str, np.ndarray]:
    rows = words.owners[positions]
    return {
        "block": np.full(len(rows), block_id),
        "row": rows,
        "start": positions - words.offsets[rows],
    }


def _candidate_intervals(
    words: Words, candidates: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    doc_starts = words.offsets[candidates["row"].to_numpy()]
    return (
        doc_starts + candidates["start"].to_numpy(),
        doc_starts + candidates["stop"].to_numpy(),
    )


def _pad_with_nulls(values: pa.Array, length: int) -> pa.Array:
    return pa.concat_arrays([values, pa.nulls(length - len(values), values.type)])
