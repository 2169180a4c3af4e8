"""Vectorised word tokenisation and hashing for batches of texts, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vecmill.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array from a byte buffer and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def extend(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the hash of the next word to get the (n + 1)-gram hash."""
    product = hashes * 0x9E3779B97F4A7C15
    return (product ^ (product >> 32)) + next_hashes


class Words:
    """A batch of texts split into words on runs of the ASCII ``separators``, with A-Z lowercased.

    Words are indexed across the batch, and ``offsets`` gives each text's range of words. ``starts`` and ``ends`` are
    byte positions in ``data``, which holds the texts, each with one space appended, delimited by ``text_offsets``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        padded = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
        self.data, self.text_offsets = texts_to_bytes(padded)
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        self._folded = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._folded != SPACE, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self.text_offsets) // 2

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def spaced(self) -> pa.LargeStringArray:
        """Each word with a single trailing space."""
        keep_mask = self._folded != SPACE
        keep_mask[self.ends] = True
        return bytes_to_texts(
            self._folded[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)
        )

    def vocabulary(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode ``spaced``, returning the distinct words and each word's dictionary index."""
        encoded = self.spaced.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A uint64 hash of each word. Most words fit in 16 bytes and are hashed in one vectorised pass."""
        padded = np.concatenate((self._folded, np.zeros(16, np.uint8)))
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        low = uint64_windows[self.starts] & _BYTE_PREFIX_MASKS.take(
            lengths, mode="clip"
        )
        high = uint64_windows[self.starts + 8] & _BYTE_PREFIX_MASKS.take(
            lengths - 8, mode="clip"
        )
        hashes = mix64(extend(mix64(low) + lengths.view(np.uint64), high))
        long_words = np.flatnonzero(lengths > 16)
        spans = zip(self.starts[long_words].tolist(), self.ends[long_words].tolist())
        hashes[long_words] = np.array(
            [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def shingles(self, length: int) -> np.ndarray:
        """Hash the ``length``-word shingle starting at each word. A text's last ``length - 1`` hashes are invalid."""
        padded = np.concatenate((self.hashes, np.zeros(length, np.uint64)))
        shingles = self.hashes
        for step in range(1, length):
            shingles = extend(shingles, padded[step : step + len(self)])
        return shingles
