"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

The words are the matches of ``SPLIT_PATTERN``. Each boundary depends only on a few neighbouring characters, so boundary
detection is vectorized over a block of texts, which is ten times as fast as matching the regex word by word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecmill.llm.words import SPACE, texts_to_bytes, bytes_to_texts

# Contractions, letters, digits, other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [
    branch.encode() for branch in SPLIT_PATTERN.split("|") if branch.startswith("'")
]
_WHITE, _LETTER, _NUMBER, _OTHER = range(4)
# The ASCII information separators, which Arrow treats as whitespace but the pattern does not.
_NON_WHITESPACE_CONTROLS = [0x1C, 0x1D, 0x1E, 0x1F]


def split_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return a flat array of the words of all texts in order, and each text's offset into it."""
    data, offsets = texts_to_bytes(texts)
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True

    # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != SPACE
    )
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_word_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_word_boundary[starts + 1], is_word_boundary[starts + len(contraction)] = (
            False,
            True,
        )

    word_offsets = np.flatnonzero(is_word_boundary)
    return bytes_to_texts(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of UTF-8 text, according to Arrow's Unicode version."""

    def build_lookup_table(code_points: np.ndarray) -> np.ndarray:
        table = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        characters = pa.array(map(chr, code_points), pa.string())
        is_whitespace, is_letter, is_number = (
            np.asarray(predicate(characters))
            for predicate in (pc.utf8_is_space, pc.utf8_is_alpha, pc.utf8_is_numeric)
        )
        is_whitespace &= ~np.isin(code_points, _NON_WHITESPACE_CONTROLS)
        table[code_points] = np.select(
            [is_whitespace, is_letter, is_number], [_WHITE, _LETTER, _NUMBER], _OTHER
        )
        return table

    char_classes = np.frombuffer(
        bytearray(data).translate(build_lookup_table(np.arange(256))), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
    char_classes[non_ascii] = build_lookup_table(
        np.flatnonzero(np.bincount(code_points))
    )[code_points][char_indices]
    return char_classes
