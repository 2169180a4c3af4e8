"""Language-agnostic numeric features for each line of a text, computed without word lists."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecmill.llm.arrays import offsets_to_segment_ids, find_run_offsets
from vecmill.llm.words import Words

# ASCII character classes whose fraction of each line is a feature. All other bytes fall into one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"-()",
    "!?",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SENTENCE_ENDS = list(b'.!?"')
_SHORT_WORD_BYTES = 3

NUM_LINE_FEATURES = len(_CHAR_CLASSES) + 10


class LineFeatures(NamedTuple):
    """Per-line ``features`` and byte ``sizes`` for a batch of texts, with ``offsets`` delimiting each text's lines.

    Every text has at least one line. Sizes include the line terminator, so they are never zero.
    """

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features of each line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy().astype(np.int64)
    words = Words(lines)
    num_lines = len(lines)
    num_classes = len(_CHAR_CLASSES) + 1
    sizes = np.diff(words.text_offsets)
    codes = words.vocabulary()[1]

    def average_by_line(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values, num_lines) / np.maximum(
            words.counts, 1
        )

    bin_keys = (
        np.repeat(np.arange(num_lines) * num_classes, sizes)
        + _BYTE_TO_CHAR_CLASS[words.data]
    )
    class_fractions = (
        np.bincount(bin_keys, minlength=num_lines * num_classes).reshape(
            num_lines, num_classes
        )
        / sizes[:, None]
    )
    line_word_keys = words.owners << 32 | codes
    is_first_occurrence = np.zeros(len(words))
    is_first_occurrence[find_run_offsets(np.sort(line_word_keys))[:-1]] = 1
    has_words = words.counts > 0
    first_bytes, last_bytes = np.zeros((2, num_lines), np.uint8)
    first_bytes[has_words] = words.data[words.starts[words.offsets[:-1][has_words]]]
    last_bytes[has_words] = words.data[words.ends[words.offsets[1:][has_words] - 1] - 1]
    doc_line_keys = (
        offsets_to_segment_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse, line_counts = np.unique(
        doc_line_keys, return_inverse=True, return_counts=True
    )

    features = {
        "words": np.log1p(words.counts) / 5,
        "word length": np.log1p(average_by_line(words.ends - words.starts)) / 2,
        "short words": average_by_line(words.ends - words.starts <= _SHORT_WORD_BYTES),
        "repeated words": average_by_line(1 - is_first_occurrence),
        "doubled words": average_by_line(np.diff(line_word_keys, prepend=-1) == 0),
        "starts in lower case": _BYTE_TO_CHAR_CLASS[first_bytes] == 0,
        "ends a sentence": np.isin(last_bytes, _SENTENCE_ENDS),
        "repeated in its text": has_words & (line_counts[inverse] > 1),
        "blank": ~has_words,
    }
    return LineFeatures(
        np.column_stack((np.sqrt(class_fractions), *features.values())).astype(
            np.float32
        ),
        sizes,
        offsets,
    )
