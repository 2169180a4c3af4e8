"""Whitespace tokenisation on runs of space, tab, CR and LF, with no case folding or normalisation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all


def token_list(text: Column) -> Column:
    """Return an array column of the text's tokens, in order."""
    return regexp_extract_all(text, lit(r"[^ \t\r\n]+"), 0)


def split_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenise a batch of texts, returning each token's text index and the flattened tokens, in order."""
    for separator in "\t\r\n":
        texts = pc.replace_substring(texts, separator, " ")
    token_lists = pc.split_pattern(texts, " ")
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(tokens), 0)
    return pc.list_parent_indices(token_lists).filter(
        non_empty
    ).to_numpy(), tokens.filter(non_empty)
