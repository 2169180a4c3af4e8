"""Feature selection: find the words and stems that are far more frequent in one document class than in the other.

Most words carry no class signal, but their counts differ between two samples by chance, and that noise would outweigh
the few informative ones. Only discriminative terms are therefore modelled per class. A word that is too rare to be
significant backs off to its longest discriminative stem, or else to a single out-of-vocabulary term.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, desc, least, log, when

from vecmill.llm.blocks import Columns, map_blocks, checkpoint_and_clean_shuffles
from vecmill.llm.words import ASCII_SEPARATORS, Words, extend, mix64

# Prefix lengths in characters, counting the word's trailing space: the whole word first, then ever shorter stems.
_TERM_LENGTHS = (32, 7, 6, 5, 4, 3)
_MAX_OCCURRENCES_PER_DOCUMENT = 3
_MIN_LIFT = 10
_SKETCH_BITS = 64


def tokenize_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them on non-alphanumeric ASCII characters."""
    return Words(pc.utf8_lower(texts), ASCII_SEPARATORS)


def lookup_term_ids(words: Words, terms: pa.Array) -> np.ndarray:
    """Return the index in ``terms`` of each word's longest matching term, or ``len(terms)`` if none matches."""
    vocab, codes = words.vocabulary()
    matches = [pc.index_in(prefixes, terms) for prefixes in _prefixes(vocab)]
    return pc.coalesce(*matches).fill_null(len(terms)).to_numpy()[codes]


def select_discriminative_terms(sample_df: DataFrame) -> pa.Array:
    """Return all terms in the sample's ``text`` that distinguish ``label`` 1 from 0, most significant first.

    A term must be ten times as frequent in one class, and significant after correcting for multiple comparisons. Its
    support in a class is its estimated number of distinct contexts (previous and next word), capped at three per
    document, so that neither duplicated passages nor repetition within one document inflate the evidence.
    """
    bits_set = bit_count(bit_or("contexts"))
    distinct_contexts = when(
        bits_set < _SKETCH_BITS, -_SKETCH_BITS * log(1 - bits_set / _SKETCH_BITS)
    )
    support_df = checkpoint_and_clean_shuffles(
        map_blocks(
            sample_df, _count_terms, "term string, label int, uses long, contexts long"
        )
        .repartition("term")
        .groupBy("term", "label")
        .agg(least(F.sum("uses"), F.round(distinct_contexts)).alias("support"))
        .groupBy("term")
        .agg(
            F.sum(col("support") * col("label")).alias("ones"),
            F.sum("support").alias("both"),
        )
    )
    num_candidates, pos_support, total_support = support_df.agg(
        count("*"), F.sum("ones"), F.sum("both")
    ).first()
    if not pos_support or pos_support == total_support:
        return pa.array([], pa.large_string())

    def log_likelihood_ratio(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("both") * prior))
        ).otherwise(0)

    prior = pos_support / total_support
    neg_support = col("both") - col("ones")
    log_lift = log((col("ones") / prior + 1) / (neg_support / (1 - prior) + 1))
    selected_df = (
        support_df.withColumn(
            "evidence",
            log_likelihood_ratio(col("ones"), prior)
            + log_likelihood_ratio(neg_support, 1 - prior),
        )
        .filter(
            (col("evidence") > math.log(num_candidates))
            & (F.abs(log_lift) >= math.log(_MIN_LIFT))
        )
        .orderBy(desc("evidence"), "term")
    )
    return pa.array(
        [row.term for row in selected_df.select("term").collect()], pa.large_string()
    )


def _prefixes(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words' prefixes for each term length, longest first. A stem that equals the whole word is null."""
    lengths = pc.utf8_length(words)
    yield pc.utf8_slice_codeunits(words, 0, _TERM_LENGTHS[0])
    for length in _TERM_LENGTHS[1:]:
        yield pc.if_else(
            pc.greater(lengths, length), pc.utf8_slice_codeunits(words, 0, length), None
        )


def _count_terms(block: pa.RecordBatch) -> Columns:
    """Return the capped occurrence count and a bitmap sketch of context hashes for each term and class."""
    words = tokenize_words(block["text"])
    labels = block["label"].to_numpy()
    vocab, codes = words.vocabulary()
    prev_hashes = np.roll(words.hashes, 1)
    next_hashes = np.roll(words.hashes, -1)
    has_words = words.counts > 0
    (
        prev_hashes[words.offsets[:-1][has_words]],
        next_hashes[words.offsets[1:][has_words] - 1],
    ) = (0, 0)
    context_bits = (
        np.uint64(1)
        << mix64(extend(prev_hashes, next_hashes)) % np.uint64(_SKETCH_BITS)
    ).view(np.int64)

    tables = []
    for prefixes in _prefixes(vocab):
        terms = prefixes.dictionary_encode()
        term_ids = terms.indices.fill_null(-1).to_numpy().astype(np.int64)[codes]
        has_term = term_ids >= 0
        num_keys = 2 * len(terms.dictionary)
        term_label_keys = (2 * term_ids + labels[words.owners])[has_term]
        doc_indices = words.owners[has_term]
        doc_keys, term_freqs = np.unique(
            term_label_keys << 32 | doc_indices, return_counts=True
        )
        counts = np.bincount(
            doc_keys >> 32,
            np.minimum(term_freqs, _MAX_OCCURRENCES_PER_DOCUMENT),
            num_keys,
        ).astype(np.int64)
        sketches = np.zeros(num_keys, np.int64)
        np.bitwise_or.at(sketches, term_label_keys, context_bits[has_term])
        seen_keys = np.flatnonzero(counts)
        columns = [
            terms.dictionary.take(seen_keys // 2),
            seen_keys % 2,
            counts[seen_keys],
            sketches[seen_keys],
        ]
        tables.append(pa.table(columns, names=["term", "label", "uses", "contexts"]))
    term_stats = pa.concat_tables(tables)
    return dict(zip(term_stats.column_names, term_stats.columns))
