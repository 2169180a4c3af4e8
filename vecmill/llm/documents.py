"""Helpers to normalize the document schema, sample labelled training data and filter documents by a report."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from vecmill.arguments import require_positive
from vecmill.functions.names import named
from vecmill.llm.blocks import checkpoint_and_clean_shuffles
from vecmill.operators.keys import broadcast_if_small
from vecmill.operators.rows import repartition_for_parallelism

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

_SAMPLE_DOCS_PER_TASK = 500


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_hash() -> Column:
    """Return the hash of the sanitized text, the second of the ``DOCUMENT_KEY_COLUMNS``."""
    return xxhash64(sanitized_text()).alias("text_hash")


def id_sort_keys() -> list[Column]:
    """Return sort keys that order by ``doc_id`` ascending, nulls last."""
    return [col("doc_id").isNull().alias("lacks_id"), col("doc_id")]


def corpus(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns``, with enough partitions to use all cores."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return repartition_for_parallelism(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            sanitized_text().alias("text"),
            *aliased
        )
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_docs`` documents, sampled by a hash of their id.

    ``labels`` must have ``doc_id`` and the column named by ``label_col``. Labels other than 0 and 1 are ignored, and 1
    takes precedence if a document has both. If several texts share an id, the lexicographically greatest is used.
    """
    require_positive(max_docs=max_docs)
    normalized = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long").alias("doc_id"),
            named(label_col).try_cast("int").alias("label"),
        )
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(normalized.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    sample = normalized.join(
        broadcast_if_small(sampled_labels, at_most=max_docs), "doc_id"
    )
    return (
        sample.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .coalesce(get_sample_partition_count(docs, max_docs))
    )


def get_sample_partition_count(docs: DataFrame, max_docs: int) -> int:
    """Return the partition count for a bounded sample. The session's shuffle partitions are sized for the full corpus."""
    return min(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(max_docs / _SAMPLE_DOCS_PER_TASK),
    )


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row the number of times given by ``count_col``, then drop that column."""
    return df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def filter_documents(
    docs: DataFrame, report: DataFrame, keep_condition: Column, once: bool
) -> DataFrame:
    """Return the rows of ``docs`` that satisfy ``keep_condition`` in ``report``, matched on ``DOCUMENT_KEY_COLUMNS``.

    If ``once`` is set, rows with the same id and text are deduplicated. Only the keys to drop or deduplicate are joined
    to the documents, so no text is shuffled as long as there are few enough of them to broadcast.
    """
    decisions = report.groupBy(struct(*DOCUMENT_KEY_COLUMNS).alias("identity")).agg(
        bool_or(keep_condition).alias("stays"), count("*").alias("copies")
    )
    flagged_keys = checkpoint_and_clean_shuffles(
        decisions.filter(~col("stays") | (lit(once) & (col("copies") > 1)))
    )
    num_flagged, num_duplicated = flagged_keys.agg(
        count("*"), count_if("stays")
    ).first()

    join_key = struct(col("doc_id").cast("long").alias("doc_id"), text_hash())
    keyed_docs = docs.select(join_key.alias("identity"), struct("*").alias("row"))
    filtered = keyed_docs.join(
        broadcast_if_small(flagged_keys, at_most=num_flagged), "identity", "left_anti"
    )
    if num_duplicated:
        duplicates = keyed_docs.join(
            broadcast_if_small(flagged_keys.filter("stays"), at_most=num_duplicated),
            "identity",
            "left_semi",
        )
        filtered = filtered.unionByName(duplicates.dropDuplicates(["identity"]))
    return filtered.select("row.*")
