"""Queries that run each corpus operator on a directory with the ``documents``, ``labels`` and ``benchmark`` tables.

Queries that train a model hold out one fold of the documents, selected by the CRC-32 of their id, and flag it as
``held_out`` for evaluation. Tokenizer files are read from the directory in the ``TOKENIZER_DIR`` environment variable,
unless another is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from vecmill.llm.byte_pairs import BytePairCode
from vecmill.llm.decontamination import find_contamination
from vecmill.llm.exact_copies import find_exact_duplicates
from vecmill.llm.language_model import InterpolatedNgramModel
from vecmill.llm.languages import LanguageIdentifier
from vecmill.llm.quality import QualityModel
from vecmill.llm.repeated_passages import remove_repeated_passages
from vecmill.llm.simhash import find_near_duplicates
from vecmill.llm.token_counts import count_tokens
from vecmill.llm.toxicity import THRESHOLD, ToxicityModel

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the corpus."""
    model = InterpolatedNgramModel(
        read_table(spark, data_dir, "documents"), is_training=~in_fold(10, 0)
    )
    return model.scores().select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "deleted_score",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums of its token ids and of the decoded bytes."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and the SHA-256 of the packed ids and of the decoded bytes."""
    tokenizer = BytePairCode.from_file(_tokenizer_path(tokenizer_dir, RANK_FILE))
    return tokenizer.encode(docs).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2(tokenizer.decode(col("ids")), 256).alias("decoded_sha256"),
        "ids",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        _tokenizer_path(tokenizer_dir, TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that are exact or near duplicates of text in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on two thirds of the labels and score every document and line."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _prediction_column(0.5),
        "good_share",
        "line_scores",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW ranked AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: the words in ten-word matches and the items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce("longest_match.length", lit(0)).alias("longest_match"),
        col("longest_match.start").alias("longest_match_start"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict each document's language and spans."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on two thirds of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_toxicity_model(spark, docs, data_dir).score(docs)
    return scores.select(
        "doc_id",
        in_fold(3, 1).alias("held_out"),
        "score",
        _prediction_column(THRESHOLD),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity model to ``docs`` using the labels in ``data_dir``, excluding the held-out third."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    )


def _prediction_column(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass the folder that holds {name}, or name it in the environment variable TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)
