"""Profile source data to estimate the embedding workload before incurring model costs."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    octet_length,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from vecmill.functions.names import named, quoted
from vecmill.functions.text import NULL_PLACEHOLDER, is_blank, text_key
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.rows import unpivot_columns
from vecmill.session import materialize

_PERCENTILES = (50, 90, 99)
# 2**14 HyperLogLog registers give a standard error of 0.8%; the quantile rank error is at most 1/2000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000


def count_rows(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count``. For Parquet sources, it is read from the file footers."""
    return df.agg(count("*").alias("row_count"))


def profile_texts(df: DataFrame, config: EmbeddingConfig) -> DataFrame:
    """Count each text column's missing, blank and different values, and measure those that would be embedded.

    One scan. The only shuffle carries a short key per different text, never the text.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        value = named(name)
        text = config.text(name)
        zero = lit(0).cast("long")
        return {
            "row_count": count("*"),
            "null_count": count_if(value.isNull()),
            "empty_count": count_if(value == ""),
            "none_count": count_if(value == NULL_PLACEHOLDER),
            "blank_count": count_if(is_blank(value)),
            "text_count": count(text),
            "distinct_texts": count_distinct(text_key(text)),
            "total_chars": coalesce(F.sum(length(text)), zero),
            "max_chars": coalesce(F.max(length(text)), zero),
            "total_bytes": coalesce(F.sum(octet_length(text)), zero),
        }

    return _aggregate_columns(df, config.columns, build_metrics)


def estimate_workload(df: DataFrame, config: EmbeddingConfig) -> DataFrame:
    """Estimate the distinct count and length percentiles of each text column using only sketches."""

    def build_metrics(name: str) -> dict[str, Column]:
        text = config.text(name)
        lengths = percentile_approx(
            length(text).cast("long"),
            [p / 100 for p in _PERCENTILES],
            _QUANTILE_ACCURACY,
        )
        text_hash = when(config.has_text(name), xxhash64(named(name)))
        return {
            "text_count": count(text),
            "distinct_texts": hll_sketch_estimate(
                hll_sketch_agg(text_hash, _SKETCH_BITS)
            ),
            **{
                f"p{percentile}_chars": lengths[i]
                for i, percentile in enumerate(_PERCENTILES)
            },
        }

    # A single task merges the sketches, so scale their number with the cluster size rather than the data size.
    num_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    return _aggregate_columns(
        df.coalesce(num_partitions), config.columns, build_metrics
    )


def workload_by_group(
    df: DataFrame, config: EmbeddingConfig, group_column: str
) -> DataFrame:
    """Count the texts and characters to embed per group, before and after deduplication across all text columns."""

    def build_text_fields(name: str) -> dict[str, Column]:
        text = config.text(name)
        return {"text_key": text_key(text), "chars": coalesce(length(text), lit(0))}

    # Pre-aggregate by text to spread a skewed group across all tasks.
    by_text_df = (
        unpivot_columns(df, config.columns, build_text_fields, keep=[group_column])
        .groupBy(quoted(group_column), "text_key", "chars")
        .agg(
            count_if(col("source_column") == config.columns[0]).alias("row_count"),
            count("text_key").alias("uses"),
        )
    )
    return by_text_df.groupBy(quoted(group_column)).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("uses").alias("text_count"),
        F.sum(col("uses") * col("chars")).alias("text_chars"),
        count("text_key").alias("distinct_texts"),
        F.sum("chars").alias("distinct_chars"),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], error: float = 0.001
) -> DataFrame:
    """Find the most frequent values of text columns in a single scan, without shuffling the long tail.

    Given N non-null values in a column, returns every value occurring at least ``2 * error * N`` times and none
    occurring fewer than ``error * N`` times; ``uses`` undercounts by at most ``error * N``. Uses lossy counting
    (Manku and Motwani, VLDB 2002): each batch of n values discards those with a count of at most ``error * n``.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in columns:
                values = batch[name].drop_null()
                counts = pc.value_counts(values)
                texts, frequencies = counts.filter(
                    pc.greater(counts.field("counts"), error * len(values))
                ).flatten()
                yield pa.record_batch(
                    {
                        "source_column": pa.repeat(name, len(texts) + 1),
                        "text_value": pa.concat_arrays(
                            [texts, pa.nulls(1, texts.type)]
                        ),
                        "uses": pa.concat_arrays(
                            [frequencies, pa.array([len(values)])]
                        ),
                    }
                )

    # A sentinel row with a null text_value holds each column's non-null count, N.
    counts_df = materialize(
        df.select(*map(quoted, columns))
        .mapInArrow(count_values, "source_column string, text_value string, uses long")
        .groupBy("source_column", "text_value")
        .agg(F.sum("uses").alias("uses"))
    )
    totals_df = counts_df.filter("text_value IS NULL").select(
        "source_column", col("uses").alias("total")
    )
    return (
        counts_df.join(broadcast(totals_df), "source_column")
        .filter(col("text_value").isNotNull() & (col("uses") >= col("total") * error))
        .drop("total")
    )


def _aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate all columns in a single pass and return one row per column, even for empty input."""
    summaries = [
        struct(
            *(expr.alias(metric) for metric, expr in build_metrics(name).items())
        ).alias(name)
        for name in columns
    ]
    unpivoted_df = unpivot_columns(
        df.agg(*summaries), columns, lambda name: {"summary": named(name)}
    )
    return unpivoted_df.select("source_column", "summary.*")
