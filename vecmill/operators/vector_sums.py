"""Vector aggregations. Each task pre-aggregates its partition, so the input vectors are never shuffled."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DoubleType, StructType

from vecmill.functions.matrices import (
    from_matrix,
    chunk_indices,
    iter_tile_slices,
    to_matrix,
)
from vecmill.functions.names import named, quoted

# Maps a batch of vectors to distinct row indices of the result matrix and the values to add to those rows.
SummaryFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
PrepareFn = Callable[[np.ndarray], np.ndarray]

_MAX_BUFFERED_KEYS = 4096


def mean_vectors(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    size: Column | None = None,
    prepare: PrepareFn = np.asarray,
) -> DataFrame:
    """Return the vector count, ``size``, and the ``mean`` vector for each key.

    Each row is weighted by ``size``, which defaults to one. ``prepare`` is applied to each batch of vectors first.
    """
    key_columns = list(map(quoted, keys))
    weighted = df.select(
        *key_columns,
        lit(1 if size is None else size).cast("long").alias("size"),
        named(column)
    )
    schema = (
        StructType(weighted.schema.fields[:-1])
        .add("mean", ArrayType(DoubleType()))
        .toNullable()
    )
    partial_means = weighted.mapInArrow(
        partial(_average_batches, keys=list(keys), prepare=prepare), schema
    )
    sorted_means = partial_means.repartition(*key_columns).sortWithinPartitions(
        *key_columns
    )
    return sorted_means.mapInArrow(
        partial(_average_batches, keys=list(keys), prepare=np.asarray), schema
    )


def _average_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], prepare: PrepareFn
) -> Iterator[pa.RecordBatch]:
    """Average (keys, size, vector) rows by key in bounded memory. Input sorted by key yields one row per key."""

    def compute_means(sizes: pa.Table, sums: np.ndarray) -> list[pa.RecordBatch]:
        return sizes.append_column(
            "mean", from_matrix(sums / sizes["size"].to_numpy()[:, None])
        ).to_batches()

    buffered = None
    for batch in filter(len, batches):
        batch_sizes = pa.table(batch.columns[:-1], names=[*keys, "size"])
        matrix = to_matrix(batch.columns[-1])
        previous_sizes, sums = buffered or (
            batch_sizes[:0],
            np.zeros((0, matrix.shape[1])),
        )
        sizes, indices_by_key = _sizes_by_key(previous_sizes, batch_sizes, keys)
        if len(sizes) > len(sums):
            sums = np.pad(sums, ((0, len(sizes) - len(sums)), (0, 0)))
        weights = batch_sizes["size"].to_numpy()[:, None].astype(np.float64)
        for total, indices in zip(sums, indices_by_key, strict=True):
            for chunk in chunk_indices(indices[indices >= 0]):
                total += (prepare(matrix[chunk]) * weights[chunk]).sum(axis=0)
        buffered = sizes, sums
        if len(sizes) > _MAX_BUFFERED_KEYS:
            yield from compute_means(sizes[:-1], sums[:-1])
            buffered = sizes[-1:], sums[-1:].copy()
    if buffered:
        yield from compute_means(*buffered)


def _sizes_by_key(
    previous_sizes: pa.Table, batch_sizes: pa.Table, keys: list[str]
) -> tuple[pa.Table, np.ndarray]:
    """Sum the sizes by key, keeping keys in order of first appearance.

    Also return each key's row indices in ``batch_sizes``. Its row in ``previous_sizes`` appears as a negative index.
    """
    indices = pa.array(np.arange(-len(previous_sizes), len(batch_sizes)))
    indexed = pa.concat_tables([previous_sizes, batch_sizes]).append_column(
        "_place", indices
    )
    aggregations = [("size", "sum"), ("_place", "list"), ("_place", "min")]
    groups = (
        indexed.group_by(keys, use_threads=False)
        .aggregate(aggregations)
        .sort_by("_place_min")
    )
    return (
        groups.select([*keys, "size_sum"]).rename_columns(batch_sizes.column_names),
        groups["_place_list"].to_numpy(),
    )


def sum_summaries(
    vectors: DataFrame, summary_fn: SummaryFn, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the output of ``summary_fn`` over the ``vector`` column into a matrix of fixed shape.

    Partial sums are merged row by row on the executors, so only the final matrix is collected.
    """
    schema = "line long, total array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        updated_mask = np.zeros(shape[0], bool)
        for batch in batches:
            row_indices, values = summary_fn(to_matrix(batch["vector"]))
            total[row_indices] += values
            updated_mask[row_indices] = True
        row_indices = np.flatnonzero(updated_mask)
        for tile in iter_tile_slices(len(row_indices), shape[1]):
            yield pa.record_batch(
                {
                    "line": row_indices[tile],
                    "total": from_matrix(total[row_indices[tile]]),
                }
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row_index, values in zip(
                batch["line"].to_pylist(), to_matrix(batch["total"]), strict=True
            ):
                totals[row_index] = totals.get(row_index, 0) + values
        if totals:
            yield pa.record_batch(
                {
                    "line": list(totals),
                    "total": from_matrix(np.stack(list(totals.values()))),
                }
            )

    partial_sums = vectors.select("vector").mapInArrow(sum_partition, schema)
    merged_sums = (
        partial_sums.repartition("line")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    result = np.zeros(shape)
    if merged_sums.num_rows:
        result[merged_sums["line"].to_numpy()] = to_matrix(merged_sums["total"])
    return result
