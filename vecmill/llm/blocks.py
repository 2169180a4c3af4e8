"""Run vectorised code on blocks of a few megabytes of text, so that task memory does not grow with input size."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from vecmill.llm.arrays import bounded_slices
from vecmill.session import materialize

BLOCK_BYTES = 4 << 20

Columns = Mapping[str, pa.Array | np.ndarray | list]


def text_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Split texts into slices of at most ``block_bytes``. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table from named arrays, ordered and cast to match a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute one value per text by applying ``func`` to blocks of texts. Texts must not be null."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @arrow_udf(data_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in text_slices(texts, block_bytes):
                yield func(texts[block_slice]).cast(arrow_type)

    return process_blocks(text)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows, producing any number of output rows. Blocks are sized by ``text`` bytes."""
    build_table = make_table_builder(schema)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in text_slices(batch["text"], block_bytes):
                yield from build_table(func(batch[block_slice])).to_batches()

    return df.mapInArrow(process_blocks, schema)


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files to free disk space."""
    checkpointed_df = materialize(df)
    rdd = df.rdd
    # Traverse the lineage first, because Spark only cleans up dependencies it has already resolved.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=False)
    return checkpointed_df
