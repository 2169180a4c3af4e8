"""DataFrame reshaping: conform to a schema, flatten arrays of records, and unpivot or stringify columns."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructField, StructType

from vecmill.functions.names import named, quoted
from vecmill.functions.text import NULL_PLACEHOLDER, format_scalar

_CHEAP_SHUFFLE_BYTES = 256 << 20


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, cast and reorder columns to match ``schema``, filling missing columns with nulls and dropping extras."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    source_types = {field.name: field.dataType for field in df.schema.toNullable()}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return quoted(field.name)
        value = named(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select([conform_column(field) for field in schema.toNullable()])


def stringify(
    df: DataFrame, columns: Sequence[str], null_placeholder: str = NULL_PLACEHOLDER
) -> DataFrame:
    """Format scalar columns as strings, replacing nulls with ``null_placeholder``."""
    placeholder = lit(null_placeholder)
    schema = df.schema
    return df.withColumns(
        {
            name: coalesce(
                format_scalar(named(name), schema[name].dataType), placeholder
            )
            for name in columns
        }
    )


def flatten_rows(df: DataFrame, struct_column: str, array_column: str) -> DataFrame:
    """Return one row for the struct in ``struct_column`` and one per struct in ``array_column``, skipping nulls.

    The output has the remaining columns, then ``record_pos`` (0 for ``struct_column``, otherwise the 1-based array
    index), then the struct's fields.
    """
    other_columns = [
        quoted(name) for name in df.columns if name not in (struct_column, array_column)
    ]
    records = concat(
        array(named(struct_column)), coalesce(named(array_column), array())
    )
    return (
        df.select(*other_columns, posexplode(records).alias("record_pos", "_record"))
        .filter(col("_record").isNotNull())
        .select(*other_columns, "record_pos", "_record.*")
    )


class SkippedCounts(NamedTuple):
    """Counts of what ``flatten_rows`` skips: elements with neither a struct nor an array, and null array entries."""

    elements: int
    entries: int


def count_skipped(
    df: DataFrame, struct_column: str, array_column: str
) -> SkippedCounts:
    """Count the elements and array entries that ``flatten_rows`` skips."""
    both_null = named(struct_column).isNull() & named(array_column).isNull()
    null_entries = array_size(
        F.filter(named(array_column), lambda entry: entry.isNull())
    )
    skipped_elements, skipped_entries = df.agg(
        count_if(both_null), F.sum(null_entries)
    ).first()
    return SkippedCounts(skipped_elements, skipped_entries or 0)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    values_fn: Callable[[str], Mapping[str, Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, the column name as ``source_column``, and ``values_fn(name)``."""
    entries = [
        struct(
            lit(name).alias("source_column"),
            *(value.alias(alias) for alias, value in values_fn(name).items())
        )
        for name in columns
    ]
    return df.select(*map(quoted, keep), inline(array(*entries)))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter that uses it. A generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the input is small or would leave half idle.

    A small scan is repartitioned even if it has one partition per core, since most of them may be empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions > num_cores:
        return df
    return (
        df.repartition(num_cores)
        if 2 * num_partitions <= num_cores
        or estimated_bytes(df) <= _CHEAP_SHUFFLE_BYTES
        else df
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for the DataFrame. For a plain scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
