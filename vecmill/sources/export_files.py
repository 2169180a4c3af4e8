"""Read and parse JSON Lines exports, where each line holds one loosely typed record or an array of them."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from vecmill.functions.json_text import (
    decode,
    integers_of_any_length,
    replace_unpaired_surrogates,
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line of the files at ``path``."""
    return spark.read.text(str(path)).select(
        "_metadata.file_name", col("value").alias("line_text")
    )


def parse_export_lines(lines_df: DataFrame, record_schema: StructType) -> DataFrame:
    """Parse ``line_text`` and add the ``whole``, ``records`` and ``skipped`` columns.

    ``whole`` is true if the line is one complete JSON value. An object yields one record, and an array yields one per
    top-level object; ``skipped`` counts all other values. Missing fields and fields that do not match their type
    become null, and extra fields are dropped. ``from_json`` cannot do this: it rejects an entire array if one element
    is invalid, and it coerces any value into a string field.
    """
    line_schema = (
        StructType()
        .add("whole", "boolean")
        .add("records", ArrayType(record_schema))
        .add("skipped", "long")
    )
    line_type = to_arrow_type(line_schema)
    converters = {
        field.name: _make_converter(to_arrow_type(field.dataType))
        for field in record_schema
    }

    def parse_line(text: str | None) -> tuple[bool, list[dict], int]:
        is_valid_json, value = decode(text)
        if not is_valid_json:
            return False, [], 0
        values = value if isinstance(value, list) else [value]
        objects = [item for item in values if isinstance(item, dict)]
        records = [
            {name: convert(obj.get(name)) for name, convert in converters.items()}
            for obj in objects
        ]
        return True, records, len(values) - len(records)

    @arrow_udf(line_schema)
    def parse(texts: pa.Array) -> pa.Array:
        with integers_of_any_length():
            return pa.array([parse_line(text) for text in texts.to_pylist()], line_type)

    return (
        lines_df.withColumn("_line", parse("line_text"))
        .select("*", "_line.*")
        .drop("_line")
    )


def _make_converter(arrow_type: pa.DataType) -> Callable[[object], object]:
    """Return a function that converts a decoded JSON value to ``arrow_type``, or to None if it is incompatible."""
    if pa.types.is_integer(arrow_type):
        limit = 1 << (arrow_type.bit_width - 1)
        return lambda value: (
            value if type(value) is int and -limit <= value < limit else None
        )
    if pa.types.is_string(arrow_type):
        return lambda value: (
            replace_unpaired_surrogates(str(value))
            if type(value) in (str, int)
            else None
        )
    if pa.types.is_floating(arrow_type):
        return lambda value: float(str(value)) if type(value) in (float, int) else None
    if pa.types.is_boolean(arrow_type):
        return lambda value: value if type(value) is bool else None
    raise TypeError(
        f"export records hold strings, numbers and booleans, not {arrow_type}"
    )
