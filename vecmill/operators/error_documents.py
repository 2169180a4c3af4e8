"""Build error documents from rejected rows, parse them and summarise them."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from vecmill.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    decode,
    may_parse_differently,
    parse_json_object,
)
from vecmill.functions.names import model_column, named, quoted, vector_column
from vecmill.functions.text import format_scalar
from vecmill.operators.rows import (
    repartition_for_parallelism,
    with_column_evaluated_once,
)
from vecmill.operators.rules import REJECTION_COLUMN

# These types have no JSON equivalent, so they are serialised as strings.
_STRING_ENCODED_TYPES = (DecimalType, DateType, TimestampType, TimestampNTZType)
_PATH_TIMESTAMP_PATTERN = (
    r"-at-((?!0000)\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)-(\d\d)-(\d{6})\.json\z"
)
_SQLSTATE_PATTERN = "SQLSTATE ([0-9A-Z]{5})"
# Spark's parser rejects the entire document if it contains a longer integer.
_MAX_DIGITS = 1000


def record_field_names(columns: list[str]) -> dict[str, str]:
    """Map stored vector column names to the model output names used in error documents."""
    return {
        vector_column(name): model_column(name)
        for name in columns
        if vector_column(name) in columns and model_column(name) not in columns
    }


def to_error_documents(rejected_df: DataFrame) -> DataFrame:
    """Return ``error_message`` and ``records`` (a single-element array of the full row) for each rejected row."""
    rejected_df = rejected_df.withColumnsRenamed(
        record_field_names(rejected_df.columns)
    )
    values = [
        (
            format_scalar(named(field.name), field.dataType).alias(field.name)
            if _is_string_encoded(field)
            else quoted(field.name)
        )
        for field in rejected_df.schema
        if field.name != REJECTION_COLUMN
    ]
    return rejected_df.select(
        col(REJECTION_COLUMN).alias("error_message"),
        array(struct(*values)).alias("records"),
    )


def document_schema(record_schema: StructType) -> StructType:
    """Return the error document schema for records of ``record_schema``."""
    fields = [
        StructField(
            field.name, StringType() if _is_string_encoded(field) else field.dataType
        )
        for field in record_schema
    ]
    return (
        StructType()
        .add("error_message", "string")
        .add("records", ArrayType(StructType(fields)))
    )


def error_code(message: Column) -> Column:
    """Extract the first SQLSTATE code from an error message, defaulting to ``other``."""
    code = regexp_extract(message, _SQLSTATE_PATTERN, 1)
    return when(code != "", code).otherwise("other")


def parse_error_files(files_df: DataFrame, record_schema: StructType) -> DataFrame:
    """Parse a batch or streaming DataFrame of ``file_path`` and ``file_text``. Malformed files never fail the job.

    Adds ``job_name`` and ``failed_at`` from the path, and ``readable``, which is true if the text is a single valid
    JSON object with exactly one record. Other files get a null ``error_message`` and ``record``, and the
    ``error_code`` ``unreadable``. Only the fields in ``record_schema`` are decoded, so omit vectors unless needed.
    A field is null if it is absent or cannot be cast to its type; ``unparsable`` lists those that cannot be cast.
    """
    record = get("_document.records", 0)
    is_readable = size("_document.records").eqNullSafe(1) & record.isNotNull()
    message = col("_document.error_message")
    timestamp = regexp_replace(
        regexp_extract("file_path", _PATH_TIMESTAMP_PATTERN, 0),
        _PATH_TIMESTAMP_PATTERN,
        "$1 $2:$3:$4.$5",
    )
    derived_columns = {
        "job_name": try_element_at(split("file_path", "/"), lit(-2)),
        "failed_at": timestamp.try_cast("timestamp_ntz"),
        "readable": is_readable,
        "error_code": when(is_readable, error_code(message)).otherwise("unreadable"),
        "error_message": when(is_readable, message),
        "record": when(is_readable, record.try_cast(record_schema.toNullable())),
    }

    def get_name_if_unparsable(name: str) -> Column:
        is_present = record[name].isNotNull() | array_contains("_strict.given", name)
        return when(col("readable") & is_present & col("record")[name].isNull(), name)

    unparsable_fields = array_compact(
        array(*map(get_name_if_unparsable, record_schema.names))
    )
    parsed_df = _with_parsed_document(
        files_df if files_df.isStreaming else repartition_for_parallelism(files_df),
        record_schema,
    )
    return (
        parsed_df.withColumns(derived_columns)
        .withColumn("unparsable", unparsable_fields)
        .drop("_document", "_strict")
    )


def _with_parsed_document(files_df: DataFrame, record_schema: StructType) -> DataFrame:
    """Add the typed ``_document``. JSON that Spark rejects or may misparse is first normalised by the strict parser."""
    text = col("file_text")
    field_names = record_schema.names
    schema = document_schema(record_schema).add(CORRUPT_RECORD_COLUMN, "string")

    @arrow_udf("text string, given array<string>")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        normalized = [
            _normalize_document(raw_text, field_names) for raw_text in texts.to_pylist()
        ]
        return pa.array(
            normalized, pa.struct({"text": pa.string(), "given": pa.list_(pa.string())})
        )

    parse_failed = (
        col("_lenient.records").isNull()
        | col(f"_lenient.{CORRUPT_RECORD_COLUMN}").isNotNull()
    )
    needs_strict_parse = parse_failed | may_parse_differently(
        text, ["error_message", "records", *field_names]
    )
    strict_result = normalize_batch(when(needs_strict_parse, make_valid_utf8(text)))
    parsed_df = with_column_evaluated_once(
        files_df, "_lenient", parse_json_object(text, schema)
    ).withColumn("_strict", strict_result)
    reparsed = parse_json_object(col("_strict.text"), schema)
    document = when(col("_strict").isNull(), col("_lenient")).otherwise(reparsed)
    return with_column_evaluated_once(parsed_df, "_document", document).drop("_lenient")


def _normalize_document(
    text: str | None, field_names: list[str]
) -> tuple[str | None, list[str]] | None:
    """Return the document as JSON that Spark parses correctly (``None`` if unreadable) and its non-null field names."""
    if text is None:
        return None
    match decode(
        text,
        parse_int=lambda digits: int(digits) if len(digits) < _MAX_DIGITS else digits,
    ):
        case True, {"records": [dict(record)]} as document:
            non_null_fields = {
                name: record[name]
                for name in field_names
                if record.get(name) is not None
            }
            return json.dumps(
                {
                    "error_message": document.get("error_message"),
                    "records": [non_null_fields],
                }
            ), list(non_null_fields)
    return None, []


def parse_error_keys(files_df: DataFrame, key: StructField) -> DataFrame:
    """Like ``parse_error_files``, but decode only the record key and return it as a top-level column."""
    return (
        parse_error_files(files_df, StructType([key]))
        .select("*", "record.*")
        .drop("record", "unparsable")
    )


def summarize_errors(files_df: DataFrame, key: StructField) -> DataFrame:
    """Count files, distinct keys and readable files with a null key, per ``job_name`` and ``error_code``."""
    return (
        parse_error_keys(files_df, key)
        .groupBy("job_name", "error_code")
        .agg(
            count("*").alias("file_count"),
            count_distinct(named(key.name)).alias(f"{key.name}_count"),
            count_if(col("readable") & named(key.name).isNull()).alias(
                f"null_{key.name}_files"
            ),
        )
    )


def hourly_error_counts(files_df: DataFrame, key: StructField) -> DataFrame:
    """Count files with a timestamp in their path per ``hour_start`` and ``error_code``, in batch or streaming mode."""
    # date_trunc would convert through the session time zone and shift hours that fall in a DST gap.
    hour_start = concat(
        substring_index(col("failed_at").cast("string"), ":", 1), lit(":00:00")
    )
    return (
        parse_error_keys(files_df, key)
        .filter("failed_at IS NOT NULL")
        .groupBy(hour_start.cast("timestamp_ntz").alias("hour_start"), "error_code")
        .agg(count("*").alias("file_count"), F.max("failed_at").alias("last_failed_at"))
    )


def _is_string_encoded(field: StructField) -> bool:
    return isinstance(field.dataType, _STRING_ENCODED_TYPES)
