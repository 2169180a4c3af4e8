"""Parallel database reads. Chunks do not share a snapshot, so the data must not change during a read.

A failed chunk read fails its task, and fails the job once Spark's retries are exhausted.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from vecmill.functions.names import named
from vecmill.functions.vectors import VECTOR
from vecmill.sources.database.chunks import (
    CHUNK_ROWS,
    MAX_CHUNKS,
    Scan,
    build_chunk_predicates,
    count_rows,
)
from vecmill.sources.database.connection import (
    MAX_CONNECTIONS,
    Database,
    from_wire,
    wire_type,
)
from vecmill.sources.database.dialects import NESTED_TYPES, quote
from vecmill.sources.database.vector_text import (
    PARSED_VECTOR_TYPE,
    parsed_to_vector,
    parse_vectors,
)

# The database re-evaluates the query for every chunk, so keep the number of chunks per connection low.
_QUERY_CHUNKS_PER_CONNECTION = 4


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    chunk_rows: int = CHUNK_ROWS,
    split_column: str | None = None,
    max_chunks: int = MAX_CHUNKS,
    schema: StructType | None = None,
) -> Scan:
    """Read a full table. Pass ``schema`` to override declared column types that are not specific enough.

    The table is split by physical row address, so it needs no key. If ``split_column`` is given, it is used first,
    and row addresses subdivide its skewed values and nulls.
    """
    split_columns = [
        *([split_column] if split_column else []),
        database.dialect.row_address,
    ]
    relation = database.dialect.qualified(table)
    return _scan_relation(
        spark,
        database,
        relation,
        schema or database.schema(table),
        split_columns,
        chunk_rows,
        max_chunks,
    )


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    schema: StructType,
    split_column: str | Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
    max_chunks: int | None = None,
) -> Scan:
    """Run a query in the database and read the columns in ``schema``, by default in up to four chunks per connection.

    Any ``split_column`` returns the same rows, but an indexed, high-cardinality column is fastest. Its skewed values
    and nulls are subdivided by the other columns or, if a list is given, by the subsequent columns in the list.
    """
    if isinstance(split_column, str):
        scalar_columns = [
            field.name
            for field in schema
            if not isinstance(field.dataType, NESTED_TYPES)
        ]
        split_column = list(dict.fromkeys([split_column, *scalar_columns]))
    max_chunks = max_chunks or _QUERY_CHUNKS_PER_CONNECTION * database.max_connections
    return _scan_relation(
        spark, database, f"({query}\n)", schema, split_column, chunk_rows, max_chunks
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    split_column: str | Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
    max_connections: int = MAX_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
    max_chunks: int | None = None,
) -> Scan:
    """Like ``read_query``, but use Spark's JDBC source, for databases with no Python client on the executors.

    Skewed values are subdivided only if ``split_column`` lists additional columns.
    """
    properties = {"fetchsize": str(chunk_rows), **(properties or {})}
    relation = f"({query}\n)"

    def fetch(sql: str) -> list[tuple]:
        return spark.read.jdbc(url, f"({sql}) answer", properties=properties).collect()

    row_count = count_rows(fetch, relation)
    max_chunks = max_chunks or _QUERY_CHUNKS_PER_CONNECTION * max_connections
    predicates = build_chunk_predicates(
        fetch, relation, split_column, row_count, chunk_rows, max_chunks
    )
    df = spark.read.jdbc(
        url, f"{relation} q", predicates=predicates, properties=properties
    )
    return Scan(df.coalesce(max_connections), row_count)


def _scan_relation(
    spark: SparkSession,
    database: Database,
    relation: str,
    schema: StructType,
    split_columns: Sequence[str],
    chunk_rows: int,
    max_chunks: int,
) -> Scan:
    row_count = count_rows(database.fetch, relation)
    predicates = build_chunk_predicates(
        database.fetch, relation, split_columns, row_count, chunk_rows, max_chunks
    )
    wire_schema = StructType(
        [StructField(field.name, _fetched_type(field)) for field in schema]
    )
    arrow_schema = to_arrow_schema(wire_schema)
    select_sql = (
        f"SELECT {', '.join(map(_select_expression, wire_schema))} FROM {relation} q"
    )

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids = [
            chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
        ]
        with closing(database.connect()) as connection:
            cursor = connection.cursor()
            for chunk_id in chunk_ids:
                cursor.execute(f"{select_sql} WHERE {predicates[chunk_id]}")
                while rows := cursor.fetchmany(chunk_rows):
                    field_arrays = zip(
                        schema, map(pa.array, zip(*rows, strict=True)), strict=True
                    )
                    columns = [
                        parse_vectors(arr) if field.dataType == VECTOR else arr
                        for field, arr in field_arrays
                    ]
                    yield pa.record_batch(columns, arrow_schema.names).cast(
                        arrow_schema
                    )

    chunk_ids_df = spark.range(
        len(predicates), numPartitions=min(len(predicates), database.max_connections)
    )
    df = chunk_ids_df.mapInArrow(read_chunks, wire_schema).select(
        [_decode_column(field) for field in schema]
    )
    return Scan(df, row_count)


def _select_expression(field: StructField) -> str:
    column = f"q.{quote(field.name)}"
    return (
        f"CAST({column} AS TEXT)"
        if field.dataType in (StringType(), PARSED_VECTOR_TYPE)
        else column
    )


def _fetched_type(field: StructField) -> DataType:
    return PARSED_VECTOR_TYPE if field.dataType == VECTOR else wire_type(field.dataType)


def _decode_column(field: StructField) -> Column | str:
    if field.dataType == VECTOR:
        return parsed_to_vector(named(field.name)).alias(
            field.name, metadata=field.metadata
        )
    return from_wire(field)
