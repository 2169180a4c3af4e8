"""Database connections for executors, and conversion of values to and from the wire format."""

import sqlite3
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from vecmill.functions.json_text import LOSSLESS_JSON_OPTIONS
from vecmill.functions.names import named, quoted
from vecmill.functions.vectors import VECTOR
from vecmill.operators.rules import CheckConstraint
from vecmill.sources.database.dialects import (
    NESTED_TYPES,
    Dialect,
    PostgresDialect,
    SqliteDialect,
    constraint,
    quote,
)

try:
    import psycopg
except ImportError:
    psycopg = None

MAX_CONNECTIONS = 16

_SQLITE_LOCK_WAIT_SECONDS = 3600
_NATIVE_TYPES = (
    StringType,
    BooleanType,
    IntegralType,
    FloatType,
    DoubleType,
    BinaryType,
)


@dataclass(frozen=True)
class Database:
    """A connection factory and its SQL dialect. ``connect`` must return a DB-API connection with autocommit disabled.
    It is called on the executors, by at most ``max_connections`` concurrent tasks per read or write.
    """

    connect: Callable[[], Any] = field(repr=False)
    dialect: Dialect
    max_connections: int = MAX_CONNECTIONS

    @classmethod
    def from_url(cls, url: str, max_connections: int = MAX_CONNECTIONS) -> "Database":
        """Create an instance from ``postgresql://...`` or ``sqlite:PATH``. ``PATH`` must be accessible on all nodes."""
        scheme, _, path = url.partition(":")
        if scheme == "sqlite":
            connect = partial(
                sqlite3.connect,
                path,
                timeout=_SQLITE_LOCK_WAIT_SECONDS,
                autocommit=False,
            )
            return cls(connect, SqliteDialect(), max_connections)
        if scheme != "postgresql":
            raise ValueError(f"expected a sqlite: or postgresql: URL, not {scheme}:")
        if psycopg is None:
            raise ImportError("PostgreSQL needs the psycopg package on every machine")
        return cls(partial(psycopg.connect, url), PostgresDialect(), max_connections)

    def fetch(self, query: str) -> list[tuple]:
        """Run a query and return all rows. Intended for small result sets."""
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(query)
            return list(cursor.fetchall())

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with closing(self.connect()) as connection:
            for statement in statements:
                connection.cursor().execute(statement)
            connection.commit()

    def schema(self, table: str) -> StructType:
        """Return the Spark schema of a table."""
        columns = self.fetch(self.dialect.columns_query(table))
        if not columns:
            raise ValueError(f"the database has no table {table}")
        return StructType(
            [
                self.dialect.spark_field(name, declared_type)
                for name, declared_type in columns
            ]
        )

    def create_table(
        self,
        table: str,
        schema: StructType,
        key: str | None = None,
        checks: Sequence[CheckConstraint] = (),
        replace: bool = False,
    ) -> None:
        """Create an empty table from ``schema``, with ``key`` as its primary key."""
        primary_key = [f"PRIMARY KEY ({quote(key)})"] if key else []
        definitions = [
            *map(self.dialect.column_definition, schema),
            *primary_key,
            *map(constraint, checks),
        ]
        qualified_name = self.dialect.qualified(table)
        drop_statements = [f"DROP TABLE IF EXISTS {qualified_name}"] if replace else []
        self.execute(
            *drop_statements,
            f"CREATE TABLE {qualified_name} ({', '.join(definitions)})",
        )

    def clone_table(
        self,
        source: str,
        target: str,
        vector_fields: Sequence[StructField] = (),
        checks: Sequence[CheckConstraint] = (),
    ) -> None:
        """Replace ``target`` with an empty table that has the key, defaults, constraints and indexes of ``source``."""
        self.require_apart(source, target)
        statements = self.dialect.clone_statements(
            self.fetch, source, target, vector_fields, checks
        )
        self.execute(
            f"DROP TABLE IF EXISTS {self.dialect.qualified(target)}", *statements
        )

    def require_apart(self, source: str, target: str) -> None:
        """Raise ``ValueError`` if ``source`` and ``target`` refer to the same table."""
        if (
            self.dialect.qualified(target).casefold()
            == self.dialect.qualified(source).casefold()
        ):
            raise ValueError(f"the target {target} is the source")


def wire_type(data_type: DataType) -> DataType:
    """Return the wire type. Decimals, dates, times and nested values use strings so client libraries cannot alter them.

    Vectors are serialized as text only between the database and the task that holds the connection.
    """
    return data_type if _is_wire_native(data_type) else StringType()


def to_wire(column: StructField) -> Column | str:
    """Convert a column to the wire format sent to the writer task."""
    if _is_wire_native(column.dataType):
        return quoted(column.name)
    value = named(column.name)
    serialized = (
        to_json(value, LOSSLESS_JSON_OPTIONS)
        if isinstance(column.dataType, NESTED_TYPES)
        else value.cast("string")
    )
    return serialized.alias(column.name)


def from_wire(column: StructField) -> Column | str:
    """Convert a column from the wire format back to its Spark type. Inverse of ``to_wire``."""
    if _is_wire_native(column.dataType):
        return quoted(column.name)
    value = named(column.name)
    if isinstance(column.dataType, NESTED_TYPES):
        parsed = from_json(value, column.dataType, LOSSLESS_JSON_OPTIONS)
    else:
        parsed = value.cast(column.dataType)
    return parsed.alias(column.name, metadata=column.metadata)


def _is_wire_native(data_type: DataType) -> bool:
    return isinstance(data_type, _NATIVE_TYPES) or data_type == VECTOR
