"""SQL dialects: database-specific type mappings, schema introspection, table cloning and row identifiers."""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vecmill.functions.vectors import vector_field
from vecmill.operators.rules import CheckConstraint

Fetch = Callable[[str], list[tuple]]

# Values of these types are stored as JSON text.
NESTED_TYPES = (ArrayType, MapType, StructType)

# Standard SQL type names. When several map to the same Spark type, the first is used to create columns.
_STANDARD_TYPES = {
    "TEXT": StringType(),
    "BOOLEAN": BooleanType(),
    "SMALLINT": ShortType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE PRECISION": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
    "TIMESTAMP WITHOUT TIME ZONE": TimestampNTZType(),
}


def quote(name: str) -> str:
    """Quote an identifier."""
    return '"' + name.replace('"', '""') + '"'


def has_portable_literal(value: object) -> bool:
    """Return whether a value's SQL literal is portable across databases. Bytes and non-finite numbers are not."""
    return (
        math.isfinite(value)
        if isinstance(value, float | Decimal)
        else not isinstance(value, bytes | bytearray)
    )


def to_sql_literal(value: object) -> str:
    """Format numbers as numeric literals and other values as string literals, which the database casts as needed."""
    return (
        str(value)
        if type(value) in (int, float, Decimal)
        else "'" + str(value).replace("'", "''") + "'"
    )


class Dialect(ABC):
    """Base class for database-specific SQL generation."""

    placeholder: str
    default_schema: str
    row_address: str
    decimal_type: str
    vector_type: str
    types: Mapping[str, DataType]
    writer_settings: Sequence[str] = ()

    def locate(self, table: str) -> tuple[str, str]:
        """Parse ``table`` or ``schema.table`` into ``(schema, name)``."""
        schema, _, name = table.rpartition(".")
        return schema or self.default_schema, name

    def qualified(self, table: str) -> str:
        return ".".join(map(quote, self.locate(table)))

    def column_definition(self, field: StructField) -> str:
        """Return the DDL column definition for a Spark field."""
        if "dim" in field.metadata:
            return f"{quote(field.name)} {self.vector_type}({field.metadata['dim']})"
        if isinstance(field.dataType, DecimalType):
            return f"{quote(field.name)} {self.decimal_type}({field.dataType.precision},{field.dataType.scale})"
        if isinstance(field.dataType, NESTED_TYPES):
            return f"{quote(field.name)} TEXT"
        for type_name, data_type in self.types.items():
            if data_type == field.dataType:
                return f"{quote(field.name)} {type_name}"
        raise TypeError(f"no column type holds {field.simpleString()}")

    def spark_field(self, name: str, declared_type: str) -> StructField:
        """Return the Spark field for a column. Unsupported types, such as JSON and UUID, map to strings."""
        type_name = re.sub(r"\s*\(.*\)", "", declared_type).upper()
        type_params = [int(digits) for digits in re.findall(r"\d+", declared_type)]
        if type_name == self.vector_type and type_params:
            return vector_field(name, type_params[0])
        if (
            type_name in ("DECIMAL", "NUMERIC", self.decimal_type)
            and type_params
            and type_params[0] <= 38
        ):
            return StructField(name, DecimalType(*type_params))
        return StructField(name, self.types.get(type_name, StringType()))

    def undoes_refused_rows(self, fetch: Fetch, table: str) -> bool:
        """Return whether a rejected row is fully rolled back and the transaction can continue without a savepoint."""
        return False

    @abstractmethod
    def columns_query(self, table: str) -> str:
        """Return a query for a table's column names and declared types, in column order."""

    @abstractmethod
    def clone_statements(
        self,
        fetch: Fetch,
        source: str,
        target: str,
        vector_fields: Sequence[StructField],
        checks: Sequence[CheckConstraint],
    ) -> list[str]:
        """Return DDL to create ``target`` like ``source``, including indexes, and add vector columns and checks."""


class PostgresDialect(Dialect):
    """PostgreSQL 14 or later, with the pgvector extension."""

    placeholder = "%s"
    default_schema = "public"
    row_address = "ctid"
    decimal_type = "NUMERIC"
    vector_type = "VECTOR"
    types = _STANDARD_TYPES | {
        "INTEGER": IntegerType(),
        "REAL": FloatType(),
        "BYTEA": BinaryType(),
    }

    def columns_query(self, table: str) -> str:
        return (
            "SELECT attname, format_type(atttypid, atttypmod) FROM pg_attribute "
            f"WHERE attrelid = to_regclass({to_sql_literal(self.qualified(table))}) AND attnum > 0 AND NOT attisdropped "
            "ORDER BY attnum"
        )

    def clone_statements(
        self,
        fetch: Fetch,
        source: str,
        target: str,
        vector_fields: Sequence[StructField],
        checks: Sequence[CheckConstraint],
    ) -> list[str]:
        # Clone identity and generated columns as regular columns so that they accept the source values.
        like_clause = f"LIKE {self.qualified(source)} INCLUDING ALL EXCLUDING IDENTITY EXCLUDING GENERATED"
        definitions = [
            like_clause,
            *map(self.column_definition, vector_fields),
            *map(constraint, checks),
        ]
        return [f"CREATE TABLE {self.qualified(target)} ({', '.join(definitions)})"]


class SqliteDialect(Dialect):
    """SQLite. Type names containing TEXT get text affinity, which preserves decimal precision."""

    placeholder = "?"
    default_schema = "main"
    row_address = "_rowid_"
    decimal_type = "DECIMAL_TEXT"
    vector_type = "VECTOR_TEXT"
    types = _STANDARD_TYPES | {
        "INTEGER": LongType(),
        "REAL": DoubleType(),
        "BLOB": BinaryType(),
    }
    # Each row in a batch can dirty a page in every index. Pages that spill from the cache are written and synced repeatedly.
    writer_settings = ("PRAGMA cache_size = -65536",)

    def undoes_refused_rows(self, fetch: Fetch, table: str) -> bool:
        # Triggers and ON CONFLICT clauses can leave a failed statement partially applied, or abort the transaction.
        schema, name = self.locate(table)
        from_clause = f"FROM {quote(schema)}.sqlite_master WHERE tbl_name = {to_sql_literal(name)} COLLATE NOCASE"
        return not fetch(
            f"SELECT name {from_clause} AND (type = 'trigger' OR sql LIKE '%conflict%')"
        )

    def columns_query(self, table: str) -> str:
        schema, name = self.locate(table)
        return f"SELECT name, type FROM pragma_table_info({to_sql_literal(name)}, {to_sql_literal(schema)}) ORDER BY cid"

    def clone_statements(
        self,
        fetch: Fetch,
        source: str,
        target: str,
        vector_fields: Sequence[StructField],
        checks: Sequence[CheckConstraint],
    ) -> list[str]:
        schema, name = self.locate(source)
        catalog = f"{quote(schema)}.sqlite_master"
        from_clause = f"FROM {catalog} WHERE tbl_name = {to_sql_literal(name)} COLLATE NOCASE AND sql IS NOT NULL"
        [(ddl,)] = fetch(f"SELECT sql {from_clause} AND type = 'table'")
        statements = [f"CREATE TABLE {self.qualified(target)} {_extract_ddl_body(ddl)}"]

        columns = [self.column_definition(field) for field in vector_fields]
        if checks and not columns:
            raise ValueError(
                "SQLite adds a check to a table only as part of a new column"
            )
        if checks:
            columns[-1] = " ".join([columns[-1], *map(constraint, checks)])
        statements += [
            f"ALTER TABLE {self.qualified(target)} ADD COLUMN {column}"
            for column in columns
        ]

        schema, name = self.locate(target)
        for source_index, ddl in fetch(
            f"SELECT name, sql {from_clause} AND type = 'index'"
        ):
            index_type = "UNIQUE INDEX" if ddl.startswith("CREATE UNIQUE") else "INDEX"
            target_index = f"{quote(schema)}.{quote(f'{name}_{source_index}')}"
            statements.append(
                f"CREATE {index_type} {target_index} ON {quote(name)} {_extract_ddl_body(ddl)}"
            )
        return statements


def _extract_ddl_body(ddl: str) -> str:
    """Return the body of a CREATE statement, starting at the first parenthesis outside a quoted identifier."""
    return re.sub(r"""\A(?:"[^"]*"|'[^']*'|`[^`]*`|\[[^\]]*\]|[^(])*""", "", ddl)


def constraint(check: CheckConstraint) -> str:
    """Return the DDL clause for a CHECK constraint."""
    return f"CONSTRAINT {quote(check.name)} CHECK ({check.condition})"
