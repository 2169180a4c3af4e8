"""Relational database I/O: chunked reads over DB-API or JDBC, and batched inserts that quarantine rejected rows."""

from vecmill.sources.database.chunks import Scan
from vecmill.sources.database.connection import Database
from vecmill.sources.database.inserts import (
    DatabaseLoad,
    copy_to_database,
    insert_in_batches,
)
from vecmill.sources.database.scans import read_jdbc, read_query, read_table

__all__ = [
    "Database",
    "DatabaseLoad",
    "Scan",
    "copy_to_database",
    "insert_in_batches",
    "read_jdbc",
    "read_query",
    "read_table",
]
