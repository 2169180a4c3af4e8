"""Exactly-once batch commits: invalid rows are rejected individually, and retries never insert duplicates."""

import hashlib
import json
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from vecmill.operators.rules import REJECTION_COLUMN
from vecmill.sources.database.connection import Database
from vecmill.sources.database.dialects import to_sql_literal, quote
from vecmill.sources.database.vector_text import serialize_vectors

LEDGER_TABLE = "vecmill_batches"


def load_id(database: Database, table: str, load_name: str) -> str:
    """Return the ledger ID of a named load into ``table``, as a SQL literal."""
    return to_sql_literal(
        hashlib.sha256(
            json.dumps([database.dialect.qualified(table), load_name]).encode()
        ).hexdigest()[:32]
    )


def ledger_name(database: Database, table: str, ledger_table: str) -> str:
    """Return the name of ``ledger_table``, qualified with the quoted schema of ``table``."""
    return f"{quote(database.dialect.locate(table)[0])}.{ledger_table}"


@dataclass(frozen=True)
class BatchWriter:
    """Idempotent writer. Each transaction records its batch in a ledger, so a retry can look up the rejected rows."""

    database: Database
    table: str
    load: str

    @property
    def _ledger(self) -> str:
        return ledger_name(self.database, self.table, LEDGER_TABLE)

    @property
    def _load_id(self) -> str:
        return load_id(self.database, self.table, self.load)

    def create_ledger(self) -> None:
        columns = "load_id VARCHAR(32), batch BIGINT, refusals TEXT, PRIMARY KEY (load_id, batch)"
        self.database.execute(f"CREATE TABLE IF NOT EXISTS {self._ledger} ({columns})")

    def committed(self) -> dict[int, list[int]]:
        """Return a mapping from each committed batch ID to its rejected row IDs."""
        entries = self.database.fetch(
            f"SELECT batch, refusals FROM {self._ledger} WHERE load_id = {self._load_id}"
        )
        return {
            batch_id: [row_id for row_id, _ in json.loads(rejections_json)]
            for batch_id, rejections_json in entries
        }

    def write(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Commit each batch and yield its rejected rows. Input must be sorted by ``_batch`` and ``_row``."""
        with closing(self.database.connect()) as connection:
            for setting in self.database.dialect.writer_settings:
                connection.cursor().execute(setting)
            for batch_id, slices in groupby(
                _split_at_batch_boundaries(record_batches),
                lambda rb: rb["_batch"][0].as_py(),
            ):
                batch = pa.Table.from_batches(slices)
                rejections = dict(self._commit_once(connection, batch_id, batch))
                error_messages = pa.array(
                    map(rejections.get, batch["_row"].to_pylist()), pa.string()
                )
                annotated_batch = batch.set_column(
                    batch.column_names.index(REJECTION_COLUMN),
                    REJECTION_COLUMN,
                    error_messages,
                )
                yield from annotated_batch.filter(
                    error_messages.is_valid()
                ).to_batches()

    def _commit_once(
        self, connection, batch_id: int, batch: pa.Table
    ) -> list[tuple[int, str]]:
        cursor = connection.cursor()
        ledger_filter = f"load_id = {self._load_id} AND batch = {batch_id}"
        validation_results = list(
            zip(
                batch["_row"].to_pylist(),
                batch[REJECTION_COLUMN].to_pylist(),
                strict=True,
            )
        )
        valid_rows = batch.filter(batch[REJECTION_COLUMN].is_null())
        columns = {
            name: _to_bind_values(valid_rows[name])
            for name in valid_rows.column_names
            if name not in ("_row", "_batch", REJECTION_COLUMN)
        }
        rows = list(
            zip(
                valid_rows["_row"].to_pylist(),
                zip(*columns.values(), strict=True),
                strict=True,
            )
        )
        try:
            cursor.execute(
                f"INSERT INTO {self._ledger} (load_id, batch) VALUES ({self._load_id}, {batch_id})"
            )
        except connection.IntegrityError:
            connection.rollback()
            cursor.execute(f"SELECT refusals FROM {self._ledger} WHERE {ledger_filter}")
            [(rejections_json,)] = cursor.fetchall()
            connection.rollback()
            return json.loads(rejections_json)
        rejections = [
            result for result in validation_results if result[1]
        ] + self._insert(connection, list(columns), rows)
        placeholder = self.database.dialect.placeholder
        cursor.execute(
            f"UPDATE {self._ledger} SET refusals = {placeholder} WHERE {ledger_filter}",
            [json.dumps(rejections)],
        )
        connection.commit()
        return rejections

    def _insert(
        self, connection, column_names: list[str], rows: list[tuple[int, tuple]]
    ) -> list[tuple[int, str]]:
        """Insert ``(row_id, values)`` pairs. If any row is rejected, roll back and insert only the valid rows.

        Only integrity and data errors reject a row. Other errors, such as a lost connection, fail the task.
        """
        dialect = self.database.dialect
        columns = ", ".join(map(quote, column_names))
        placeholders = ", ".join([dialect.placeholder] * len(column_names))
        statement = f"INSERT INTO {dialect.qualified(self.table)} ({columns}) VALUES ({placeholders})"
        if not dialect.undoes_refused_rows(
            lambda query: connection.cursor().execute(query).fetchall(), self.table
        ):
            return _insert_with_bisection(connection, statement, rows)
        return (
            []
            if _try_insert(connection, statement, rows) is None
            else _insert_row_by_row(connection, statement, rows)
        )


def _to_bind_values(column: pa.ChunkedArray) -> list:
    """Convert an Arrow column to bind values. List columns passed to the writer are always vectors."""
    return (
        serialize_vectors(column)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )


def _try_insert(
    connection, statement: str, rows: list[tuple[int, tuple]]
) -> str | None:
    """Insert rows atomically. Return the database's error message if a row is rejected, otherwise ``None``."""
    cursor, error_message = connection.cursor(), None
    cursor.execute("SAVEPOINT attempt")
    try:
        cursor.executemany(statement, [values for _, values in rows])
    except (connection.IntegrityError, connection.DataError) as error:
        error_message = _format_error(error)
        cursor.execute("ROLLBACK TO SAVEPOINT attempt")
    cursor.execute("RELEASE SAVEPOINT attempt")
    return error_message


def _insert_with_bisection(
    connection, statement: str, rows: list[tuple[int, tuple]]
) -> list[tuple[int, str]]:
    """Insert rows, recursively bisecting failed batches to isolate the rejected rows."""
    error_message = _try_insert(connection, statement, rows)
    if error_message is None:
        return []
    if len(rows) == 1:
        return [(rows[0][0], error_message)]
    halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    return [
        rejection
        for half in halves
        for rejection in _insert_with_bisection(connection, statement, half)
    ]


def _insert_row_by_row(
    connection, statement: str, rows: list[tuple[int, tuple]]
) -> list[tuple[int, str]]:
    """Insert rows individually, with one attempt per row regardless of how many are rejected."""
    cursor, rejections = connection.cursor(), []
    for row_id, values in rows:
        try:
            cursor.execute(statement, values)
        except (connection.IntegrityError, connection.DataError) as error:
            rejections.append((row_id, _format_error(error)))
    return rejections


def _split_at_batch_boundaries(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for record_batch in record_batches:
        boundaries = np.flatnonzero(
            np.diff(record_batch["_batch"], prepend=-1, append=-1)
        )
        yield from (record_batch[start:end] for start, end in pairwise(boundaries))


def _format_error(error: Exception) -> str:
    code = getattr(error, "sqlstate", None)
    return f"{type(error).__name__}: {f'SQLSTATE {code}: ' if code else ''}{error}"
