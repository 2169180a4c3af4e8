"""Range partitioning of a table or query result into chunks that can be read independently.

LIMIT/OFFSET pagination rescans all skipped rows and, without ORDER BY, can drop or duplicate rows. A fixed stride
between the minimum and maximum key produces skewed chunks when keys are sparse. Instead, every n-th value of a column
is fetched as a split point, and the chunks are the ranges between these points, plus one for nulls. If a single value
fills a whole chunk, its rows are split recursively on the next column.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from vecmill.arguments import require_positive
from vecmill.sources.database.dialects import (
    Fetch,
    has_portable_literal,
    to_sql_literal,
    quote,
)

logger = logging.getLogger(__name__)

CHUNK_ROWS = 1_000
MAX_CHUNKS = 100_000


class Scan(NamedTuple):
    """The result of a chunked read, with the row count reported by the database."""

    rows: DataFrame
    row_count: int


def count_rows(fetch: Fetch, relation: str, predicate: str = "1 = 1") -> int:
    """Count matching rows in the database. ``relation`` is a quoted table name or a parenthesized subquery."""
    [(count,)] = fetch(
        f"SELECT COUNT(*) AS row_count FROM {relation} q WHERE {predicate}"
    )
    return count


def build_chunk_predicates(
    fetch: Fetch,
    relation: str,
    split_columns: str | Sequence[str],
    row_count: int,
    chunk_rows: int,
    max_chunks: int = MAX_CHUNKS,
) -> list[str]:
    """Return predicates on the relation, aliased as ``q``, such that each row matches exactly one.

    Chunks have about ``chunk_rows`` rows, or more if the chunk count would otherwise exceed ``max_chunks``. Only rows
    with identical values in all ``split_columns`` cannot be split further.
    """
    require_positive(chunk_rows=chunk_rows, max_chunks=max_chunks)
    chunk_size = max(chunk_rows, math.ceil(row_count / max_chunks))
    if chunk_size > chunk_rows:
        logger.info(
            "max_chunks=%d makes chunks of %d rows, fetched %d at a time",
            max_chunks,
            chunk_size,
            chunk_rows,
        )
    column_names = [split_columns] if isinstance(split_columns, str) else split_columns
    return _split_into_chunks(
        fetch,
        relation,
        "1 = 1",
        [f"q.{quote(name)}" for name in column_names],
        chunk_size,
    )


def _split_into_chunks(
    fetch: Fetch,
    relation: str,
    base_predicate: str,
    columns: Sequence[str],
    chunk_size: int,
) -> list[str]:
    """Return chunk predicates that partition the rows matching ``base_predicate``."""
    column, *remaining_columns = columns

    def split_if_oversized(predicate: str) -> list[str]:
        chunk_predicate = f"{base_predicate} AND {predicate}"
        if (
            remaining_columns
            and count_rows(fetch, relation, chunk_predicate) > chunk_size
        ):
            return _split_into_chunks(
                fetch, relation, chunk_predicate, remaining_columns, chunk_size
            )
        return [chunk_predicate]

    predicates = []
    lower_bound = f"{column} IS NOT NULL"
    for split_point, is_hot_key in _cuts(
        fetch, relation, base_predicate, column, chunk_size
    ):
        predicates.append(
            f"{base_predicate} AND {lower_bound} AND {column} < {split_point}"
        )
        if is_hot_key:
            predicates += split_if_oversized(f"{column} = {split_point}")
        lower_bound = f"{column} {'>' if is_hot_key else '>='} {split_point}"
    return [
        *predicates,
        f"{base_predicate} AND {lower_bound}",
        *split_if_oversized(f"{column} IS NULL"),
    ]


def _cuts(
    fetch: Fetch, relation: str, predicate: str, column: str, chunk_size: int
) -> list[tuple[str, bool]]:
    """Sample every ``chunk_size``-th value and return ordered, distinct ``(SQL literal, is_hot_key)`` pairs.

    A hot key is a value that was sampled more than once.
    """
    ordered_sql = f"SELECT {column} AS cut FROM {relation} q WHERE {predicate} AND {column} IS NOT NULL ORDER BY 1"
    numbered_sql = (
        f"SELECT cut, ROW_NUMBER() OVER () - 1 AS place FROM ({ordered_sql}) o"
    )
    sampled_sql = f"FROM ({numbered_sql}) n WHERE place / {chunk_size} * {chunk_size} = place GROUP BY cut"
    samples = sorted(
        fetch(f"SELECT MIN(place) AS place, COUNT(*) AS times, cut {sampled_sql}")
    )
    return [
        (to_sql_literal(value), count > 1)
        for offset, count, value in samples
        if (offset > 0 or count > 1) and has_portable_literal(value)
    ]
