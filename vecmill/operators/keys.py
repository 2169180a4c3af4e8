"""Key-based deduplication and joins that tolerate heavy data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    first,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from vecmill.functions.names import named, quoted

MAX_BROADCAST_ROWS = 2_000_000

_SALT_BUCKETS = 4096


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key. Duplicates are also dropped map-side, so hot keys do not skew the shuffle."""
    return rows.dropDuplicates(list(keys))


def deduplicate_with_count(rows: DataFrame, key: str, count_column: str) -> DataFrame:
    """Keep one arbitrary row per key and add the key's original row count as ``count_column``."""
    payload = struct(*(quoted(name) for name in rows.columns if name != key))
    grouped_df = rows.groupBy(quoted(key)).agg(
        first(payload).alias("_row"), count("*").alias(count_column)
    )
    return grouped_df.select(quoted(key), "_row.*", count_column)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` value per key. Each task shuffles at most one row per key."""
    payload = struct(*(quoted(name) for name in rows.columns if name not in keys))
    grouped_df = rows.groupBy(*map(quoted, keys)).agg(
        max_by(payload, named(order)).alias("_row")
    )
    return grouped_df.select(*map(quoted, keys), "_row.*")


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow DataFrame (a few short columns) of ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(narrow_df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; otherwise fall back to a shuffle join.

    This avoids shuffling the large side of a join when Spark's size estimate is too high. Triggers a count
    unless the caller passes ``at_most``, an upper bound on the row count.
    """
    row_count = narrow_df.count() if at_most is None else at_most
    return broadcast(narrow_df) if is_broadcastable(row_count) else narrow_df


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Semi-join ``stored_df``, which must have unique keys, to the keys of a batch of ``batch_size`` rows.

    A small batch's keys are broadcast to avoid shuffling ``stored_df``. Otherwise they are deduplicated, then shuffled.
    """
    keys_df = batch_df.select(quoted(key))
    return stored_df.join(
        broadcast(keys_df) if is_broadcastable(batch_size) else keys_df.distinct(),
        key,
        "left_semi",
    )


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df`` (one row per key), salting the join key by ``spread_by`` to spread hot keys over tasks.

    Each lookup row is replicated only for the salt values that occur with its key.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(named(spread_by)), lit(_SALT_BUCKETS))
    )
    salted_lookup_df = (
        salted_df.select(quoted(key), "_salt").distinct().join(lookup_df, key)
    )
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")
