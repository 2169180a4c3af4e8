"""Joins against narrow lookup tables that are much smaller than the corpus, but may be too large to broadcast."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, log2

from vecmill.llm.blocks import checkpoint_and_clean_shuffles
from vecmill.operators.keys import is_broadcastable, salted_left_join

_ROWS_PER_TASK = 500_000


def packed(checkpointed_df: DataFrame, rows_per_task: int) -> tuple[DataFrame, int]:
    """Coalesce a checkpointed DataFrame, targeting ``rows_per_task`` per partition. Return it and its row count."""
    row_count = checkpointed_df.count()
    return checkpointed_df.coalesce(row_count // rows_per_task + 1), row_count


def most_frequent(counts: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` values of the unique ``key`` column with the highest ``count``.

    Uses a threshold on a histogram of the counts to avoid a sort. For any excluded key, more than ``limit`` keys have
    a similar or higher count, which bounds that key's share of the total.
    """
    bucketed_df = checkpoint_and_clean_shuffles(
        counts.select(key, floor(8 * log2("count")).alias("level"))
    )
    histogram = sorted(bucketed_df.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(num_keys for _, num_keys in histogram)
    cutoff_level = next(
        (
            level
            for (level, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return bucketed_df.filter(col("level") > cutoff_level).select(key)


class LookupTable:
    """A checkpointed lookup table with a unique join ``key``, broadcast only if its row count is small enough."""

    def __init__(self, checkpointed_df: DataFrame, key: str):
        self.key = key
        self.rows, self._count = packed(checkpointed_df, _ROWS_PER_TASK)

    def join(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Left-join this table onto ``df``. A shuffle join salts skewed keys using the ``salt_by`` column."""
        if is_broadcastable(self._count):
            return df.join(broadcast(self.rows), self.key, "left")
        return salted_left_join(df, self.rows, self.key, salt_by)
