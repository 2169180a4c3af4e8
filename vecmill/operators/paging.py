"""Paginate an ordered table without a single-partition sort.

Rows are split into ranges of roughly equal size using bounds sampled from the sort keys. The row counts give each
range's start offset, so a range can be numbered independently, or skipped if no requested page overlaps it.
The sample only affects load balance: any set of bounds yields the same row offsets.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from vecmill.arguments import require_positive
from vecmill.functions.json_text import LOSSLESS_JSON_OPTIONS
from vecmill.functions.names import named

_ROWS_PER_RANGE = 256
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 4


class Paginator:
    """Splits rows into pages of ``page_size``, sorted by ``order`` ascending with nulls last.

    ``order`` must be a unique key, and the data must not change while pages are read. Results include zero-based
    ``page_index`` and ``row_offset`` columns.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], page_size: int):
        require_positive(page_size=page_size)
        self.page_size = page_size
        self.row_count = rows.count()
        sort_exprs = [
            expr for name in order for expr in (named(name).isNull(), named(name))
        ]
        keyed_df = rows.withColumn(
            "_key", struct(*(expr.alias(f"k{i}") for i, expr in enumerate(sort_exprs)))
        )
        self._leading = named(order[0])
        self._cuts = bounds = _sample_range_bounds(keyed_df, self.row_count)
        self._ranged = keyed_df.withColumn("_range", _range_index(keyed_df, bounds))
        range_sizes = dict(self._ranged.groupBy("_range").count().collect())
        self._starts = [
            0,
            *accumulate(range_sizes.get(index, 0) for index in range(len(bounds))),
        ]

    def all(self) -> DataFrame:
        """Return every row."""
        return self._numbered(self._ranged)

    def page(self, index: int) -> DataFrame:
        """Return one page, empty if ``index`` is past the end. Only the overlapping ranges are read and shuffled."""
        if index < 0:
            raise ValueError(f"pages are counted from 0, not {index}")
        offsets = (index * self.page_size, (index + 1) * self.page_size - 1)
        first, last = (bisect_right(self._starts, offset) - 1 for offset in offsets)
        pruned_df = self._ranged.filter(col("_range").between(first, last))
        return self._numbered(pruned_df.filter(self._scan_filter(first, last))).filter(
            col("page_index") == index
        )

    def _scan_filter(self, first: int, last: int) -> Column:
        """Build a predicate on the leading sort column for ranges ``first`` to ``last``, to enable file skipping."""

        def get_bound(index: int) -> Column | None:
            if 0 <= index < len(self._cuts) and not json.loads(self._cuts[index])["k0"]:
                return from_json(
                    lit(self._cuts[index]),
                    self._ranged.schema["_key"].dataType,
                    LOSSLESS_JSON_OPTIONS,
                )["k1"]
            return None

        lower = get_bound(first - 1)
        upper = get_bound(last)
        lower_filter = lit(first == 0) if lower is None else self._leading >= lower
        return (
            lower_filter | self._leading.isNull()
            if upper is None
            else lower_filter & (self._leading <= upper)
        )

    def _numbered(self, ranged_df: DataFrame) -> DataFrame:
        start_offset = get(
            from_json(lit(json.dumps(self._starts)), "array<long>"), "_range"
        )
        row_number = F.row_number().over(Window.partitionBy("_range").orderBy("_key"))
        return (
            ranged_df.withColumn("row_offset", start_offset + row_number - 1)
            .withColumn("page_index", F.expr(f"row_offset div {self.page_size}"))
            .drop("_key", "_range")
        )


def _sample_range_bounds(keyed_df: DataFrame, row_count: int) -> list[str]:
    """Sample a capped number of roughly evenly spaced sort keys and return them as JSON strings."""
    sample_size = _SAMPLES_PER_RANGE * min(row_count // _ROWS_PER_RANGE, _MAX_RANGES)
    if not sample_size:
        return []
    sample_df = (
        keyed_df.select("_key")
        .sample(sample_size / row_count, seed=0)
        .orderBy("_key")
        .limit(2 * sample_size)
    )
    keys = [
        key_json
        for (key_json,) in sample_df.select(
            to_json("_key", LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]
    return keys[_SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE]


def _range_index(keyed_df: DataFrame, bounds: list[str]) -> Column:
    """Return each row's range index, the number of bounds at or below its sort key, using binary search."""
    bounds_type = ArrayType(keyed_df.schema["_key"].dataType)
    sorted_bounds = sort_array(
        from_json(lit(f"[{','.join(bounds)}]"), bounds_type, LOSSLESS_JSON_OPTIONS)
    )
    steps = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_bounds, index + step) <= col("_key"), index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
