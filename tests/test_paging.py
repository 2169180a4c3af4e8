"""Tests for pagination, using slices of a sorted list as the reference."""

import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import row_multiset, create_df, get_physical_plan, session_settings
from vecmill.operators.paging import Paginator
from vecmill.plans.page_export import export_in_pages

RNG = random.Random(0)
TIMES = [
    None,
    *[datetime(2025, 3, 9, 2, 30, 0, 123456)] * 3,
    datetime(1999, 1, 1),
    datetime(2025, 3, 9, 3),
]
ROWS = [(key - 2**62, RNG.choice(TIMES)) for key in RNG.sample(range(2**63 - 1), 5000)]
SORTED_KEYS = [
    key for key, _ in sorted(ROWS, key=lambda row: (row[1] or datetime.max, row[0]))
]


@pytest.fixture(scope="module")
def pages(spark):
    return Paginator(
        create_df(spark, "id long, at timestamp_ntz", ROWS).repartition(3),
        ["at", "id"],
        page_size=700,
    )


def test_rows_are_numbered_in_order_without_single_partition_shuffle(pages):
    numbered_df = pages.all().select("id", "row_offset", "page_index")
    assert row_multiset(numbered_df) == {
        (key, offset, offset // 700): 1 for offset, key in enumerate(SORTED_KEYS)
    }
    assert "SinglePartition" not in get_physical_plan(numbered_df)


@pytest.mark.parametrize(
    "index", [0, 3, 7, 8], ids=["first", "among ties", "short last", "past the end"]
)
def test_page_matches_slice_of_sorted_keys(pages, index):
    page_rows = pages.page(index).orderBy("row_offset").collect()
    assert [row.id for row in page_rows] == SORTED_KEYS[700 * index : 700 * (index + 1)]


def test_page_bounds_are_pushed_down_to_scan(spark, tmp_path):
    spark.range(9000).write.parquet(str(tmp_path / "rows"))
    page_df = Paginator(
        spark.read.parquet(str(tmp_path / "rows")), ["id"], page_size=10
    ).page(400)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(id," in get_physical_plan(
            page_df
        ) and "LessThanOrEqual(id," in get_physical_plan(page_df)
    assert sorted(row.id for row in page_df.collect()) == list(range(4000, 4010))


def test_export_writes_all_rows_and_never_overwrites(spark, tmp_path):
    df = create_df(
        spark, "id long, name string", [(9, "abc"), (-4, None), (70, "\U0001f600")]
    )
    manifest_df = export_in_pages(df, "id", ["name"], 2, str(tmp_path))
    assert row_multiset(manifest_df) == {(0, 2, -4, 9, 3): 1, (1, 1, 70, 70, 1): 1}
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/pages"), "id", "page_index"
    ) == {(-4, 0): 1, (9, 0): 1, (70, 1): 1}
    with pytest.raises(AnalysisException, match="already exists"):
        export_in_pages(df, "id", ["name"], 2, str(tmp_path))
