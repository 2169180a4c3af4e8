"""Comparing query results with SQL that DuckDB runs over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL with a view for each table of a data folder, in bounded memory and without spilling to disk."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Require the same columns, types and rows in any order. Floats may differ by rounding."""
    found = actual.toArrow()
    assert [(field.name, _type_name(field.type)) for field in found.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert found.num_rows == expected.num_rows
    found, expected = _sort_rows(found), _sort_rows(expected)
    for name in found.column_names:
        left = found[name].combine_chunks()
        right = expected[name].combine_chunks()
        if not _has_floats(left.type):
            assert left.to_pylist() == right.to_pylist(), name
            continue
        if pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left, right = left.flatten(), right.flatten()
        assert left.is_null().equals(right.is_null()), name
        np.testing.assert_allclose(
            left.fill_null(0), right.fill_null(0), rtol=2e-7, atol=1e-9, err_msg=name
        )


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(arrow_type.value_type)}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _has_floats(arrow_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        arrow_type.value_type if pa.types.is_list(arrow_type) else arrow_type
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    exact = table.select(
        [field.name for field in table.schema if not _has_floats(field.type)]
    )
    keys = [repr(row) for row in exact.to_pylist()]
    return table.take(
        pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64())
    )
