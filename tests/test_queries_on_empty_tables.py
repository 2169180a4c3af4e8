"""Check that every query handles empty input tables."""

import importlib
import inspect
import pkgutil

import pytest

from vecmill import queries

MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.iter_modules(queries.__path__, "vecmill.queries.")
]
QUERIES = [
    function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ != "vecmill.queries.company_data"
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
]
EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "row_count": [(0,)],
    "profile_text_columns": [(column, *[0] * 10) for column in ("col1", "col2")],
    "estimate_text_workload": [
        (column, 0, 0, None, None, None) for column in ("col1", "col2")
    ],
    "embed_table_command": [("enriched_test", 0, 0, 0, 0, 0)],
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_input(spark, empty_data, query):
    rows = query(spark, empty_data).drop("job_name").collect()
    assert sorted(map(tuple, rows)) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(
        query.__name__, []
    )
