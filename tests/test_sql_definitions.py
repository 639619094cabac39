"""Check that every query with a SQL definition returns the same result as that SQL in DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

from lodgelens import plans, streaming
from lodgelens.definitions import has_sql_definition, load_sql_definition
from tests.support.frames import assert_same_rows, override_size_limits

_MODULES = [
    module_info.name
    for package in (plans, streaming)
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
]
DEFINED_QUERIES = {
    name: query
    for module in _MODULES
    if module.endswith(".queries")
    for name, query in inspect.getmembers(
        importlib.import_module(module), inspect.isfunction
    )
    if query.__module__ == module and has_sql_definition(name)
}


def assert_query_matches_sql(name, spark, duck, data_dir):
    expected = duck.sql(load_sql_definition(name))
    actual_df = DEFINED_QUERIES[name](spark, data_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(name, spark, duck, data_dir):
    assert_query_matches_sql(name, spark, duck, data_dir)


@pytest.mark.parametrize(
    "name",
    ["build_features", "box_statistics", "dummy_columns", "mutual_information_ranking"],
)
def test_query_matches_sql_definition_on_large_table_path(name, spark, duck, data_dir):
    with override_size_limits(spark, small_table_rows=2, rows_per_task=1000):
        assert_query_matches_sql(name, spark, duck, data_dir)
