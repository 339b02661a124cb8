"""Check Spark query results against the DuckDB reference SQL, where one is defined."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillcast import queries
from tillcast.queries import loading

QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
]
QUERY_SQL_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


def test_every_sql_statement_has_matching_query():
    names = [
        name
        for module in QUERY_MODULES
        for name in vars(module)
        if not name.startswith("_")
    ]
    assert len(QUERY_SQL_CASES) == sum(name.endswith("_SQL") for name in names)


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES)
def test_matches_sql_on_sample_tables(spark, small_dir, query, statement):
    assert_same_rows(query(spark, small_dir), run_sql(statement, small_dir))


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES)
def test_matches_sql_on_edge_cases_exceeding_size_limits(
    spark, odd_dir, tiny_limits, query, statement
):
    assert_same_rows(query(spark, odd_dir), run_sql(statement, odd_dir))


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES)
def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    if query is loading.load_training_batches:
        with pytest.raises(ValueError, match="training files is empty"):
            query(spark, empty_dir)
    else:
        assert_same_rows(query(spark, empty_dir), run_sql(statement, empty_dir))
