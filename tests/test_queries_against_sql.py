"""Check that each query with a reference SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import pkgutil
from importlib import import_module

import pytest

from tabwright import queries
from tests.support import assert_same_rows, get_physical_plan, run_sql


def _discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith(".inputs_sql"):
            query_module = import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(import_module(module.name)).items():
                query = getattr(query_module, name.lower(), None)
                if (
                    name[0].isupper()
                    and getattr(query, "__module__", None) == query_module.__name__
                ):
                    yield pytest.param(query, sql, id=name.lower())


SQL_QUERIES = list(_discover_sql_queries())


def test_sql_queries_are_discovered():
    assert len(SQL_QUERIES) >= 64


@pytest.mark.parametrize(("query", "sql"), SQL_QUERIES)
def test_query_matches_sql_on_sample_tables(spark, small_dir, query, sql):
    result = query(spark, small_dir)
    assert_same_rows(result, run_sql(sql, small_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in get_physical_plan(result)
    ]


@pytest.mark.parametrize(("query", "sql"), SQL_QUERIES)
def test_large_table_code_path_matches_sql_on_edge_cases(
    spark, odd_dir, as_if_large, query, sql
):
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))
