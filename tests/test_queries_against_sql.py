"""Check that each query with reference DuckDB SQL returns the same columns and rows as that SQL."""

from __future__ import annotations

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tests.comparing import assert_matches_sql

PACKAGES = (
    "analytics",
    "audit",
    "functions",
    "loads",
    "marts",
    "plans",
    "quality",
    "reports",
    "sources",
    "warehouse",
)


def discover_queries_with_sql():
    for package in PACKAGES:
        sql_module = import_module(f"tillhouse.{package}.duckdb_sql")
        for name, query in getmembers(
            import_module(f"tillhouse.{package}.queries"), isfunction
        ):
            if sql := getattr(sql_module, name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
