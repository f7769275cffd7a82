"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} extra rows such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        assert result.dtypes == [
            (name, _SPARK_TYPES.get(data_type, data_type))
            for name, data_type in zip(expected.columns, types)
        ]
        assert_same_rows(result, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
