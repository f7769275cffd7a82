"""Query remote tables in place through views with local names and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import INTEGER_TYPES, parse_integer_expr
from tillhouse.runtime.literals import sql_name
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import TableSpec


class Federation:
    """Registers remote tables as views. No data is copied, so reads reflect the current source."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def expose(self, name: str, source: RemoteTable, spec: TableSpec) -> DataFrame:
        """Register a remote table as a temporary view, accessible via :meth:`table` and SQL."""
        if source.data_source == "jdbc":
            # JDBC re-queries on every read anyway, and a DataFrame view keeps parallel bucket reads.
            cast_to_schema(
                source.read(self._spark, spec), spec
            ).createOrReplaceTempView(sql_name(name))
        else:
            query = build_view_sql(self._spark, source, spec)
            self._spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {sql_name(name)} AS {query}"
            )
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self._spark.table(sql_name(name))


def build_view_sql(spark: SparkSession, source: RemoteTable, spec: TableSpec) -> str:
    """Build a view query that maps a remote table's columns to the declared schema by position.

    Spark re-resolves a view's SQL on each read, so a file-based source picks up file changes.
    """
    columns = ", ".join(_build_cast_expressions(source.read(spark, spec), spec))
    names = ", ".join(map(sql_name, spec.names))
    return f"SELECT {columns} FROM {source.sql_relation(spark)} AS remote({names})"


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types. Values that cannot be cast become null."""
    return df.selectExpr(*_build_cast_expressions(df, spec))


def _build_cast_expressions(df: DataFrame, spec: TableSpec) -> list[str]:
    source_types, expressions = dict(df.dtypes), []
    for field in spec.fields:
        name = sql_name(field.name)
        if source_types[field.name] == field.data_type:
            expressions.append(name)
        elif source_types[field.name] == "string" and field.data_type in INTEGER_TYPES:
            expressions.append(f"{parse_integer_expr(name, field.data_type)} AS {name}")
        else:
            expressions.append(f"try_cast({name} AS {field.data_type}) AS {name}")
    return expressions
