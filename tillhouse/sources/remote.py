"""Read tables from external systems using a locally declared schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.periods import Month, distinct_months, in_months, in_range
from tillhouse.operators.joins import union_all
from tillhouse.runtime.literals import sql_name
from tillhouse.warehouse import TableSpec
from tillhouse.warehouse.catalog import short_digest
from tillhouse.warehouse.staging import align_columns_by_position

# Dates on or after this one are sentinels for "never" and are excluded from month discovery.
_FAR_FUTURE_DATE = date(9999, 1, 1)

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class RemoteTable:
    """An external table that is readable through a Spark data source.

    ``options`` holds the connection details and credentials, and is excluded from ``repr``.
    ``slice_days`` applies to JDBC sources, which Spark would otherwise read in a single task: it
    partitions a read into date slices of at most that many days, each with its own connection.
    ``lanes`` holds predicates in the database's SQL dialect that split each slice into buckets.
    """

    data_source: str
    options: Mapping[str, str] = field(repr=False)
    slice_days: int | None = None
    lanes: tuple[str, ...] = ()

    @classmethod
    def jdbc(
        cls,
        url: str,
        table: str,
        user: str | None = None,
        password: str | None = None,
        slice_days: int = 4,
        lanes: int = 1,
        lane_by: str | None = None,
        **options: str,
    ) -> RemoteTable:
        """Create a JDBC-backed remote table.

        Date partitioning cannot split a skewed day or rows with a null date. To handle those, each
        slice is read over ``lanes`` connections, bucketed by ``lane_by`` modulo ``lanes``.
        ``lane_by`` is an integer expression in the database's SQL dialect, such as
        ``hashtext(check_nm || check_pos)``.
        """
        credentials = {
            name: value
            for name, value in [("user", user), ("password", password)]
            if value
        }
        # Without a fetch size, some JDBC drivers buffer an entire slice in memory.
        jdbc_options = {
            "url": url,
            "dbtable": table,
            "fetchsize": "10000",
            **credentials,
            **options,
        }
        return cls(
            "jdbc", jdbc_options, slice_days, _build_bucket_predicates(lanes, lane_by)
        )

    @classmethod
    def parquet(cls, path: str) -> RemoteTable:
        return cls("parquet", {"path": path})

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table, applying the declared column names by position. Filters are pushed down."""
        return self._read_where(spark, spec, self.lanes)

    def read_slices(
        self, spark: SparkSession, spec: TableSpec, slices: Mapping[str, Column]
    ) -> DataFrame:
        """Read the slices in parallel, one query each, and tag their rows with ``slice_name``."""
        df = self.read(spark, spec)
        return union_all(
            df.where(condition).withColumn("slice_name", lit(name))
            for name, condition in slices.items()
        )

    def read_months(
        self, spark: SparkSession, spec: TableSpec, column: str, months: Sequence[Month]
    ) -> DataFrame:
        """Read only the rows in the given months, pushing the filter down to the source."""
        if not self.slice_days:
            return self.read(spark, spec).where(in_months(column, months))
        date_col = self._date_column(spark, spec, column)
        slices = [
            date_col.between(start, end)
            for _, start, end in _runs(months, self.slice_days)
        ]
        return self._read_sliced(spark, spec, slices).where(in_months(column, months))

    def read_whole(
        self, spark: SparkSession, spec: TableSpec, column: str
    ) -> DataFrame:
        """Read all rows, partitioning on a date column over the months present in the source.

        With fixed bounds, all out-of-range rows would be read over a single connection.
        """
        if not self.slice_days:
            return self.read(spark, spec)
        date_col = self._date_column(spark, spec, column)
        bounds = [
            start
            for _, start, _ in _runs(self._months(spark, date_col), self.slice_days)
        ]
        slices = [
            date_col.between(start, end)
            for start, end in pairwise([None, *bounds, _FAR_FUTURE_DATE, None])
        ]
        return self._read_sliced(spark, spec, [*slices, f"{date_col.name} IS NULL"])

    def sql_relation(self, spark: SparkSession) -> str:
        """Return the table's Spark SQL identifier, which has no credentials and is safe to persist.

        A JDBC source is registered as a catalog, with its credentials in the session config. Every
        session must therefore call this before reading a persisted view over the table.
        """
        if self.data_source != "jdbc":
            return f"{self.data_source}.{sql_name(self.options['path'])}"
        catalog = (
            f"remote_{short_digest(self.options['url'] + self.options.get('user', ''))}"
        )
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for option in self.options.keys() - {"dbtable"}:
            spark.conf.set(
                f"spark.sql.catalog.{catalog}.{option}", str(self.options[option])
            )
        # The catalog quotes identifiers, but databases case-fold unquoted ones, so try each casing.
        table_name = self.options["dbtable"].replace('"', "")
        for candidate in (table_name, table_name.lower(), table_name.upper()):
            qualified_name = ".".join([catalog, *map(sql_name, candidate.split("."))])
            if spark.catalog.tableExists(qualified_name):
                return qualified_name
        raise LookupError(f"the database has no table {table_name}")

    def _read_sliced(
        self, spark: SparkSession, spec: TableSpec, slices: list[str]
    ) -> DataFrame:
        """Read a single JDBC relation with one connection per combination of slice and bucket."""
        predicates = [
            f"{date_slice} AND {bucket}"
            for date_slice in slices
            for bucket in self.lanes
        ]
        return self._read_where(spark, spec, predicates or slices)

    def _read_where(
        self, spark: SparkSession, spec: TableSpec, predicates: Sequence[str]
    ) -> DataFrame:
        if not predicates:
            return align_columns_by_position(self._load(spark), spec)
        properties = {name: str(value) for name, value in self.options.items()}
        url_and_table = properties.pop("url"), properties.pop("dbtable")
        df = spark.read.jdbc(
            *url_and_table, predicates=list(predicates), properties=properties
        )
        return align_columns_by_position(df, spec)

    def _date_column(
        self, spark: SparkSession, spec: TableSpec, column: str
    ) -> _DateColumn:
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        dialect = dialects.get(self.options["url"])
        remote_name = self._load(spark).columns[spec.names.index(column)]
        java_date = getattr(spark._jvm, "java.sql.Date")
        return _DateColumn(
            dialect.quoteIdentifier(remote_name),
            lambda day: dialect.compileValue(java_date.valueOf(day.isoformat())),
        )

    def _months(self, spark: SparkSession, date_col: _DateColumn) -> list[Month]:
        """Find the months that have rows by repeatedly querying for the next earliest date.

        An index can serve each ``MIN`` query, whereas listing distinct dates needs a full scan.
        """
        query = (
            f"SELECT MIN({date_col.name}) AS first_day FROM {self.options['dbtable']}"
        )
        months: list[Month] = []
        while True:
            predicate = date_col.between(
                months[-1].end if months else None, _FAR_FUTURE_DATE
            )
            min_date = self._load(
                spark, dbtable=f"({query} WHERE {predicate}) next_month"
            ).first()[0]
            if min_date is None:
                return months
            months.append(Month.of(min_date))

    def _load(self, spark: SparkSession, **overrides: str) -> DataFrame:
        return (
            spark.read.format(self.data_source)
            .options(**{**self.options, **overrides})
            .load()
        )


class _DateColumn(NamedTuple):
    """A quoted column name and a date literal formatter, both in the database's SQL dialect."""

    name: str
    literal: Callable[[date], str]

    def between(self, start: date | None, end: date | None) -> str:
        """Build a predicate for the half-open range ``[start, end)``. ``None`` means unbounded."""
        bounds = [(">=", start), ("<", end)]
        return " AND ".join(
            f"{self.name} {op} {self.literal(day)}" for op, day in bounds if day
        )


def build_date_slice_predicates(
    column: str, months: Sequence[Month], max_days: int = 31
) -> dict[str, Column]:
    """Build disjoint predicates covering all rows, splitting months into slices of up to ``max_days``.

    A full month is keyed by its period and a partial month by its start date. A gap between months
    belongs to the preceding slice. The ``below``, ``above`` and ``undated`` slices cover the rest.
    """
    names, starts, ends = zip(*_runs(months, max_days))
    bounds = pairwise([*starts, ends[-1]])
    date_col = col(column)
    return {
        **{
            name: in_range(column, start, end)
            for name, (start, end) in zip(names, bounds)
        },
        "below": date_col < starts[0],
        "above": date_col >= ends[-1],
        "undated": date_col.isNull(),
    }


def _build_bucket_predicates(lanes: int, lane_by: str | None) -> tuple[str, ...]:
    """Build disjoint modulo predicates covering all rows, even if ``lane_by`` is negative or null."""
    if lanes == 1:
        return ()
    if lanes < 1 or not lane_by:
        raise ValueError(
            "lanes must be a positive number, and lane_by must say how to fill them"
        )
    return tuple(
        f"COALESCE(ABS(MOD({lane_by}, {lanes})), 0) = {bucket}"
        for bucket in range(lanes)
    )


def _runs(months: Sequence[Month], max_days: int) -> Iterator[tuple[str, date, date]]:
    for month in distinct_months(months):
        for offset in range(0, (month.end - month.start).days, max_days):
            start = month.start + timedelta(offset)
            end = min(start + timedelta(max_days), month.end)
            is_full_month = (start, end) == (month.start, month.end)
            yield str(month) if is_full_month else f"{start:%Y%m%d}", start, end
