"""A set of tables and views in one folder on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.runtime.tally import RowCountObserver
from tillhouse.warehouse.catalog import Catalog, short_digest
from tillhouse.warehouse.names import PLACEHOLDER_PATTERN, PART_ID, validate_sql_name
from tillhouse.warehouse.partitioning import ListPartitioning, ValueList
from tillhouse.warehouse.releases import Release, Releases
from tillhouse.warehouse.spec import Field, TableSpec
from tillhouse.warehouse.staging import validate_and_write
from tillhouse.warehouse.table import Table


class Warehouse:
    """Manages the tables at a location. All state is persisted, so any session can open them.

    ``database`` is the catalog database used for SQL access. It defaults to a name derived from
    the location.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.path
        database = database or f"tillhouse_{short_digest(self.location)}"
        self.releases = Releases(self.folder)
        self.catalog = Catalog(spark, self.releases, database)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        validate_sql_name(name)
        return Table(self, name)

    def table_names(self) -> list[str]:
        return [
            name for name in self.releases.names() if self.releases.latest(name).spec
        ]

    def view_names(self) -> list[str]:
        return [
            name for name in self.releases.names() if self.releases.latest(name).query
        ]

    def create_table(self, name: str, spec: TableSpec) -> Table:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if self.releases.latest(name).query:
            raise ValueError(f"{name} is a view")
        self.publish(
            name, lambda current: current if current.spec else Release(spec=spec)
        )
        return self.table(name)

    def create_table_like(self, name: str, source: Table) -> Table:
        """Create an empty table with the schema, constraints and layout of ``source``."""
        return self.create_table(name, source.spec)

    def store(self, name: str, spec: TableSpec, df: DataFrame) -> Table:
        """Overwrite a table with ``df``, creating the table first if it does not exist."""
        table = self.create_table(name, spec)
        table.overwrite(df)
        return table

    def store_split(
        self,
        table_names: Mapping[str, str],
        spec: TableSpec,
        df: DataFrame,
        split_column: str,
        marks: Mapping[str, dict[str, Any]] | None = None,
    ) -> dict[str, int]:
        """Overwrite several tables that share a spec in one pass, and return their row counts.

        ``table_names`` maps each value of the string column ``split_column`` to its target table.
        The rows are written once, partitioned into one folder per table, and each table then
        publishes its own folder and ``marks``.
        """
        if spec.placement_columns or spec.sort_key or spec.primary_key:
            raise ValueError("only tables without a layout or a key can share a write")
        if not table_names:
            return {}
        routes = tuple(ValueList(name, (value,)) for value, name in table_names.items())
        write_spec = spec.with_fields(Field(split_column, "string"))
        write_spec = write_spec.having(
            partitioning=ListPartitioning(split_column, routes, default=None)
        )
        observer = RowCountObserver(
            {route.name: route.holds_sql(split_column) for route in routes}
        )
        with self.folder.new_subfolder(f"{routes[0].name}/load") as load_dir:
            observed_df = observer.watch(df.select(*write_spec.names))
            validate_and_write(
                observed_df, write_spec, self.folder / load_dir, self.catalog
            )
        counts = observer.counts()
        for name, count in counts.items():
            folders = (f"{load_dir}/{PART_ID}={name}",) if count else ()
            table_marks = marks[name] if marks else {}
            self._replace(name, Release(spec=spec, folders=folders, marks=table_marks))
        return counts

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view. Its SQL references warehouse tables and views as ``{name}``.

        The view automatically reflects later loads of those tables. A query that Spark cannot
        resolve is rejected before anything changes.
        """
        if self.releases.latest(name).spec:
            raise ValueError(f"{name} is a table")
        self._require_sources(name, query)
        self.sql(query)
        self._replace(name, Release(query=query))
        self.catalog.register(name)

    def drop(self, name: str) -> None:
        """Drop a table or view if it exists."""
        self._replace(name, Release())

    def register_all(self) -> None:
        """Register every table and view in ``catalog.database`` for SQL access."""
        for name in [*self.table_names(), *self.view_names()]:
            self.catalog.register(name)

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run a query that references tables and views in braces, as in ``FROM {prices}``.

        A date-partitioned table is also a table-valued function over an inclusive date range:
        ``FROM {receipt_lines}(:first, :last)`` prunes partitions outside that range.
        """
        return self.spark.sql(self.catalog.resolve(query), args=parameters or None)

    def read_view(self, name: str) -> DataFrame:
        return self.spark.table(self.catalog.register(name))

    def publish(
        self,
        name: str,
        update: Callable[[Release], Release],
        based_on: int | None = None,
    ) -> None:
        """Commit a metadata update for a table or view to storage, then sync the catalog."""
        if self.releases.update(name, update, based_on):
            self.catalog.follow(name)

    def unpublished_folders(self) -> list[str]:
        """Return the data paths that no table references: replaced, dropped or still being written.

        Jobs never delete published data, because a running query may still be reading it. A
        retention policy can remove these folders once their age exceeds the longest job runtime.
        """
        releases = map(self.releases.latest, self.table_names())
        active_folders = {
            folder for release in releases for folder in release.folders_in_use()
        }
        unreferenced = []
        pending = self.folder.glob("[a-z]*/load_*")
        while pending:
            folder = pending.pop()
            if any(leaf.startswith(f"{folder}/") for leaf in active_folders):
                pending.extend(self.folder.glob(f"{folder}/*=*"))
            elif folder not in active_folders:
                unreferenced.append(self.folder / folder)
        return sorted(unreferenced)

    def _require_sources(self, view_name: str, query: str) -> None:
        """Raise if the query depends, even transitively, on a missing table or the view itself."""
        for name in PLACEHOLDER_PATTERN.findall(query):
            release = self.releases.latest(name)
            if name == view_name or not (release.spec or release.query):
                raise LookupError(f"there is no table {name} for {view_name} to read")
            self._require_sources(view_name, release.query or "")

    def _replace(self, name: str, release: Release) -> None:
        self.publish(name, lambda current: release)
