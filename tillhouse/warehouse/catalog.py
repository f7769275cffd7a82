"""Expose the warehouse to SQL users as a database of tables and views in the Spark catalog."""

from __future__ import annotations

import hashlib
import re
import threading

from pyspark.sql import DataFrameWriter, SparkSession

from tillhouse.runtime.files import generate_unique_name
from tillhouse.runtime.literals import sql_name, sql_value
from tillhouse.warehouse.names import PLACEHOLDER_PATTERN
from tillhouse.warehouse.partitioning import RangePartitioning
from tillhouse.warehouse.releases import Release, Releases

# Partition column that identifies a load folder. A Hive metastore cannot filter on a leading "_".
FOLDER_ID = "load_folder_id"

_FUNCTION_PLACEHOLDER_PATTERN = re.compile(rf"{PLACEHOLDER_PATTERN.pattern}(?=\()")

_CATALOG_LOCK = threading.RLock()


def short_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


class Catalog:
    """Keeps one catalog database in sync with a warehouse's published releases.

    A registered table is a view over an external table whose partitions are the folders of all
    its loads. The view selects the published folders and is updated by a single ``ALTER VIEW``, so
    a query never sees a missing table or a mix of two loads.

    Spark can only prune these partitions by name, so a date-partitioned table also gets a table
    function that takes an inclusive date range and selects the matching partitions.
    """

    def __init__(self, spark: SparkSession, releases: Releases, database: str):
        self._spark = spark
        self._releases = releases
        self._warehouse = releases.folder
        self._shown: dict[str, Release] = {}
        self.database = database

    def qualified(self, name: str) -> str:
        return f"{sql_name(self.database)}.{sql_name(name)}"

    def has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.qualified(name))

    def register(self, name: str) -> str:
        """Register a table or view in the catalog and return its qualified name."""
        with _CATALOG_LOCK:
            # Another application may publish concurrently; loop until the latest release is synced.
            while (release := self._releases.latest(name)) != self._shown.get(name):
                self._show(name, release)
                self._shown[name] = release
            if release.query:
                self.resolve(release.query)
        return self.qualified(name)

    def resolve(self, query: str) -> str:
        """Register each ``{name}`` placeholder in a query and replace it with its catalog name."""
        query = _FUNCTION_PLACEHOLDER_PATTERN.sub(
            lambda match: self._session_function(match[1]), query
        )
        return PLACEHOLDER_PATTERN.sub(lambda match: self.register(match[1]), query)

    def follow(self, name: str) -> None:
        """Refresh the catalog entry of a table or view after a change, if it is registered."""
        with _CATALOG_LOCK:
            if self.has(name):
                self.register(name)

    def write_through_table(self, writer: DataFrameWriter, path: str) -> None:
        """Write Parquet to a new folder via a staging table, as Spark requires for bucketed files.

        The table is external, so dropping it afterwards keeps the files.
        """
        self._create_database()
        staging_table = self.qualified(generate_unique_name("staging"))
        writer.saveAsTable(staging_table, format="parquet", path=path)
        self._spark.sql(f"DROP TABLE {staging_table}")

    def _show(self, name: str, release: Release) -> None:
        if not release.spec and not release.query:
            if self.has(name):
                self._spark.sql(f"DROP FUNCTION IF EXISTS {self.qualified(name)}")
                self._spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
            return
        self._create_database()
        query = (
            self.resolve(release.query)
            if release.query
            else self._published_sql(name, release)
        )
        # CREATE OR REPLACE is not atomic: the view would briefly be missing.
        command = "ALTER" if self.has(name) else "CREATE"
        self._spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")
        is_new_spec = name not in self._shown or self._shown[name].spec != release.spec
        if is_new_spec and (function_sql := self._date_function_sql(name, release)):
            self._spark.sql(
                f"CREATE OR REPLACE FUNCTION {self.qualified(name)}{function_sql}"
            )

    def _session_function(self, name: str) -> str:
        """Create a temporary copy of a table's date-range function and return its name.

        This is needed because a table function call cannot be qualified with a database.
        """
        self.register(name)
        if not (
            function_sql := self._date_function_sql(name, self._releases.latest(name))
        ):
            raise ValueError(f"{name} is not partitioned by date")
        temp_name = f"{name}_{short_digest(self.database)}"
        self._spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {temp_name}{function_sql}"
        )
        return temp_name

    def _date_function_sql(self, name: str, release: Release) -> str | None:
        """Return the signature and body of a table's date-range function, if it has one."""
        partitioning = release.spec and release.spec.partitioning
        if (
            not isinstance(partitioning, RangePartitioning)
            or not partitioning.is_by_date
        ):
            return None
        date_column = sql_name(partitioning.column)
        return (
            f"(_first DATE, _last DATE) RETURNS TABLE RETURN SELECT * FROM {self.qualified(name)} "
            f"WHERE {date_column} >= _first AND {date_column} <= _last AND {partitioning.covering_sql('_first', '_last')}"
        )

    def _create_database(self) -> None:
        if not self._spark.catalog.databaseExists(sql_name(self.database)):
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {sql_name(self.database)} "
                f"LOCATION {sql_value(self._warehouse / '_catalog')}"
            )

    def _published_sql(self, table_name: str, release: Release) -> str:
        """Add a release's folders to the external table and return the query that selects them."""
        spec = release.spec
        key_sql = ", ".join(map(sql_name, spec.primary_key))
        bucket_clause = (
            f"CLUSTERED BY ({key_sql}) INTO {spec.buckets} BUCKETS"
            if spec.buckets
            else ""
        )
        loads_name = (
            f"{table_name}__loads_{short_digest(spec.stored_ddl + bucket_clause)}"
        )
        loads_table = self.qualified(loads_name)
        if not self.has(loads_name):
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {loads_table} ({spec.stored_ddl}, {FOLDER_ID} string) "
                f"USING parquet PARTITIONED BY ({', '.join([*spec.placement_columns, FOLDER_ID])}) "
                f"{bucket_clause} LOCATION {sql_value(self._warehouse / table_name)}"
            )
        published_filter = "false"
        if release.folders:
            partition_clauses = " ".join(
                self._partition_clause(release, folder) for folder in release.folders
            )
            self._spark.sql(
                f"ALTER TABLE {loads_table} ADD IF NOT EXISTS {partition_clauses}"
            )
            folder_ids = ", ".join(
                sql_value(short_digest(folder)) for folder in release.folders
            )
            published_filter = f"{FOLDER_ID} IN ({folder_ids})"
        return (
            f"SELECT * EXCEPT ({FOLDER_ID}) FROM {loads_table} WHERE {published_filter}"
        )

    def _partition_clause(self, release: Release, folder: str) -> str:
        path_values = dict(part.split("=") for part in folder.split("/") if "=" in part)
        values = {
            column: path_values[column] for column in release.spec.placement_columns
        }
        values[FOLDER_ID] = short_digest(folder)
        partition_spec = ", ".join(
            f"{column} = {sql_value(value)}" for column, value in values.items()
        )
        return f"PARTITION ({partition_spec}) LOCATION {sql_value(self._warehouse / folder)}"
