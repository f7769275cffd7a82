"""TOML configuration for the CLI, defining the warehouse location and its data sources."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.plans.steps import TableSources
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import Warehouse


class Config:
    """A ``[warehouse]`` table, and a ``[facts.<name>]`` or ``[dimensions.<name>]`` per source.

    A fact is a ``parquet`` path, or a JDBC ``url`` and ``table``. Its password is never in the
    file: ``password_variable`` names the environment variable that holds it. ``[remote]`` is
    another warehouse to serve dashboards from: a ``parquet`` folder, or a ``url`` and ``schema``.
    """

    def __init__(self, path: str):
        self._settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))

    @property
    def has_database(self) -> bool:
        """Whether a database name is configured for exposing the warehouse to SQL users."""
        return "database" in self._settings["warehouse"]

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, **self._settings["warehouse"])

    def fact(self, name: str) -> RemoteTable:
        return _build_remote_table(self._settings["facts"][name])

    def dimension(self, name: str) -> CsvFiles:
        return CsvFiles(**self._settings["dimensions"][name])

    def remote(self, name: str) -> RemoteTable:
        """Return the named table in the remote warehouse."""
        settings = dict(self._settings["remote"])
        if "parquet" in settings:
            return RemoteTable.parquet(f"{settings['parquet']}/{name}.parquet")
        schema = settings.pop("schema", None)
        return _build_remote_table(
            {**settings, "table": f"{schema}.{name}" if schema else name}
        )

    def sources(self) -> TableSources:
        return TableSources(
            {name: self.fact(name) for name in self._settings.get("facts", {})},
            {
                name: self.dimension(name)
                for name in self._settings.get("dimensions", {})
            },
        )


def _build_remote_table(settings: Mapping[str, Any]) -> RemoteTable:
    if "parquet" in settings:
        return RemoteTable.parquet(settings["parquet"])
    options = dict(settings)
    if env_var := options.pop("password_variable", None):
        options["password"] = os.environ[env_var]
    return RemoteTable.jdbc(**options)
