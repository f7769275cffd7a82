"""Intermediate results on shared storage, where they outlive any executor."""

from __future__ import annotations

import functools
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.files import (
    SPLITTABLE_PARQUET_OPTIONS,
    Folder,
    generate_unique_name,
)
from tillhouse.runtime.memory import release_memory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names for intermediate data.

    Only a session that runs in a single process may fall back on the machine's temporary folder.
    """
    context = spark.sparkContext
    configured = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder, for data that lasts as long as its scope.

    Outside any :func:`scratch_scope`, that is as long as the application.
    """
    return f"{_SCOPE.get() or _get_application_folder(spark)}/{generate_unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of a block, all scratch data that was written during it."""
    scratch = Folder(spark, _get_application_folder(spark))
    with scratch.new_subfolder("scope", keep=False) as name:
        outer = _SCOPE.set(scratch / name)
        try:
            yield
        finally:
            _SCOPE.reset(outer)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job on a DataFrame write its result down, and free the tables and memory it used."""

    @functools.wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        rows = next(
            given for given in (*args, *kwargs.values()) if isinstance(given, DataFrame)
        )
        path = new_scratch_path(rows.sparkSession, job.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            result = write_and_read_back(job(*args, **kwargs), path)
        release_memory(rows.sparkSession)
        return result

    return run


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once and return them as a written table.

    This cuts the lineage, fixes anything that depends on task layout, and gives the optimizer a
    measured size to choose later joins by.
    """
    return write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """:func:`materialize` for the length of a block, so that an endless job leaves no litter."""
    with scratch_scope(rows.sparkSession):
        yield materialize(rows, label)


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder as Parquet, and return them as read from there."""
    rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    application = spark.sparkContext.applicationId
    shared = get_shared_folder(spark)
    if (application, shared) not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[application, shared] = Folder(
            spark, shared
        ).new_temporary_subfolder("tillhouse")
    return _APPLICATION_FOLDERS[application, shared]
