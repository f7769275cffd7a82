"""Warehouse tables. Each write is staged in a new folder, validated, and published atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import filterfalse
from typing import TYPE_CHECKING, Any, NamedTuple

from pyspark.sql import DataFrame

from tillhouse.runtime.literals import create_local_df, sql_name
from tillhouse.warehouse.constraints import require_new_keys
from tillhouse.warehouse.errors import ConcurrentChange
from tillhouse.warehouse.names import parse_partition_name
from tillhouse.warehouse.partitioning import Range
from tillhouse.warehouse.releases import Release
from tillhouse.warehouse.spec import TableSpec
from tillhouse.warehouse.staging import align_columns_by_position, validate_and_write

if TYPE_CHECKING:
    from tillhouse.warehouse.warehouse import Warehouse

logger = logging.getLogger(__name__)


class BatchId(NamedTuple):
    """Identifies a batch by source and batch number. Batches may arrive out of order."""

    source: str
    number: int

    def is_in(self, release: Release) -> bool:
        return any(start <= self.number <= end for start, end in self._runs(release))

    def noted_in(self, release: Release) -> dict[str, list[list[int]]]:
        """Return the source's applied batches plus this one, as inclusive [start, end] ranges."""
        ranges: list[list[int]] = []
        for start, end in sorted([*self._runs(release), [self.number, self.number]]):
            if ranges and start == ranges[-1][1] + 1:
                ranges[-1][1] = end
            else:
                ranges.append([start, end])
        return {self.source: ranges}

    def _runs(self, release: Release) -> list[list[int]]:
        return release.marks.get(self.source, [])


class StagedLoad(NamedTuple):
    """A load that is written and validated, but not visible to readers until it is published."""

    table: Table
    row_count: int
    change: Callable[[Release], Release]
    based_on: int | None

    def publish(self) -> int:
        self.table.publish(self.change, self.based_on)
        logger.info("published %d rows to %s", self.row_count, self.table.name)
        return self.row_count


class Table:
    """A named set of Parquet folders that share a table spec.

    Published files are immutable, so a DataFrame read from a table is a consistent snapshot, and
    a job can safely write to a table it reads from.

    A write derived from the table's own rows should pass the :attr:`version` it read as
    ``based_on``. A conflict then raises :class:`ConcurrentChange` instead of causing a lost update.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name

    def exists(self) -> bool:
        return self.warehouse.releases.latest(self.name).spec is not None

    def release(self) -> Release:
        """Return the latest published release."""
        release = self.warehouse.releases.latest(self.name)
        if release.spec is None:
            raise LookupError(f"there is no table {self.name}")
        return release

    @property
    def spec(self) -> TableSpec:
        return self.release().spec

    @property
    def version(self) -> int:
        return self.release().number

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in any others."""
        release = self.release()
        df = self._scan(release.spec, release.folders_of(partitions))
        return df.drop(*release.spec.placement_columns)

    def read_placed(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``part_id`` and ``segment`` columns, if any."""
        release = self.release()
        return self._scan(release.spec, release.folders_of(partitions))

    def read_covering(self, ranges: Iterable[Range]) -> DataFrame:
        """Read all rows from the partitions that may contain values in the given ranges."""
        release = self.release()
        df = self._scan(release.spec, release.folders_covering(ranges))
        return df.drop(*release.spec.placement_columns)

    def read_bucketed(self) -> DataFrame:
        """Like :meth:`read`, but through the catalog so that Spark can use bucketing metadata."""
        return self.warehouse.read_view(self.name).drop(*self.spec.placement_columns)

    def count(self) -> int:
        return self.read().count() if self.release().folders else 0

    def append(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        marks: Mapping[str, Any] | None = None,
        based_on: int | None = None,
    ) -> int:
        """Append rows by position into all columns, or only ``columns``; return the row count."""
        release = self.release()
        aligned_df = align_columns_by_position(df, release.spec, columns)
        return self._stage(
            aligned_df, release, marks=marks, based_on=based_on
        ).publish()

    def has_batch(self, batch: BatchId) -> bool:
        return batch.is_in(self.release())

    def append_once(self, df: DataFrame, batch: BatchId) -> int:
        """Append a batch unless it has already been applied, making retries idempotent."""
        release = self.release()
        if batch.is_in(release):
            return 0
        aligned_df = align_columns_by_position(df, release.spec)
        return self._stage(aligned_df, release, batch=batch).publish()

    def append_values(
        self, values: Iterable[Sequence], columns: Sequence[str] | None = None
    ) -> int:
        """Append a small number of literal rows."""
        input_spec = self.spec.columns(*columns) if columns else self.spec
        return self.append(
            create_local_df(self.spark, values, input_spec.ddl).coalesce(1), columns
        )

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None, **options: Any
    ) -> int:
        """Overwrite the table, or only the given partitions, and return the row count.

        Calls :meth:`stage_overwrite` with ``options`` and publishes the result immediately.
        """
        return self.stage_overwrite(df, partitions, **options).publish()

    def stage_overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        spec: TableSpec | None = None,
        marks: Mapping[str, Any] | None = None,
        batch: BatchId | None = None,
        based_on: int | None = None,
        verify: Callable[[], None] | None = None,
    ) -> StagedLoad:
        """Write and validate replacement data, returning a staged load for the caller to publish.

        A listed partition that receives no rows is emptied, and a row outside the listed
        partitions fails the load. A new ``spec`` and the ``batch`` ID are committed atomically
        with the data. ``verify`` is called after the write and can reject the load by raising.
        """
        release = self.release()
        spec = spec or release.spec
        if partitions is not None and not spec.partitioning:
            raise ValueError(f"{self.name} has no partitions")
        return self._stage(
            align_columns_by_position(df, spec),
            release,
            spec=spec,
            partitions=partitions,
            replaces=lambda folder: partitions is None
            or parse_partition_name(folder) in partitions,
            marks=marks,
            batch=batch,
            based_on=based_on,
            verify=verify,
        )

    def rearrange(
        self,
        repartition: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> int:
        """Rewrite the existing rows after applying ``repartition``, and return the row count.

        Concurrent appends are preserved, so this can run alongside a streaming writer.
        """
        release = self.release()
        folders = set(release.folders_of(partitions))
        if not folders:
            return 0
        df = repartition(self._scan(release.spec, sorted(folders)))
        return self._stage(
            df.selectExpr(*map(sql_name, release.spec.names)),
            release,
            partitions=partitions,
            replaces=lambda folder: folder in folders,
            clashes=lambda current: not folders.issubset(current.folders),
        ).publish()

    def truncate(self) -> None:
        """Remove all rows and clear the checkpoint metadata (``marks``), keeping the spec."""
        self.release()
        self.publish(lambda current: Release(spec=current.spec))

    def add_primary_key(self, key: Sequence[str]) -> None:
        """Add a primary key that is enforced on future writes. Existing rows are not validated."""
        release = self.release()
        new_spec = release.spec.having(primary_key=tuple(key))
        self.publish(lambda current: replace(current, spec=new_spec), release.number)

    def publish(
        self, update: Callable[[Release], Release], based_on: int | None = None
    ) -> None:
        """Commit a metadata update to the table without writing any data."""
        self.warehouse.publish(self.name, update, based_on)

    def _stage(
        self,
        df: DataFrame,
        base_release: Release,
        *,
        spec: TableSpec | None = None,
        partitions: Collection[str] | None = None,
        replaces: Callable[[str], bool] = lambda folder: False,
        marks: Mapping[str, Any] | None = None,
        batch: BatchId | None = None,
        based_on: int | None = None,
        clashes: Callable[[Release], bool] = lambda current: False,
        verify: Callable[[], None] | None = None,
    ) -> StagedLoad:
        """Stage rows that, once published, replace the folders matching ``replaces``.

        Publishing fails if ``clashes`` detects a conflict, the spec has changed since
        ``base_release``, the batch has already been applied, or the table would retain rows that
        were not included in the primary key check.
        """
        spec, root = spec or base_release.spec, self.warehouse.folder
        base_folders = list(filterfalse(replaces, base_release.folders))
        with root.new_subfolder(f"{self.name}/load") as load_dir:
            row_count = validate_and_write(
                df, spec, root / load_dir, self.warehouse.catalog, partitions
            )
            if verify:
                verify()
            partition_glob = "".join(
                f"/{column}=*" for column in spec.placement_columns
            )
            staged = root.glob(load_dir + partition_glob) if row_count else []
            if spec.primary_key:
                require_new_keys(
                    self._scan(spec, staged),
                    self._scan(spec, base_folders),
                    spec.primary_key,
                )

        def build_release(current: Release) -> Release:
            retained_folders = list(filterfalse(replaces, current.folders))
            has_unchecked_keys = spec.primary_key and not set(
                retained_folders
            ).issubset(base_folders)
            is_replay = batch and batch.is_in(current)
            if (
                current.spec != base_release.spec
                or has_unchecked_keys
                or is_replay
                or clashes(current)
            ):
                raise ConcurrentChange(f"{self.name} changed during the load")
            new_marks = {
                **current.marks,
                **(marks or {}),
                **(batch.noted_in(current) if batch else {}),
            }
            return Release(
                spec=spec, folders=(*retained_folders, *staged), marks=new_marks
            )

        return StagedLoad(self, row_count, build_release, based_on)

    def _scan(self, spec: TableSpec, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], spec.stored_ddl)
        root = self.warehouse.folder
        reader = self.spark.read.schema(spec.stored_ddl)
        if spec.placement_columns:
            # A table's partitions are spread across multiple load folders.
            reader = reader.options(
                basePath=root.path, ignoreInvalidPartitionPaths=True
            )
        df = reader.parquet(*(root / folder for folder in folders))
        return df.selectExpr(*map(sql_name, [*spec.names, *spec.placement_columns]))
