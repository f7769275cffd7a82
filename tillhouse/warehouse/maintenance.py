"""Jobs that list, split, exchange and compact the partitions of a stored table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import replace
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, concat_ws, create_map, lit, pmod

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import Month, find_months_with_data
from tillhouse.operators.copies import with_stable_id
from tillhouse.runtime.files import MAX_ROWS_PER_FILE
from tillhouse.runtime.literals import create_local_df
from tillhouse.runtime.tasks import small_tasks
from tillhouse.warehouse.constraints import require_new_keys
from tillhouse.warehouse.errors import LoadRefused
from tillhouse.warehouse.names import PART_ID, parse_partition_name
from tillhouse.warehouse.partitioning import (
    DeclaredPartitioning,
    Range,
    RangePartitioning,
)
from tillhouse.warehouse.releases import EXCHANGE, Release
from tillhouse.warehouse.staging import OUT_OF_BOUNDS_ERROR
from tillhouse.warehouse.table import Table


def list_partitions(table: Table, **sum_columns: str) -> DataFrame:
    """Return the bounds and statistics of each declared partition, including empty ones.

    ``min_value`` and ``max_value`` refer to the partitioning column. Each keyword argument adds a
    column with the sum of the named source column, such as ``total_qty="quantity"``.
    """
    spec = table.spec
    partitioning = spec.partitioning
    if not isinstance(partitioning, DeclaredPartitioning):
        raise ValueError(f"{table.name} has no declared partitions")
    bounds = {
        p.name: (p.start, p.end)
        for p in partitioning.partitions
        if isinstance(p, Range)
    }
    bound_type = spec.fields[spec.names.index(partitioning.column)].data_type
    partitions_df = create_local_df(
        table.spark,
        [(name, *bounds.get(name, (None, None))) for name in partitioning.names],
        f"{PART_ID} string, range_start {bound_type}, range_end {bound_type}",
    )
    stats_df = (
        table.read_placed()
        .groupBy(PART_ID)
        .agg(
            F.count("*").alias("row_count"),
            F.min(partitioning.column).alias("min_value"),
            F.max(partitioning.column).alias("max_value"),
            *(sum_or_zero(column).alias(name) for name, column in sum_columns.items()),
        )
    )
    return partitions_df.join(stats_df, PART_ID, "left").fillna(
        0, ["row_count", *sum_columns]
    )


def split_default(table: Table, *new_ranges: Range) -> None:
    """Add range partitions and move their rows out of the default partition.

    Only the default partition is rewritten. The new bounds and the moved rows are published
    atomically, and a range that overlaps an existing one is rejected.
    """
    release = table.release()
    partitioning = _require_range_partitioning_with_default(table)
    table.overwrite(
        table.read([partitioning.default]),
        [partitioning.default, *(partition.name for partition in new_ranges)],
        spec=release.spec.having(partitioning=partitioning.with_ranges(new_ranges)),
        based_on=release.number,
    )


def split_months_from_default(table: Table, min_days: int) -> list[Month]:
    """Split qualifying months out of the default partition and return them.

    A month qualifies once it has rows on at least ``min_days`` distinct days, so a mistyped date
    does not create a partition.
    """
    partitioning = _require_range_partitioning_with_default(table)
    months = find_months_with_data(
        table.read([partitioning.default]), partitioning.column, min_days
    )
    if months:
        split_default(table, *map(Range.of_month, months))
    return months


def exchange_partition(table: Table, partition: str, staging_table: Table) -> None:
    """Swap the contents of a partition and a staging table with the same spec, without copying.

    The staging table partitions and validates rows exactly as the target does, so any row it holds
    in another partition is out of bounds. If there are any, :class:`LoadRefused` reports the count
    and nothing changes. The target is published first, with a marker listing the outgoing folders,
    so its readers see either the old partition or the new one. Rerunning an interrupted exchange
    completes it.
    """
    if _finish_exchange(table) == (partition, staging_table.name):
        return
    target_release = table.release()
    staging_release = staging_table.release()
    partitioning = target_release.spec.partitioning
    if (
        not isinstance(partitioning, DeclaredPartitioning)
        or partition not in partitioning.names
    ):
        raise ValueError(f"{table.name} has no partition {partition}")
    is_sibling_table = (
        staging_table.warehouse.location == table.warehouse.location
        and staging_table.name != table.name
    )
    if not is_sibling_table or staging_release.spec != target_release.spec:
        raise ValueError(f"{staging_table.name} is not a twin of {table.name}")

    other_partitions = [name for name in partitioning.names if name != partition]
    if out_of_bounds_count := staging_table.read(other_partitions).count():
        raise LoadRefused({OUT_OF_BOUNDS_ERROR: out_of_bounds_count})
    if target_release.spec.primary_key:
        require_new_keys(
            staging_table.read(),
            table.read(other_partitions),
            target_release.spec.primary_key,
        )

    outgoing_folders = tuple(
        folder
        for folder in target_release.folders
        if parse_partition_name(folder) == partition
    )
    new_folders = (
        *(
            folder
            for folder in target_release.folders
            if folder not in outgoing_folders
        ),
        *staging_release.folders,
    )
    exchange = dict(
        partition=partition,
        stage=staging_table.name,
        arrived=staging_release.folders,
        leaving=outgoing_folders,
    )
    marks = {**target_release.marks, EXCHANGE: exchange}
    table.publish(
        lambda release: replace(release, folders=new_folders, marks=marks),
        target_release.number,
    )
    _finish_exchange(table)


def _finish_exchange(table: Table) -> tuple[str, str] | None:
    """Complete a pending exchange by assigning the outgoing folders to the staging table.

    Returns the partition and staging table names, or ``None`` if no exchange is pending.
    """
    exchange = table.release().marks.get(EXCHANGE)
    if not exchange:
        return None

    def swap_staging_folders(release: Release) -> Release:
        exchanged_folders = {*exchange["arrived"], *exchange["leaving"]}
        folders = (
            *(folder for folder in release.folders if folder not in exchanged_folders),
            *exchange["leaving"],
        )
        return replace(release, spec=release.spec or table.spec, folders=folders)

    table.warehouse.table(exchange["stage"]).publish(swap_staging_folders)
    table.publish(lambda release: release.without_mark(EXCHANGE))
    return exchange["partition"], exchange["stage"]


def find_fragmented_partitions(table: Table, min_loads: int = 2) -> list[str]:
    """Return the partitions whose rows span the folders of at least ``min_loads`` loads."""
    partition_loads = {
        (parse_partition_name(f), f.split(f"/{PART_ID}=")[0])
        for f in table.release().folders
    }
    load_counts = Counter(partition for partition, _ in partition_loads if partition)
    return sorted(
        partition for partition, count in load_counts.items() if count >= min_loads
    )


def compact(
    table: Table,
    partitions: Collection[str] | None = None,
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> int:
    """Compact the small files created by appends into fewer, larger files.

    A small partition becomes one file, and a large one is split into evenly sized files that are
    written in parallel. Returns the number of rows rewritten.
    """
    partition_key = concat_ws("/", *table.spec.placement_columns)

    def lookup_by_partition(entries: Iterable[tuple[str, int]]) -> Column:
        return create_map(*map(lit, chain(*entries)))[partition_key]

    def repartition_by_file(df: DataFrame) -> DataFrame:
        file_counts = dict(
            df.groupBy(partition_key).agg(ceil(F.count("*") / rows_per_file)).collect()
        )
        # Use consecutive file IDs: hash partitioning would give some tasks several files, some none.
        file_id = lookup_by_partition(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        if max(file_counts.values()) > 1:
            df = with_stable_id(df, "_id")
            file_id = file_id + pmod("_id", lookup_by_partition(file_counts.items()))
        return df.repartitionById(sum(file_counts.values()), file_id.cast("int"))

    with small_tasks(table.read(partitions)):
        return table.rearrange(repartition_by_file, partitions)


def _require_range_partitioning_with_default(table: Table) -> RangePartitioning:
    partitioning = table.spec.partitioning
    if not isinstance(partitioning, RangePartitioning) or not partitioning.default:
        raise ValueError(f"{table.name} has no default partition beside ranges")
    return partitioning
