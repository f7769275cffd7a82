"""Full loads and monthly partition reloads from a remote table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from tillhouse.functions.periods import (
    Month,
    distinct_months,
    in_months,
    month_range,
    find_months_with_data,
)
from tillhouse.quality.differences import compare_rows
from tillhouse.runtime.scratch import materialized
from tillhouse.runtime.tasks import small_tasks
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import Range, RangePartitioning, Table, TableSpec

logger = logging.getLogger(__name__)


class MonthLoadResult(NamedTuple):
    """The overwritten months, the number of rows written and the table's final row count."""

    months: list[Month]
    staged_rows: int
    table_rows: int


def overwrite_from_remote(table: Table, source: RemoteTable) -> int:
    """Overwrite a table from a remote table, matching columns by position; return the row count.

    If the table is partitioned by date, a database source is read in parallel on that column.
    Partitions with no source rows become empty.
    """
    spec = table.spec
    if _get_date_ranges(spec):
        return table.overwrite(
            source.read_whole(table.spark, spec, spec.partitioning.column)
        )
    return table.overwrite(source.read(table.spark, spec))


def overwrite_months(
    table: Table, source: RemoteTable, months: Iterable[Month | str]
) -> int:
    """Overwrite the given monthly partitions from the source and return the number of rows written.

    Only those months are read, and they are all replaced atomically. A month with no source rows
    becomes empty. Files in other partitions are not touched.
    """
    spec, months = table.spec, _validate_month_partitions(table, months)
    source_df = source.read_months(table.spark, spec, spec.partitioning.column, months)
    return table.overwrite(source_df, [str(month) for month in months])


def overwrite_month_range(
    table: Table, source: RemoteTable, start: date, end: date | None = None
) -> MonthLoadResult:
    """Overwrite from the month of ``start`` (inclusive) to the month of ``end`` (exclusive).

    If ``end`` is omitted, only the month of ``start`` is overwritten.
    """
    months = month_range(start, end or Month.of(start).end)
    result = MonthLoadResult(
        months, overwrite_months(table, source, months), table.count()
    )
    logger.info(
        "swapped in %d rows; %s now has %d",
        result.staged_rows,
        table.name,
        result.table_rows,
    )
    return result


def overwrite_changed_months(
    receipts: Table, source: RemoteTable, months: Iterable[Month | str]
) -> list[Month]:
    """Compare the given months of sales with the source, and overwrite only those that differ.

    Returns the overwritten months. Other months keep their files, so their marts stay up to date.
    """
    spec, months = receipts.spec, _validate_month_partitions(receipts, months)
    target_df = receipts.read([str(month) for month in months])
    extract = source.read_months(receipts.spark, spec, "sale_date", months)
    with materialized(extract, "extract") as source_df:
        changed_days = compare_rows(target_df, source_df, ["sale_date"]).where(
            "NOT in_sync"
        )
        with small_tasks(changed_days):
            changed_months = find_months_with_data(changed_days, "sale_date")
        if changed_months:
            partitions = [str(month) for month in changed_months]
            receipts.overwrite(
                source_df.where(in_months("sale_date", changed_months)), partitions
            )
    return changed_months


def _validate_month_partitions(
    table: Table, months: Iterable[Month | str]
) -> list[Month]:
    months, partition_ranges = distinct_months(months), _get_date_ranges(table.spec)
    if not months:
        raise ValueError("there is no month to load")
    if missing := [
        str(month) for month in months if Range.of_month(month) not in partition_ranges
    ]:
        raise ValueError(f"{table.name} has no partition for {', '.join(missing)}")
    return months


def _get_date_ranges(spec: TableSpec) -> list[Range]:
    partitioning = spec.partitioning
    is_date_partitioned = (
        isinstance(partitioning, RangePartitioning) and partitioning.is_by_date
    )
    return list(partitioning.partitions) if is_date_partitioned else []
