"""Enforce a table's retention period by moving older months to an archive table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql.functions import col

from tillhouse.functions.periods import Month
from tillhouse.runtime.files import generate_unique_name
from tillhouse.warehouse.errors import ConcurrentChange
from tillhouse.warehouse.names import PART_ID
from tillhouse.warehouse.partitioning import CalendarPartitioning, RangePartitioning
from tillhouse.warehouse.releases import Release
from tillhouse.warehouse.spec import TableSpec
from tillhouse.warehouse.table import Table

_PENDING_MOVE_KEY = "unsettled_move"


def get_archive_table(live_table: Table) -> Table:
    """Get or create the ``<name>_archive`` table, partitioned by month with no fixed date range."""
    partitioning = live_table.spec.partitioning
    if not isinstance(partitioning, RangePartitioning) or not partitioning.is_by_date:
        raise ValueError(f"{live_table.name} is not partitioned by date")
    spec = TableSpec(live_table.spec.fields, CalendarPartitioning(partitioning.column))
    return live_table.warehouse.create_table(f"{live_table.name}_archive", spec)


def archive_before(live_table: Table, cutoff_month: Month | str) -> int:
    """Move rows dated before ``cutoff_month`` to the archive table and return the number moved.

    The archive comes from :func:`get_archive_table`. Rows are deleted from the live table only
    after the archive's row count is verified, and only the affected partitions are rewritten. If
    a run fails between the copy and the delete, the next run rolls back the copy and starts over.
    """
    archive = get_archive_table(live_table)
    cutoff_date = Month.of(cutoff_month).start
    _resolve_pending_move(live_table, archive)
    live_version = live_table.version
    archive_release = archive.release()
    partitioning = live_table.spec.partitioning
    is_expired = col(partitioning.column) < cutoff_date
    expired_df = live_table.read_placed(
        partitioning.names_covering(date.min, cutoff_date)
    ).where(is_expired)
    expired_counts = dict(expired_df.groupBy(PART_ID).count().collect())
    if not expired_counts:
        return 0

    move = {
        "id": generate_unique_name("move"),
        "folders_before": list(archive_release.folders),
    }
    count_before = archive.count()
    archive.append(
        expired_df.drop(PART_ID),
        marks={_PENDING_MOVE_KEY: move},
        based_on=archive_release.number,
    )
    moved_count = archive.count() - count_before
    if moved_count != sum(expired_counts.values()):
        raise RuntimeError(
            f"{archive.name} gained {moved_count} of {sum(expired_counts.values())} rows"
        )
    retained_df = live_table.read(expired_counts).where(~is_expired.eqNullSafe(True))
    live_table.overwrite(
        retained_df,
        list(expired_counts),
        marks={archive.name: move["id"]},
        based_on=live_version,
    )
    _resolve_pending_move(live_table, archive)
    return moved_count


def _resolve_pending_move(live_table: Table, archive: Table) -> None:
    """Commit a pending move if its rows were deleted from the live table, or else roll it back."""

    def commit_or_roll_back(release: Release) -> Release:
        move = release.marks.get(_PENDING_MOVE_KEY)
        if move and live_table.release().marks.get(archive.name) != move["id"]:
            if not set(move["folders_before"]).issubset(release.folders):
                raise ConcurrentChange(
                    f"{archive.name} was rewritten during an unfinished move"
                )
            release = replace(release, folders=tuple(move["folders_before"]))
        return release.without_mark(_PENDING_MOVE_KEY)

    archive.publish(commit_or_roll_back)
