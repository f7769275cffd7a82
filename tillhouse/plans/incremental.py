"""Incremental mart refresh: rebuild only the months whose inputs have changed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse import retail
from tillhouse.audit.log import AuditLog
from tillhouse.functions.periods import Month
from tillhouse.loads.upsert import merge_changes
from tillhouse.marts.stored import rebuild_marts, find_stale_months
from tillhouse.warehouse import Warehouse


def rebuild_stale_marts(
    warehouse: Warehouse, months: Iterable[Month | str]
) -> list[Month]:
    """Rebuild missing or stale marts among the given months and return the rebuilt months.

    Files of other marts are left untouched. Staleness is determined from persisted state, so if a
    run fails between loading data and building marts, the next run recovers.
    """
    stale_months = find_stale_months(warehouse, months)
    if stale_months:
        rebuild_marts(AuditLog(warehouse), stale_months, run="incremental refresh")
    return stale_months


def upsert_and_rebuild_marts(
    warehouse: Warehouse, changes_df: DataFrame, months: Iterable[Month | str]
) -> list[Month]:
    """Upsert changed receipt lines, rebuild the affected marts and return the rebuilt months.

    A line that moves to a different month invalidates both its old and its new month.
    """
    merge_changes(warehouse.table("receipt_lines"), changes_df, retail.RECEIPT_KEY)
    return rebuild_stale_marts(warehouse, months)
