"""Backfill pipeline: reload selected months of the fact tables and build their marts and views."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse import retail
from tillhouse.audit.log import AuditLog
from tillhouse.functions.periods import Month, distinct_months
from tillhouse.loads.from_remote import overwrite_months
from tillhouse.marts.stored import rebuild_marts
from tillhouse.marts.view import VIEW_NAME, publish_view
from tillhouse.plans.steps import TableSources, load_tables
from tillhouse.runtime.files import generate_unique_name
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.warehouse import Table, Warehouse


def backfill(
    warehouse: Warehouse, months: Iterable[Month | str], sources: TableSources
) -> dict[str, int]:
    """Reload the dimensions and the given months of facts, then build ``plan_fact_<yyyyMM>`` and
    ``v_plan_fact_<yyyyMM>`` for each month. Return the number of rows written to each table.

    Each fact table is loaded once and scanned once for all marts, regardless of the number of
    months. Other months are left unchanged, and marts are built only if every load succeeds.
    """
    months = distinct_months(months)
    if not months:
        raise ValueError("there is no month to backfill")
    audit_log = AuditLog(warehouse)
    run_id = f"backfill {generate_unique_name('run')}"

    def reload_table(table: Table) -> int:
        if table.name in retail.FACTS:
            return overwrite_months(table, sources.facts[table.name], months)
        return sources.reload_dimension(table)

    def publish_monthly_view(month: Month) -> None:
        publish_view(warehouse, month, f"{VIEW_NAME}_{month}")

    row_counts = load_tables(audit_log, run_id, retail.TABLES, reload_table)
    row_counts |= rebuild_marts(audit_log, months, run_id)
    run_in_parallel(warehouse.spark, publish_monthly_view, months)
    return row_counts
