"""Persisted plan-versus-actual marts, one ``plan_fact_<yyyyMM>`` table per month."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.audit.log import AuditLog, Step
from tillhouse.functions.periods import Month, distinct_months
from tillhouse.marts.plan_fact import PLAN_FACT, plan_fact
from tillhouse.operators.joins import union_all
from tillhouse.warehouse import Range, Warehouse

INPUT_TABLES = ("receipt_lines", "plan_lines", "products")

_LINEAGE_KEY = "built_from"


def get_mart_name(month: Month | str) -> str:
    return f"plan_fact_{Month.of(month)}"


def write_marts(
    audit_log: AuditLog,
    months: Iterable[Month | str],
    sales: DataFrame,
    plan: DataFrame,
    products: DataFrame,
    run: str = "mart build",
    marks: Mapping[str, dict[str, Any]] | None = None,
) -> dict[str, int]:
    """Write each month's mart to the audit log's warehouse in one pass and return the row counts.

    Existing tables are overwritten. Each month is logged as a separate step under ``run``.
    """
    table_names = {
        str(month): get_mart_name(month) for month in distinct_months(months)
    }
    steps = {
        name: Step(f"build {name}", f"{run} {name}") for name in table_names.values()
    }
    with audit_log.starting(steps.values()), audit_log.noting_failure(steps.values()):
        marts_df = plan_fact(sales, plan, products, table_names)
        row_counts = audit_log.warehouse.store_split(
            table_names, PLAN_FACT, marts_df, "period", marks
        )
    audit_log.finished(
        {steps[name]: row_count for name, row_count in row_counts.items()}
    )
    return row_counts


def rebuild_marts(
    audit_log: AuditLog, months: Iterable[Month | str], run: str = "mart build"
) -> dict[str, int]:
    """Rebuild marts from the warehouse tables, reading only the partitions for the given months.

    Each mart records its input folders as lineage metadata for :func:`find_stale_months`.
    """
    months = distinct_months(months)
    lineage_metadata = {
        get_mart_name(month): {_LINEAGE_KEY: folders}
        for month, folders in _get_input_folders(audit_log.warehouse, months).items()
    }
    ranges = [Range.of_month(month) for month in months]
    inputs = (
        audit_log.warehouse.table(name).read_covering(ranges) for name in INPUT_TABLES
    )
    return write_marts(audit_log, months, *inputs, run=run, marks=lineage_metadata)


def find_stale_months(
    warehouse: Warehouse, months: Iterable[Month | str]
) -> list[Month]:
    """Return the months whose mart is missing or whose inputs were rewritten after it was built."""

    def get_lineage(month: Month) -> list[str] | None:
        mart = warehouse.table(get_mart_name(month))
        return mart.release().marks.get(_LINEAGE_KEY) if mart.exists() else None

    current_folders = _get_input_folders(warehouse, distinct_months(months))
    return [
        month
        for month, folders in current_folders.items()
        if get_lineage(month) != folders
    ]


def read_marts(warehouse: Warehouse, months: Iterable[Month | str]) -> DataFrame:
    """Union the mart tables for the given months, with ``period`` as the first column."""
    return union_all(
        warehouse.table(get_mart_name(month))
        .read()
        .selectExpr(f"'{month}' AS period", "*")
        for month in distinct_months(months)
    )


def _get_input_folders(
    warehouse: Warehouse, months: list[Month]
) -> dict[Month, list[str]]:
    snapshots = [warehouse.table(name).release() for name in INPUT_TABLES]
    return {
        month: [
            folder
            for snapshot in snapshots
            for folder in snapshot.folders_covering([Range.of_month(month)])
        ]
        for month in months
    }
