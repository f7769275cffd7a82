"""Full refresh pipeline: reload every table, build one month's mart and point the view at it."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    get,
    split,
    substring_index,
    when,
)

from tillhouse import retail
from tillhouse.audit.log import END, AuditLog
from tillhouse.functions.periods import Month, distinct_months
from tillhouse.loads.from_remote import overwrite_from_remote
from tillhouse.marts.stored import get_mart_name, rebuild_marts
from tillhouse.marts.view import publish_view
from tillhouse.plans.steps import TableSources, load_tables
from tillhouse.runtime.files import generate_unique_name
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.warehouse import Table, TableSpec, Warehouse

MAX_ACTIVE_RUNS = 3


def refresh(
    warehouse: Warehouse, month: Month | str, sources: TableSources
) -> dict[str, int]:
    """Reload the facts, then the dimensions, then build the month's mart and ``v_plan_fact``.

    Returns the number of rows written to each table. A failed load leaves its table unchanged and
    aborts the run before any mart is built. Reruns are idempotent apart from audit log entries.
    """
    return _start(AuditLog(warehouse), Month.of(month), sources)


def resume_refresh(
    warehouse: Warehouse, month: Month | str, sources: TableSources
) -> dict[str, int]:
    """Resume the month's latest refresh, skipping steps that the audit log marks as completed.

    All state is read from warehouse storage, so a new Spark application can resume after a crash.
    Returns the number of rows written by each remaining step.
    """
    month = Month.of(month)
    audit_log = AuditLog(warehouse)
    latest_run = (
        summarize_refresh_steps(audit_log.table.read())
        .where(col("period") == str(month))
        .groupBy("run")
        .agg(
            F.min("first_id").alias("first_id"),
            collect_set(when(col("times_published") > 0, col("table_name"))).alias(
                "done"
            ),
        )
        .orderBy(desc("first_id"))
        .first()
    )
    if latest_run is None:
        return _start(audit_log, month, sources)
    return _run_refresh(audit_log, latest_run.run, month, sources, latest_run.done)


def refresh_overlapping(
    warehouse: Warehouse,
    months: Iterable[Month | str],
    sources: TableSources,
    max_active_runs: int = MAX_ACTIVE_RUNS,
) -> dict[Month, dict[str, int]]:
    """Refresh the given months concurrently and return each run's row counts.

    No locks are needed. Each run uses its own staging directories and publishes whole tables, so
    readers always see a complete load. The view ends up pointing at the month that finishes last.
    """
    audit_log = AuditLog(warehouse)
    return run_in_parallel(
        warehouse.spark,
        lambda month: _start(audit_log, month, sources),
        distinct_months(months),
        max_active_runs,
    )


def summarize_refresh_steps(log_df: DataFrame) -> DataFrame:
    """Return each started refresh step with the number of times it published its table."""
    location_parts = split("log_location", " ")
    return (
        log_df.where(col("log_location").rlike(r"\Arefresh [0-9]{6} run_\w+ \w+\z"))
        .groupBy(
            get(location_parts, 1).alias("period"),
            substring_index("log_location", " ", 3).alias("run"),
            get(location_parts, 3).alias("table_name"),
        )
        .agg(
            F.min("log_id").alias("first_id"),
            count_if(col("log_msg").startswith(END)).alias("times_published"),
        )
    )


def _start(audit_log: AuditLog, month: Month, sources: TableSources) -> dict[str, int]:
    return _run_refresh(
        audit_log,
        f"refresh {month} {generate_unique_name('run')}",
        month,
        sources,
        done=(),
    )


def _run_refresh(
    audit_log: AuditLog,
    run_id: str,
    month: Month,
    sources: TableSources,
    done: Collection[str],
) -> dict[str, int]:
    def filter_pending(specs: dict[str, TableSpec]) -> dict[str, TableSpec]:
        return {name: spec for name, spec in specs.items() if name not in done}

    def reload_fact(table: Table) -> int:
        return overwrite_from_remote(table, sources.facts[table.name])

    dimensions = filter_pending(retail.DIMENSIONS)
    with sources.reading_ahead(
        starmap(audit_log.warehouse.create_table, dimensions.items())
    ) as publish:
        row_counts = load_tables(
            audit_log, run_id, filter_pending(retail.FACTS), reload_fact
        )
        row_counts |= load_tables(audit_log, run_id, dimensions, publish)
    if get_mart_name(month) not in done:
        row_counts |= rebuild_marts(audit_log, [month], run_id)
    publish_view(audit_log.warehouse, month)
    return row_counts
